"""Removal of long byte strings that occur more than once in a corpus.

A suffix array puts equal strings side by side. Building it by bucket-pointer
refinement starts from buckets of equal q-grams and sorts by the buckets found
at later offsets, each round doubling the depth. To spread this over a cluster,
only suffixes at anchors are compared: in each window of ``LENGTH`` bytes the
q-gram with the smallest hash is an anchor, so two equal strings of that length
have the same anchor at the same place.

1. Anchors are counted. Those that occur once, nearly all, need nothing more.
2. An anchor whose whole surroundings occur again is covered by them.
3. For the others, the edges of repeated passages, the surrounding bytes are
   fetched and refined to the full depth. Surroundings of an anchor that has
   very many are spread over the cluster window by window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lodgeflow.llm.scratch import Scratch, small

LENGTH = 200
SPREAD = 128
GRAM = LENGTH - SPREAD + 1
BIN_CONTEXTS = 8_000
SMALL_KEYS = 2_000_000
CROWDED = 2_000
GROUP = 16
SLICE = 500
PIECE = 4_000_000


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the q-grams that are smallest in some window of ``LENGTH`` bytes."""
    places, hashes = [], []
    for start in range(0, max(1, len(data) - LENGTH + 1), PIECE):
        part = np.frombuffer(data, np.uint8)[start : start + PIECE + LENGTH - 1]
        if len(part) < LENGTH:
            break
        grams = _chain_hashes(part, GRAM)
        least = _slide(np.minimum, grams)
        # A q-gram is smallest in one of its windows if the largest of their minima is its own hash.
        edge = np.zeros(SPREAD - 1, np.uint64)
        own = np.flatnonzero(_slide(np.maximum, np.concatenate([edge, least, edge])) == grams)
        places.append(own + start)
        hashes.append(grams[own])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(hashes)[first]


def _chain_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of a length along the last axis, from those of lengths that are powers of two."""
    def join(left: np.ndarray, right: np.ndarray, gap: int) -> np.ndarray:
        left = left[..., : right.shape[-1] - gap]
        return (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + right[..., gap:]

    by_size = {1: (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)}
    size = 1
    while 2 * size <= length:
        by_size[2 * size] = join(by_size[size], by_size[size], size)
        size *= 2
    whole = by_size[size]
    for part in sorted(by_size, reverse=True)[1:]:
        if length - size >= part:
            whole, size = join(whole, by_size[part], size), size + part
    return whole ^ (whole >> np.uint64(32))


def _slide(choose: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The smallest or largest of each ``SPREAD`` consecutive values."""
    step = 1
    while step < SPREAD:
        values = choose(values[:-step], values[step:])
        step *= 2
    return values


def _aligned(contexts: list[bytes], cut: np.ndarray) -> np.ndarray:
    """Contexts as rows of equal width with their anchors below each other."""
    width = SPREAD - 1 + LENGTH
    return np.frombuffer(b"".join((bytes(c) + data).ljust(width, b"\0") for c, data in zip(cut.tolist(), contexts, strict=True)), np.uint8).reshape(-1, width)


def repeated_windows(contexts: list[bytes], cut: np.ndarray) -> np.ndarray:
    """For each context the first and last start of a window that another context has at the same place, or -1.

    A context is the ``SPREAD - 1`` bytes before an anchor, of which the text's
    beginning may have ``cut`` off some, and up to ``LENGTH`` bytes from there.
    """
    data = _aligned(contexts, cut)
    # Buckets of equal short strings; each round sorts by the buckets at a later offset.
    bucket, depth = _chain_hashes(data, LENGTH // 4), LENGTH // 4
    while depth < LENGTH:
        bucket = np.unique(bucket, return_inverse=True)[1].reshape(bucket.shape).astype(np.uint64)
        bucket = (bucket[:, :-depth] << np.uint64(32)) | bucket[:, depth:]
        depth *= 2
    # Windows that reach beyond the text equal no other.
    start, ends = np.arange(SPREAD), cut + [len(c) for c in contexts]
    beyond = (start < cut[:, None]) | (start + LENGTH > ends[:, None])
    bucket = np.where(beyond, np.uint64(2**63) + np.arange(len(contexts), dtype=np.uint64)[:, None], bucket[:, :SPREAD])
    order = np.argsort(bucket, axis=0, kind="stable")
    placed = np.take_along_axis(bucket, order, axis=0)
    same = placed[1:] == placed[:-1]
    none = np.zeros((1, bucket.shape[1]), bool)
    again = np.zeros(bucket.shape, bool)
    np.put_along_axis(again, order, np.concatenate([none, same]) | np.concatenate([same, none]), axis=0)
    found = again.any(axis=1)
    return np.stack([np.where(found, again.argmax(axis=1), -1), np.where(found, SPREAD - 1 - again[:, ::-1].argmax(axis=1), -1)], axis=1)


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row; ``kept`` holds the remaining bytes.

    Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere
    else is removed, from all places, in the same document as well. Matches never
    cross documents. NULL text counts as empty. A repeated row is another place.
    Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")).withColumn("doc", F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.xxhash64("text").alias("print")))
    doc = "struct<id:string,print:bigint>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whose, place, key, around = [], [], [], []
            for i, value in enumerate(batch.column(1)):
                data = value.as_py().encode()
                places, hashes = anchors(data)
                whose.append(np.full(len(places), i))
                place.append(places)
                key.append(hashes)
                # Surroundings cut off by the text's ends differ from all whole ones.
                around += [xxh3_64_intdigest(data[max(0, p - SPREAD + 1) : p + LENGTH], seed=max(0, SPREAD - 1 - p)) for p in places.tolist()]
            if around:
                long = lambda parts: pa.array(np.concatenate(parts).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.concatenate(whose))), long(place), long(key), long([np.array(around, np.uint64)])], ["doc", "place", "key", "around"])

    found = scratch.store(rows.select("doc", "text").mapInArrow(read, f"doc {doc}, place long, key long, around long"))
    again = scratch.store(found.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"))
    shared = scratch.store(found.join(small(again, SMALL_KEYS), "key", "left_semi"))
    scratch.drop(found)
    kinds = scratch.store(shared.groupBy("key", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "place")).alias("one")))
    covered = shared.join(kinds.where("n > 1").select("key", "around"), ["key", "around"], "left_semi").select("doc", (F.col("place") - SPREAD + 1).alias("start"), (F.col("place") + LENGTH).alias("end"))
    mixed = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    edges = scratch.store(kinds.join(mixed, "key").select("key", "n", "one.doc", "one.place"))
    spans = covered.unionAll(_edge_spans(rows, edges, scratch, doc))
    # Whole texts are shuffled last, when nothing else takes room any more.
    by_doc = scratch.store(spans.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    scratch.keep(by_doc)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_without(text.encode(), spans or []) for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            sizes, removed, runs, kept = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(by_doc, "doc", "left").select("doc_id", "text", "spans").mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def _without(data: bytes, spans: list[dict]) -> tuple[int, int, int, bytes]:
    """Size, removed bytes, removed runs and what is left of a text."""
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, [max(0, s["start"]) for s in spans], 1)
    np.add.at(change, [min(len(data), s["end"]) for s in spans], -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes() if runs else data


def _edge_spans(rows: DataFrame, edges: DataFrame, scratch: Scratch, doc: str) -> DataFrame:
    """Spans ``doc, start, end`` around anchors that occur again in other surroundings."""
    wanted = scratch.store(edges.groupBy("doc").agg(F.collect_list(F.struct("key", "n", "place")).alias("places")))
    ids = scratch.store(wanted.select("doc"))
    texts = rows.select("doc", "text").join(small(ids), "doc", "left_semi").join(wanted, "doc").dropDuplicates(["doc"])
    shape = f"doc {doc}, place long, key long, n long, context binary, cut int"

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for whose, text, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = text.encode()
                out += [{"doc": whose, "place": s["place"], "key": s["key"], "n": s["n"], "context": data[max(0, s["place"] - SPREAD + 1) : s["place"] + LENGTH], "cut": max(0, SPREAD - 1 - s["place"])} for s in places]
            schema = pa.schema([("doc", batch.schema.field("doc").type), ("place", pa.int64()), ("key", pa.int64()), ("n", pa.int64()), ("context", pa.binary()), ("cut", pa.int32())])
            yield from pa.Table.from_pylist(out, schema).to_batches()

    contexts = scratch.store(texts.select("doc", "text", "places").mapInArrow(fetch, shape))
    bins = max(1, math.ceil(edges.count() / BIN_CONTEXTS))

    def refine(table: pa.Table) -> pa.Table:
        limits = repeated_windows(table.column("context").to_pylist(), table.column("cut").to_numpy())
        place = table.column("place").to_numpy() - SPREAD + 1
        keep = (limits[:, 0] >= 0) & (table.column("n").to_numpy() == 1)
        return pa.table({"doc": table.column("doc"), "start": place + limits[:, 0], "end": place + limits[:, 1] + LENGTH}).filter(pa.array(keep))

    crowded = scratch.store(edges.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where(F.col("kinds") > CROWDED).select("key"))
    dealt = contexts.join(small(crowded), "key", "left_anti").select(*contexts.columns, F.pmod(F.xxhash64("key"), F.lit(bins)).alias("bin"))
    found = dealt.groupBy("bin").applyInArrow(refine, f"doc {doc}, start long, end long")
    if crowded.isEmpty():
        return found
    return found.unionAll(_crowded_spans(contexts.join(small(crowded), "key", "left_semi").select(*contexts.columns), scratch, doc))


def _crowded_spans(contexts: DataFrame, scratch: Scratch, doc: str) -> DataFrame:
    """Spans like those of ``repeated_windows``, with the windows of one anchor counted in many tasks.

    ``GROUP`` neighbouring windows are judged together first. If the bytes that all
    of them share occur once, none of them repeats; if the bytes that they cover
    together occur again, all do. Only what lies between is counted one by one.
    """
    context = f"doc {doc}, place long, key long, n long"
    names = ["doc", "place", "key", "n"]

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, start, end in _slices(batches):
            for whole, first, size in ((False, GROUP - 1, LENGTH - GROUP + 1), (True, 0, LENGTH + GROUP - 1)):
                hashes = _chain_hashes(data, size)[:, first::GROUP][:, : SPREAD // GROUP].view(np.int64)
                at = first + GROUP * np.arange(SPREAD // GROUP)
                row, group = np.nonzero((at >= start[:, None]) & (at + size <= end[:, None]))
                kept = part.select(names).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(group), pa.array(np.full(len(row), whole)), pa.array(hashes[row, group])], [*names, "group", "whole", "name"])

    groups = scratch.store(contexts.mapInArrow(outline, f"{context}, group long, whole boolean, name long"))
    found = groups.join(_repeated(groups, "key", "group", "whole", "name"), ["key", "group", "whole", "name"], "left_semi")
    whole = F.when(F.col("whole"), F.col("group"))
    partly = F.collect_list(F.when(~F.col("whole"), F.struct("group", "name")))
    seen = scratch.store(found.groupBy(*names).agg(F.min(whole).alias("first"), F.max(whole).alias("last"), partly.alias("partly")))
    open_groups = seen.select(*names, "first", "last", F.explode("partly").alias("g")).select(*names, "first", "last", "g.*")
    # Groups between two whole ones can't widen a span.
    asked = open_groups.where("n = 1 and not coalesce(group between first and last, false)").select("key", "group", "name").distinct()
    wanted = open_groups.join(asked, ["key", "group", "name"], "left_semi").groupBy("doc", "place").agg(F.collect_list("group").alias("groups"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, start, end in _slices(batches):
            hashes = _chain_hashes(data, LENGTH).view(np.int64)
            groups = part.column("groups")
            row = np.repeat(np.arange(part.num_rows), GROUP * groups.value_lengths().to_numpy())
            at = (GROUP * groups.flatten().to_numpy()[:, None] + np.arange(GROUP)).ravel()
            inside = (at >= start[row]) & (at + LENGTH <= end[row])
            row, at = row[inside], at[inside]
            kept = part.select(names).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(at), pa.array(hashes[row, at])], [*names, "at", "name"])

    windows = scratch.store(contexts.join(wanted, ["doc", "place"]).select(*contexts.columns, "groups").mapInArrow(name, f"{context}, at long, name long"))
    single = windows.where("n = 1").join(_repeated(windows, "key", "at", "name"), ["key", "at", "name"], "left_semi")
    limits = single.groupBy("doc", "place").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    limits = limits.unionByName(seen.where("n = 1 and first is not null").select("doc", "place", (F.col("first") * GROUP).alias("first"), (F.col("last") * GROUP + GROUP - 1).alias("last")))
    start = F.col("place") - SPREAD + 1
    return limits.select("doc", (start + F.col("first")).alias("start"), (start + F.col("last") + LENGTH).alias("end"))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Small batches of contexts, their aligned bytes, and where each text begins and ends in these."""
    for batch in batches:
        for part in (batch.slice(k, SLICE) for k in range(0, batch.num_rows, SLICE)):
            texts, cut = part.column("context").to_pylist(), part.column("cut").to_numpy()
            yield part, _aligned(texts, cut), cut, cut + [len(t) for t in texts]


def _repeated(rows: DataFrame, *columns: str) -> DataFrame:
    """The values of some columns that more than one row has."""
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("times")).where("times > 1").select(*columns)
