"""Language-model scores from a hierarchical Pitman-Yor process.

Words are customers. Each distinct previous word has a restaurant of its own,
and a text's first word follows an end. All restaurants share one parent, which
gets a customer for each table opened below; a table opened there is a word not
seen before. How many tables serve each word is sampled in sweeps: one after
another, the customers of a word leave a restaurant and are seated again by the
Chinese restaurant rule. Scores use the mean of the predictive probabilities of
several samples.

Counts are gathered from the whole corpus. Documents are read in blocks. Each
block deals its word pairs and words over parts, of which there are as many as
the corpus needs. A pair learned once always has one table, so only repeated
pairs take part in the sweeps. Before each sweep, the parts exchange the tables
of the names they share: a restaurant may be as large as the vocabulary and is
never in one place. In pairs, words go by the upper 32 bits of their hash. Only
sums over all parts ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lodgeflow.llm.scratch import Scratch

BLOCK_TOKENS = 2_000_000
PART_CHARS = 16_000_000
BURN_IN = 1
SAMPLES = 3
ONE_BY_ONE = 16
STRENGTH = 1.0
END = np.uint64(xxh3_64_intdigest(b"", seed=1))
HALF = np.uint64(32)
LOW = np.uint64(2**32 - 1)


def read_words(text: str | None) -> np.ndarray:
    """Hashes of a text's lower-cased words (A-Z) between ASCII white space, and one end."""
    words = (text or "").encode().lower().split()
    hashes = np.full(len(words) + 1, END)
    hashes[:-1] = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return hashes


def read_pairs(names: np.ndarray, place: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct pairs (previous word and word in one integer) by part,
    each token's place among them, and where each part begins and ends.

    ``names`` are the block's distinct words, and ``place`` has each token's place there.
    Parts form a square over previous words and words, so that a frequent name is
    spread over one row or column of it, and a rare one is in few parts.
    """
    now = names.astype(np.uint64)[place]
    before = np.concatenate([[END >> HALF], now[:-1]])
    pairs, at = np.unique((before << HALF) | now, return_inverse=True)
    side = np.uint64(math.isqrt(parts))
    part = ((pairs >> HALF) * side >> HALF) * side + ((pairs & LOW) * side >> HALF)
    order = np.argsort(part, kind="stable")
    rank = np.empty(len(pairs), np.intp)
    rank[order] = np.arange(len(pairs))
    return pairs[order], rank[at], np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))


def reseat(customers: np.ndarray, others: np.ndarray, dish: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables of each group of customers who all eat the same, seated one after another.

    ``others`` is the restaurant's weight for a new table as its other groups
    leave it, and ``dish`` the probability that the table gets this dish. The first customers are seated singly. After that, the next one to open a table
    is drawn directly, so the work grows with the tables and not the customers.
    """
    tables = np.ones(len(customers), np.int64)
    for seated in range(1, ONE_BY_ONE):
        more = np.flatnonzero(customers > seated)
        if not len(more):
            return tables
        weight = (others[more] + discount * tables[more]) * dish[more]
        tables[more] += rng.random(len(more)) * (weight + seated - discount * tables[more]) < weight
    active = np.flatnonzero(customers > ONE_BY_ONE)
    seated = np.full(len(active), float(ONE_BY_ONE))
    while len(active):
        weight = (others[active] + discount * tables[active]) * dish[active]
        taken = discount * tables[active]
        with np.errstate(over="ignore", divide="ignore"):
            seated = taken + (seated - taken) * (1 - rng.random(len(active))) ** (-1 / weight) + 1
        still = seated <= customers[active]
        active, seated = active[still], seated[still]
        tables[active] += 1
    return tables


def _pack(values: np.ndarray) -> bytes:
    """An array's compressed bytes, those of equal significance together."""
    return pa.compress(np.ascontiguousarray(values).view(np.uint8).reshape(values.size, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.CompressedInputStream(pa.BufferReader(data), "zstd").read(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=values.dtype.type(0)))


def _unpack_sorted(data: bytes, kind: type) -> np.ndarray:
    return np.cumsum(_unpack(data, kind), dtype=kind)


def _merge(pieces: list[np.ndarray], *counts: list[np.ndarray]) -> tuple:
    """The distinct values of all pieces, each piece's places among them, and the sums of each kind of counts."""
    values, at = np.unique(np.concatenate(pieces), return_inverse=True)
    sums = [np.bincount(at, np.concatenate(c), len(values)).astype(np.int64) for c in counts]
    return values, np.split(at, np.cumsum([len(p) for p in pieces])[:-1]), *sums


def _name_edges(parts: int) -> np.ndarray:
    """Where the names of each part but the first begin."""
    return np.array([(k << 32) // parts for k in range(1, parts)], np.uint64)


def _by_name(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct names in some pairs, and the places among them of each pair's previous word and word."""
    names, at = np.unique(np.concatenate([pairs >> HALF, pairs & LOW]), return_inverse=True)
    return names, at[: len(pairs)], at[len(pairs) :]


SHARES = "part int, source int, names binary, rooms binary, dishes binary"


def _shares(source: int, names: np.ndarray, before: np.ndarray, word: np.ndarray, tables: np.ndarray, parts: int) -> pa.RecordBatch:
    """For each part, the tables that some pairs add to its names as restaurants and as dishes, for each sample."""
    rooms = np.stack([np.bincount(before, t, len(names)) for t in tables]).astype(np.int32)
    dishes = np.stack([np.bincount(word, t, len(names)) for t in tables]).astype(np.int32)
    cuts = [0, *np.searchsorted(names, _name_edges(parts)).tolist(), len(names)]
    rows = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
    return pa.RecordBatch.from_arrays([
        pa.array([k for k, _, _ in rows], pa.int32()), pa.array([source] * len(rows), pa.int32()), pa.array([_pack_sorted(names[a:b].astype(np.uint32)) for _, a, b in rows], pa.binary()),
        pa.array([_pack(rooms[:, a:b]) for _, a, b in rows], pa.binary()), pa.array([_pack(dishes[:, a:b]) for _, a, b in rows], pa.binary()),
    ], ["part", "source", "names", "rooms", "dishes"])


def _add_shares(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """A part's names, the places of each row's names, and the names' tables as restaurants and as dishes, for each sample."""
    pieces = [_unpack_sorted(n, np.uint32) for n in table.column("names").to_pylist()]
    names, places = _merge(pieces or [np.zeros(0, np.uint32)])
    sums = []
    for column in ("rooms", "dishes"):
        rows = [_unpack(v, np.int32).reshape(-1, len(p)) for v, p in zip(table.column(column).to_pylist(), pieces, strict=True)]
        total = np.zeros((max(map(len, rows), default=1), len(names)), np.int64)
        for row, place in zip(rows, places, strict=False):
            total[:, place] += row
        sums.append(total)
    return names, places, *sums


def _discount(once: int | None, twice: int | None) -> float:
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES, seed: int = 3) -> DataFrame:
    """``doc_id, learned, n_tokens, n_known, train_tokens, base_score, score`` for each row.

    The model learns from rows where ``learn`` is true. ``score`` is the log10
    probability of the text's tokens; a word never learned has the probability of
    any new word. ``base_score`` takes single-word counts plus a half instead.
    NULL text counts as empty and is one end. Without any row to learn from,
    every word is new. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    text = F.col(f"`{text_col}`")
    parts = max(1, math.ceil(math.sqrt((docs.agg(F.sum(F.length(text))).first()[0] or 0) / PART_CHARS))) ** 2
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learned"), text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    blocks = scratch.store(rows.mapInArrow(_read_blocks(parts), f"block long, part int, pairs binary, counts binary, words binary, times binary, ids array<struct<doc_id:{kind},learned:boolean>>, sizes binary, names binary, places binary"))
    dealt = blocks.where("part is not null").select("block", "part", "pairs", "counts", "words", "times")
    model = scratch.store(dealt.groupBy("part").applyInArrow(_gather, MODEL))
    # The blocks' pairs take more room than all that is still needed of them.
    texts = scratch.store(blocks.where("part is null").select("block", "ids", "sizes", "names", "places"))
    scratch.drop(blocks)
    tokens, vocabulary, pairs, once, twice = (v or 0 for v in model.agg(*[F.sum(c) for c in ("tokens", "vocabulary", "n_pairs", "once", "twice")]).first())
    discount = _discount(once, twice)

    # One table for each pair; the sweeps add to these.
    def first_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                learned = _unpack_sorted(row["pairs"], np.uint64)[_unpack(row["counts"], np.int32) > 0]
                yield _shares(-1, *_by_name(learned), np.ones((1, len(learned))), parts)

    def add_first(table: pa.Table) -> pa.Table:
        names, _, rooms, dishes = _add_shares(table)
        return pa.table({
            "part": table.column("part")[:1], "source": table.column("source")[:1], "names": [_pack_sorted(names)], "rooms": [_pack(rooms.astype(np.int32))], "dishes": [_pack(dishes.astype(np.int32))],
            "once": [int((dishes == 1).sum())], "twice": [int((dishes == 2).sum())],
        })

    first_stored = scratch.store(model.select("pairs", "counts").mapInArrow(first_tables, SHARES).groupBy("part").applyInArrow(add_first, f"{SHARES}, once long, twice long"))
    shared_discount = _discount(*first_stored.agg(F.sum("once"), F.sum("twice")).first())
    first = first_stored.drop("once", "twice")

    def more_tables(newest: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    names, before, word = _unpack_sorted(row["names"], np.uint64), _unpack_sorted(row["before"], np.int32), _unpack(row["word"], np.int32)
                    tables = _unpack(row["tables"], np.int32).reshape(-1, len(word)) if len(word) else np.ones((1, 0))
                    yield _shares(row["part"], names, before, word, (tables[-1:] if newest else tables) - 1, parts)

        return run

    def reply(table: pa.Table) -> pa.Table:
        _, places, rooms, dishes = _add_shares(table)
        asked = [(s, p) for s, p in zip(table.column("source").to_pylist(), places, strict=True) if s >= 0]
        return pa.table({
            "part": pa.array([s for s, _ in asked], pa.int32()), "source": pa.array([table.column("part")[0].as_py()] * len(asked), pa.int32()),
            "rooms": pa.array([_pack(rooms[0, p].astype(np.int32)) for _, p in asked], pa.binary()), "dishes": pa.array([_pack(dishes[0, p].astype(np.int32)) for _, p in asked], pa.binary()),
        })

    state = model.select("part", "repeated.*", F.lit(0).cast("long").alias("more"))
    totals = [pairs]
    for sweep in range(BURN_IN + samples):
        replies = first.unionAll(state.select("part", "names", "before", "word", "tables").mapInArrow(more_tables(True), SHARES)).groupBy("part").applyInArrow(reply, "part int, source int, rooms binary, dishes binary")
        run = _sweep(totals[-1], discount, shared_discount, sweep > BURN_IN, seed + sweep)
        state = scratch.store(state.groupBy("part").cogroup(replies.groupBy("part")).applyInArrow(run, state.schema))
        totals.append(pairs + (state.agg(F.sum("more")).first()[0] or 0))
        scratch.keep(texts, model, first_stored, state)
    all_tables = np.array(totals[-samples:], float)[:, None]

    def answer_pairs(model: pa.Table, state: pa.Table) -> pa.Table:
        counts = _unpack(model.column("counts")[0].as_py(), np.int32)
        own = np.where(counts > 0, counts - discount, 0)
        tables = _unpack(state.column("tables")[0].as_py(), np.int32).reshape(samples, -1)
        own[counts > 1] = counts[counts > 1] - discount * tables.mean(axis=0)
        return _answers(model, "pairs", {"own": own.astype(np.float32)})

    def answer_words(model: pa.Table, shares: pa.Table) -> pa.Table:
        words, times = _unpack_sorted(model.column("words")[0].as_py(), np.uint64), _unpack(model.column("times")[0].as_py(), np.int32)
        names, at = np.unique((words >> HALF).astype(np.uint32), return_inverse=True)
        customers = np.bincount(at, times, len(names)).astype(np.int32)[at]
        served, _, rooms, dishes = _add_shares(shares)
        values = {"known": times, "customers": customers}
        for k, tables in (("rooms", rooms), ("dishes", dishes)):
            mine = np.zeros((samples, len(names)), np.int32)
            mine[:, np.searchsorted(names, served)] = tables
            values[k] = mine[:, at]
        return _answers(model, "words", values)

    of_pairs = model.select("part", "counts", F.transform("asks", lambda a: F.struct(a.block, a.pairs)).alias("asks")).groupBy("part").cogroup(state.groupBy("part")).applyInArrow(answer_pairs, ANSWERS)
    every = first.unionAll(state.select("part", "names", "before", "word", "tables").mapInArrow(more_tables(False), SHARES))
    of_words = model.select("part", "words", "times", F.transform("asks", lambda a: F.struct(a.block, a.words)).alias("asks")).groupBy("part").cogroup(every.groupBy("part")).applyInArrow(answer_words, ANSWERS)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("part")
        join = lambda column, kind, high=1: np.concatenate([_unpack(v, kind).reshape(high, -1) for v in answers.column(column).drop_null().to_pylist()], axis=1)
        sizes, place = (_unpack(block.column(c)[0].as_py(), np.uint32).astype(np.int64) for c in ("sizes", "places"))
        names = _unpack_sorted(block.column("names")[0].as_py(), np.uint32)
        before = np.concatenate([[np.searchsorted(names, np.uint32(END >> HALF))], place[:-1]])
        _, at, _ = read_pairs(names, place, parts)
        known, customers = join("known", np.int32)[0], join("customers", np.int32)[0]
        rooms, dishes = join("rooms", np.int32, samples), join("dishes", np.int32, samples)
        shared = np.where(dishes > 0, dishes - shared_discount, STRENGTH + shared_discount * vocabulary) / (STRENGTH + all_tables)
        chance = join("own", np.float32)[0][at].astype(np.float64)
        for weight, dish in zip(STRENGTH + discount * rooms, shared, strict=True):
            chance += weight[before] * dish[place] / samples
        chance /= STRENGTH + customers[before]
        base = np.log10((known + 0.5) / (tokens + 0.5 * (vocabulary + 1)))
        starts = np.cumsum(sizes) - sizes
        ids = block.column("ids").combine_chunks().flatten()
        return pa.table({
            "doc_id": ids.field("doc_id"), "learned": ids.field("learned"), "n_tokens": pa.array(sizes, pa.int64()), "n_known": np.add.reduceat((known > 0)[place].astype(np.int64), starts),
            "train_tokens": np.full(len(sizes), tokens, np.int64), "base_score": np.add.reduceat(base[place], starts), "score": np.add.reduceat(np.log10(chance), starts),
        })

    answers = of_pairs.unionAll(of_words)
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, f"doc_id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _read_blocks(parts: int):
    """Rows for each block of texts: one for each part with the block's pairs and words there, and one for the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, hashes, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            rows, begin = batch.select(["doc_id", "learned"]), 0
            for i, text in enumerate(batch.column("text")):
                hashes.append(read_words(text.as_py()))
                size += len(hashes[-1])
                if size >= BLOCK_TOKENS:
                    yield _block(number, [*held, rows.slice(begin, i + 1 - begin)], hashes, parts)
                    number, held, hashes, size, begin = number + 1, [], [], 0, i + 1
            if begin < len(rows):
                held.append(rows.slice(begin))
        if hashes:
            yield _block(number, held, hashes, parts)

    return run


def _block(number: int, rows: list[pa.RecordBatch], hashes: list[np.ndarray], parts: int) -> pa.RecordBatch:
    ids = pa.Table.from_batches(rows).combine_chunks()
    sizes = np.array([len(h) for h in hashes], np.uint32)
    learned = np.repeat(ids.column("learned").to_numpy(), sizes)
    words, place = np.unique(np.concatenate(hashes), return_inverse=True)
    names = (words >> HALF).astype(np.uint32)
    pairs, at, cuts = read_pairs(names, place, parts)
    counts, times = np.bincount(at[learned], minlength=len(pairs)).astype(np.int32), np.bincount(place[learned], minlength=len(words)).astype(np.int32)
    edges = [0, *np.searchsorted(words, _name_edges(parts) << HALF).tolist(), len(words)]
    split = lambda values, cuts, pack: pa.array([*[pack(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], None], pa.binary())
    own = lambda value: pa.array([None] * parts + [value], pa.binary())
    texts = pa.StructArray.from_arrays([ids.column(c).chunk(0) for c in ("doc_id", "learned")], ["doc_id", "learned"])
    return pa.RecordBatch.from_arrays([
        pa.array([number] * (parts + 1), pa.int64()), pa.array([*range(parts), None], pa.int32()),
        split(pairs, cuts, _pack_sorted), split(counts, cuts, _pack), split(words, edges, _pack_sorted), split(times, edges, _pack),
        pa.ListArray.from_arrays(pa.array([0] * (parts + 1) + [len(texts)], pa.int32()), texts), own(_pack(sizes)), own(_pack_sorted(names)), own(_pack(place.astype(np.uint32))),
    ], ["block", "part", "pairs", "counts", "words", "times", "ids", "sizes", "names", "places"])


MODEL = "part int, pairs binary, counts binary, words binary, times binary, asks array<struct<block:long,pairs:binary,words:binary>>, repeated struct<names:binary,before:binary,word:binary,customers:binary,tables:binary>, tokens long, vocabulary long, n_pairs long, once long, twice long"


def _gather(table: pa.Table) -> pa.Table:
    """A part's pairs and words with their counts, and where those of each block are among them."""
    read = lambda column, kind, unpack=_unpack: [unpack(v, kind) for v in table.column(column).to_pylist()]
    pairs, at_pairs, counts = _merge(read("pairs", np.uint64, _unpack_sorted), read("counts", np.int32))
    words, at_words, times = _merge(read("words", np.uint64, _unpack_sorted), read("times", np.int32))
    names, before, word = _by_name(pairs[counts > 1])
    customers = counts[counts > 1].astype(np.int32)
    repeated = {"names": _pack_sorted(names), "before": _pack_sorted(before.astype(np.int32)), "word": _pack(word.astype(np.int32)), "customers": _pack(customers), "tables": _pack(np.ones_like(customers))}
    asks = [{"block": b, "pairs": _pack_sorted(p.astype(np.int32)), "words": _pack_sorted(w.astype(np.int32))} for b, p, w in zip(table.column("block").to_pylist(), at_pairs, at_words, strict=True)]
    row = {
        "part": table.column("part")[0].as_py(), "pairs": _pack_sorted(pairs), "counts": _pack(counts.astype(np.int32)), "words": _pack_sorted(words), "times": _pack(times.astype(np.int32)), "asks": asks,
        "repeated": repeated,
        "tokens": int(times.sum()), "vocabulary": int((times > 0).sum()), "n_pairs": int((counts > 0).sum()), "once": int((counts == 1).sum()), "twice": int((counts == 2).sum()),
    }
    ask = pa.struct([("block", pa.int64()), ("pairs", pa.binary()), ("words", pa.binary())])
    kinds = {"part": pa.int32(), "asks": pa.list_(ask), "repeated": pa.struct([(k, pa.binary()) for k in repeated])}
    return pa.Table.from_pylist([row], pa.schema([(k, kinds.get(k, pa.binary() if isinstance(v, bytes) else pa.int64())) for k, v in row.items()]))


def _sweep(all_tables: int, discount: float, shared_discount: float, keep: bool, seed: int):
    """Seat the customers of a part's repeated pairs again; former samples stay beside the new one if ``keep``."""

    def run(state: pa.Table, replies: pa.Table) -> pa.Table:
        row, replies = state.to_pylist()[0], replies.sort_by("source")
        before, word, customers = _unpack_sorted(row["before"], np.int32), _unpack(row["word"], np.int32), _unpack(row["customers"], np.int32)
        if not len(customers):
            return state
        tables = _unpack(row["tables"], np.int32).reshape(-1, len(customers))
        rooms, dishes = (np.concatenate([_unpack(v, np.int32) for v in replies.column(c).to_pylist()]) for c in ("rooms", "dishes"))
        shared = (np.maximum(dishes[word] - tables[-1], 1) - shared_discount) / (STRENGTH + all_tables)
        others = STRENGTH + discount * (rooms[before] - tables[-1])
        fresh = reseat(customers, others, shared, discount, np.random.default_rng([seed, row["part"]])).astype(np.int32)
        kept = np.vstack([tables, fresh]) if keep else fresh[None]
        return pa.Table.from_pylist([row | {"tables": _pack(kept), "more": int(fresh.sum()) - len(fresh)}], state.schema)

    return run


ANSWERS = "block long, part int, own binary, known binary, customers binary, rooms binary, dishes binary"


def _answers(model: pa.Table, asked: str, values: dict[str, np.ndarray]) -> pa.Table:
    """For each block, the values of the pairs or words that it has in this part."""
    asks = [(a["block"], _unpack_sorted(a[asked], np.int32)) for a in model.column("asks")[0].as_py()]
    column = lambda k: pa.array([_pack(values[k][..., at]) if k in values else None for _, at in asks], pa.binary())
    return pa.table({
        "block": pa.array([b for b, _ in asks], pa.int64()), "part": pa.array([model.column("part")[0].as_py()] * len(asks), pa.int32()),
        **{k: column(k) for k in ("own", "known", "customers", "rooms", "dishes")},
    })
