"""How much the vocabularies of a language's sources diverge, and on which words.

Two sources are compared word by word, but a word's price depends only on how
often each of them has it. So the words of a language are turned into indicator
columns, one for each (source, count level), and the product of that matrix with
its own transpose tells for every two sources how many words have which pair of
counts: all joint tables at once. Words are sorted by frequency and multiplied
in blocks, as words of similar frequency share few levels. The tables add up
exactly, and pricing them touches each pair of counts once instead of each word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.scratch import Scratch, small

# Terms are runs of ASCII letters and non-ASCII characters; everything else parts them. A-Z become lower case.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
LEAST_DOCS = 3
UNIT = 1_000_000_000
TOP_TERMS = 200
HELD_TERMS = 400_000
BLOCK_TERMS, BLOCK_COLUMNS = 4096, 2048
EXACT = "decimal(38,0)"


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term and documents that hold it.

    Every task adds up its own documents before anything is shuffled, so a source
    that holds a third of all documents costs no task more than another.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                terms = text.translate(TERM_BYTES).split()
                total, per_doc = held.setdefault((lang, source), (Counter(), Counter()))
                total.update(terms)
                per_doc.update(set(terms))
            if sum(len(total) for total, _ in held.values()) > HELD_TERMS:
                yield from _listed(held)
                held = {}
        yield from _listed(held)

    named = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))
    found = named.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _listed(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (total, per_doc) in held.items():
        terms = pa.array(total.keys(), pa.binary()).cast(pa.string())
        counts = [pa.array(total.values(), pa.int64()), pa.array([per_doc[t] for t in total], pa.int64())]
        names = [pa.array([name] * len(total), pa.string()) for name in (lang, source)]
        yield pa.RecordBatch.from_arrays([*names, terms, *counts], ["lang", "source", "term", "n", "docs"])


def joint_tables(terms: DataFrame) -> DataFrame:
    """``lang, a, level_a, b, level_b, terms``: how many terms have which counts in sources ``a < b``.

    ``terms`` has a row for each term: its ``lang``, the language's number of sources
    as ``width``, its ``total``, and the ``places`` of the sources that have it with their
    ``counts``. Sources that lack it have level 0. A table may come in several parts.
    """
    in_order = terms.repartitionByRange("lang", "total", "term").sortWithinPartitions("lang", "total")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            borders = [i for i in range(1, len(langs)) if langs[i] != langs[i - 1]]
            for start, end in zip([0, *borders], [*borders, len(langs)], strict=True):
                for at in range(start, end, BLOCK_TERMS):
                    part = batch.slice(at, min(BLOCK_TERMS, end - at))
                    for cells in _products(_levels(part)):
                        columns = [pa.array(c.astype(np.int64)) for c in cells]
                        yield pa.RecordBatch.from_arrays([pa.array([langs[start]] * len(cells[0])), *columns], names)

    names = ["lang", "a", "level_a", "b", "level_b", "terms"]
    return in_order.select("lang", "width", "places", "counts").mapInArrow(run, "lang string, a long, level_a long, b long, level_b long, terms long")


def _levels(part: pa.RecordBatch) -> np.ndarray:
    """The counts as a matrix of terms by sources."""
    places, counts = part.column(2), part.column(3)
    levels = np.zeros((len(part), part.column(1)[0].as_py()), np.int64)
    row = np.repeat(np.arange(len(part)), places.value_lengths().to_numpy())
    levels[row, places.flatten().to_numpy()] = counts.flatten().to_numpy()
    return levels


def _products(levels: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The joint tables of a block of terms as cells ``a, level_a, b, level_b, terms``.

    Blocks with very many levels are halved first, down to a few terms. Indicators are
    0 or 1 and blocks have few terms, so single precision holds every sum exactly.
    """
    by_source = [np.unique(column, return_inverse=True) for column in levels.T]
    sizes = np.array([len(values) for values, _ in by_source])
    if sizes.sum() > BLOCK_COLUMNS and len(levels) > 64:
        for half in np.array_split(levels, 2):
            yield from _products(half)
        return
    first = np.cumsum(sizes) - sizes
    source = np.repeat(np.arange(len(sizes)), sizes)
    level = np.concatenate([values for values, _ in by_source])
    hot = np.zeros((len(levels), len(level)), np.float32)
    for at, (_, inverse) in zip(first, by_source, strict=True):
        hot[np.arange(len(levels)), at + inverse] = 1
    for a in range(0, len(level), BLOCK_COLUMNS):
        for b in range(a, len(level), BLOCK_COLUMNS):
            product = hot[:, a : a + BLOCK_COLUMNS].T @ hot[:, b : b + BLOCK_COLUMNS]
            i, j = np.nonzero(product)
            found = product[i, j]
            i, j = i + a, j + b
            ahead = source[i] < source[j]
            i, j = i[ahead], j[ahead]
            yield source[i], level[i], source[j], level[j], found[ahead]


def share(count: Column, size: Column, kinds: Column) -> Column:
    """A term's smoothed share of a source in thousand-millionths, at least 1."""
    return F.lit(1) + F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(UNIT), (size + kinds).cast("decimal(20,0)"))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def audit_sources(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language.

    Each language keeps the terms that at least ``LEAST_DOCS`` of its documents hold.
    ``pair`` rows give the divergence from every other source of the language, summed
    over all kept terms (0 if there are none). ``term`` rows give the up to
    ``top_terms`` terms that the source has more often than its language as a whole,
    and by how much. Larger values come first, then items in byte order. All
    arithmetic is on whole numbers. NULL texts, languages and sources count as ''.
    Repeated rows are documents of their own, other columns are ignored, and an
    empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession)
    named = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    of_lang = Window.partitionBy("lang")
    groups = scratch.store(
        named.select("lang", "source", (F.row_number().over(of_lang.orderBy("source")) - 1).alias("place"), F.count(F.lit(1)).over(of_lang).cast("int").alias("width"))
    )
    placed = count_terms(docs).join(small(groups), ["lang", "source"])
    by_term = placed.groupBy("lang", "width", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("place", "n")).alias("found"))
    terms = scratch.store(by_term.where(F.col("docs") >= LEAST_DOCS).select("lang", "width", "term", "total", F.col("found.place").alias("places"), F.col("found.n").alias("counts")))

    each = terms.select("lang", "term", "total", F.explode(F.arrays_zip("places", "counts")).alias("c")).select("lang", "term", "total", F.col("c.places").alias("place"), F.col("c.counts").alias("n"))
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kinds"), F.sum("total").alias("lang_size"))
    sizes = each.groupBy("lang", "place").agg(F.sum("n").alias("size"))
    sources = scratch.store(groups.join(langs, "lang", "left").join(sizes, ["lang", "place"], "left").select("lang", "source", "place", "kinds", "lang_size", F.coalesce("size", F.lit(0)).alias("size")))

    one = sources.select("lang", F.col("source").alias("source_a"), F.col("place").alias("a"), "kinds", F.col("size").alias("size_a"))
    other = sources.select("lang", F.col("source").alias("source_b"), F.col("place").alias("b"), F.col("size").alias("size_b"))
    cells = joint_tables(terms).join(small(one), ["lang", "a"]).join(small(other), ["lang", "b"])
    p, q = share(F.col("level_a"), F.col("size_a"), F.col("kinds")), share(F.col("level_b"), F.col("size_b"), F.col("kinds"))
    priced = cells.select("lang", "source_a", "source_b", "terms", p.alias("p"), q.alias("q"))
    total = lambda x, y: F.sum((F.col("terms") * divergence(F.col(x), F.col(y)).cast("decimal(20,0)")).cast(EXACT)).cast("long")
    sums = priced.groupBy("lang", "source_a", "source_b").agg(total("p", "q").alias("there"), total("q", "p").alias("back"))
    both = F.explode(F.array(
        F.struct(F.col("source_a").alias("source"), F.col("source_b").alias("item"), F.col("there").alias("value")),
        F.struct(F.col("source_b").alias("source"), F.col("source_a").alias("item"), F.col("back").alias("value")),
    ))
    known = sums.select("lang", both.alias("r")).select("lang", "r.*")
    every = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = every.join(known, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    own, usual = share(F.col("n"), F.col("size"), F.col("kinds")), share(F.col("total"), F.col("lang_size"), F.col("kinds"))
    marked = each.join(small(sources), ["lang", "place"]).select("lang", "source", "term", own.alias("p"), usual.alias("q")).where("p > q")
    apart = marked.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(apart.withColumn("rank", rank).where(F.col("rank") <= top_terms))
