"""Approximate nearest neighbours by learned partitions.

A graph that links a bounded sample of vectors to their nearest neighbours is
cut into balanced parts with few links between them. A small network learns from
it in which parts a vector's neighbours lie. It then assigns every vector of the
table to its most probable part, and sends each query to its several most
probable parts, where all vectors are compared exactly. How many parts a query
visits isn't fixed: it follows from the share of neighbours found for sample
vectors that the network hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from lodgeflow.llm.scratch import Scratch

NEAREST = 20
SAMPLE = 8192
HELD_OUT = 1024
LINKS = 10
PART_ROWS, MOST_PARTS = 2048, 256
TARGET_RECALL = 0.95
HIDDEN, STEPS, BATCH = 64, 300, 512
MOST_VISITS = 12
BLOCK_ROWS, BLOCK_QUERIES = 4096, 512
ROUNDING = 1e-12


def nearest_rows(queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` rows with the largest inner product, for each query, in any order."""
    found = [np.argpartition(-(queries[i : i + 512] @ rows.T), k - 1, axis=1)[:, :k] for i in range(0, len(queries), 512)]
    return np.concatenate(found)


def cut_graph(links: np.ndarray, start: np.ndarray, parts: int, rounds: int = 30) -> np.ndarray:
    """A part for each node so that most links stay inside one and none is much larger than the others.

    Nodes move to the part that holds most of their neighbours, those that gain most
    first, as long as it has room: a tenth above the mean.
    """
    nodes, room = np.arange(len(links)), int(np.ceil(1.1 * len(links) / parts))
    part = start.copy()
    ends = np.concatenate([links.ravel(), np.repeat(nodes, links.shape[1])])
    others = np.concatenate([np.repeat(nodes, links.shape[1]), links.ravel()])
    for _ in range(rounds):
        near = np.bincount(ends * parts + part[others], minlength=len(links) * parts).reshape(-1, parts)
        free = room - np.bincount(part, minlength=parts)
        wanted = np.where(free > 0, near, -1).argmax(axis=1)
        gain = near[nodes, wanted] - near[nodes, part]
        movers = np.flatnonzero(gain > 0)
        movers = movers[np.lexsort((-gain[movers], wanted[movers]))]
        target = wanted[movers]
        place = np.arange(len(movers)) - np.searchsorted(target, target)
        movers = movers[place < free[target]]
        if not len(movers):
            break
        part[movers] = wanted[movers]
    return part


def halved(rows: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """A balanced first division: cut at the median of random directions, again and again."""
    part = np.zeros(len(rows), np.int64)
    spans = [(np.arange(len(rows)), 0, parts)]
    while spans:
        members, first, count = spans.pop()
        part[members] = first
        if count > 1:
            left = count // 2
            order = members[np.argsort(rows[members] @ rng.normal(size=rows.shape[1]))]
            cut = len(order) * left // count
            spans += [(order[:cut], first, left), (order[cut:], first + left, count - left)]
    return part


@dataclass
class Router:
    """A network with one hidden layer that tells in which parts a vector's neighbours lie."""

    inward: np.ndarray
    inward_bias: np.ndarray
    outward: np.ndarray
    outward_bias: np.ndarray
    visits: int = 1

    def hidden(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(rows @ self.inward + self.inward_bias, 0)

    def ranked(self, rows: np.ndarray) -> np.ndarray:
        """All parts for each row, the most probable first."""
        return np.argsort(-(self.hidden(rows) @ self.outward + self.outward_bias), axis=1, kind="stable")


def fit_router(sample: np.ndarray, rows: int, k: int) -> Router:
    """A router for a table of ``rows`` vectors, about ``PART_ROWS`` to a part.

    If queries would have to visit more than ``MOST_VISITS`` parts, the vectors have too
    little structure for so many, and fewer, larger parts are tried.
    """
    parts = min(MOST_PARTS, rows // PART_ROWS, len(sample) // (2 * k))
    while parts > 1:
        router = train_router(sample, parts, k)
        if router.visits <= MOST_VISITS:
            return router
        parts //= 2
    return Router(np.zeros((sample.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1))


def train_router(sample: np.ndarray, parts: int, k: int = NEAREST, target: float = TARGET_RECALL, seed: int = 3) -> Router:
    """Fit a router to a sample and choose how many parts to visit for the target recall.

    Neighbours in a sample are farther away than in the whole table, and farther ones
    are more often in other parts, so the recall measured here is a careful estimate.
    """
    rng = np.random.default_rng(seed)
    sample = sample[rng.permutation(len(sample))].astype(np.float32)
    scale = np.float32(np.sqrt(sample.shape[1]) / np.sqrt((sample**2).sum(axis=1).mean()))
    unseen, seen = np.split(sample, [min(HELD_OUT, len(sample) // 8)])
    links = nearest_rows(seen, seen, LINKS + 1)
    part = cut_graph(links, halved(seen, parts, rng), parts)
    wanted = np.zeros((len(seen), parts), np.float32)
    np.add.at(wanted, (np.arange(len(seen))[:, None], part[links]), 1 / links.shape[1])

    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    weights = [draw(seen.shape[1], HIDDEN), np.zeros(HIDDEN, np.float32), draw(HIDDEN, parts), np.zeros(parts, np.float32)]
    router = Router(*weights)
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        picked = rng.integers(0, len(seen), BATCH)
        rows = seen[picked] * scale
        hidden = router.hidden(rows)
        chance = np.exp(np.minimum(hidden @ weights[2] + weights[3], 60))
        error = (chance / chance.sum(axis=1, keepdims=True) - wanted[picked]) / BATCH
        back = (error @ weights[2].T) * (hidden > 0)
        rate = 0.01 * (1 - step / (STEPS + 1))
        for w, g, m, s in zip(weights, [rows.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)], mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    weights[0] *= scale

    home = router.ranked(seen)[:, 0]
    place = np.argsort(router.ranked(unseen), axis=1)
    needed = np.take_along_axis(place, home[nearest_rows(unseen, seen, min(k, len(seen)))], axis=1)
    found = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    router.visits = min(parts, 1 + int(np.searchsorted(found, target)))
    return router


def best(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """``query place, id, score`` of the ``k`` vectors with the largest inner product for each query.

    A matrix product finds all that can be among them. Its last digits depend on where a
    vector stands in the matrix, so scores and ties are settled by sums in a fixed order.
    """
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.finfo(float).max)
    margin = ROUNDING * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    row, col = np.nonzero(rough >= np.maximum(least - margin, -np.finfo(float).max)[:, None])
    score = np.zeros(len(row))
    for q, v in zip(queries.T, vectors.T, strict=True):
        score += q[row] * v[col]
    return first_of(row, ids[col], score, k)


def first_of(row: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best entries of each row: larger scores first, then smaller ids."""
    order = np.lexsort((ids, -score, row))
    row = row[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], ids[order][keep], score[order][keep]


def usable(vector: Column) -> Column:
    """Neither NULL nor zero, and without NULL or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other rows found for each query row.

    Nearness is the inner product of the original vectors in double precision; ties go
    to the smaller id. Every row is a candidate. A query gets all others if there are
    fewer than ``k``. Rows without an id, rows that aren't :func:`usable` and rows of
    another length than most take no part; rows that repeat a query's id count as its own.
    Other columns are ignored, and a table without queries or candidates gives no rows.

    What the driver sees is bounded: about ``SAMPLE`` vectors to fit the router, and the
    size of each part. Parts and their queries are compared block by block, so that a part
    that holds a third of all rows, such as copies of one vector, is spread over many tasks.
    """
    scratch = Scratch(vectors.sparkSession)
    vector = F.col(f"`{vector_col}`")
    known = vectors.where(F.col(f"`{id_col}`").isNotNull() & usable(vector))
    known = known.select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    sizes = known.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known = known.where(F.size("vector") == sizes["width"])
    chance = F.xxhash64(F.xxhash64("id")) / F.lit(2.0**64) + F.lit(0.5)
    sample = known.where(chance < F.lit(SAMPLE / sizes["count"])).select("vector").toArrow().column("vector").combine_chunks()
    distinct = np.unique(sample.flatten().to_numpy().reshape(-1, sizes["width"]), axis=0)
    router = fit_router(distinct, sizes["count"], k)
    parts = len(router.outward_bias)

    routed = scratch.store(_route(known, router))
    held = dict.fromkeys(range(parts), 0) | {r[0]: r[1] for r in routed.groupBy(F.get("parts", F.lit(0))).count().collect()}
    # Enough parts that even the smallest ones hold k others.
    visits = max(router.visits, 1 + int(np.searchsorted(np.cumsum(sorted(held.values())), k + 1)))
    queries = routed.where("query").count()

    key = F.xxhash64("id")
    slices = F.array(*[F.lit(-(-held[p] // BLOCK_ROWS) or 1) for p in range(parts)])
    packed = F.collect_list(F.struct("id", "vector"))
    home = routed.select("id", "vector", F.get("parts", F.lit(0)).alias("part"))
    blocks = home.groupBy("part", F.pmod(key, F.get(slices, F.col("part"))).alias("slice")).agg(packed.alias("rows")).drop("slice")
    asked = routed.where("query").select("id", "vector", F.explode(F.slice("parts", 1, visits)).alias("part"))
    asked = asked.groupBy("part", F.pmod(key, F.lit(-(-queries // BLOCK_QUERIES) or 1)).alias("slice")).agg(packed.alias("queries"))
    found = _compare(asked.join(blocks, "part").select("part", "slice", "queries", "rows"), k)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _route(known: DataFrame, router: Router) -> DataFrame:
    """Each row with its most probable part, and all parts in order for queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ranked = router.ranked(_matrix(batch.column("vector")))
                query = batch.column("query").to_numpy(zero_copy_only=False)
                keep = query[:, None] | (np.arange(ranked.shape[1]) == 0)
                ends = np.concatenate([[0], np.cumsum(keep.sum(axis=1))])
                parts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ranked[keep], pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, parts], [*batch.schema.names, "parts"])

    return known.mapInArrow(run, StructType([*known.schema.fields]).add("parts", ArrayType(IntegerType())))


def _compare(pairs: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each query among the rows of its part; blocks of one part that follow each other are merged."""

    def listed(ids: np.ndarray, held: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids[held[0]]), pa.array(held[1]), pa.array(held[2])], ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, held = None, None, None
        for batch in batches:
            for i in range(len(batch)):
                block = batch.column("part")[i].as_py(), batch.column("slice")[i].as_py()
                queries, rows = batch.column("queries")[i].values, batch.column("rows")[i].values
                if block != current:
                    if held is not None:
                        yield listed(ids, held)
                    current, ids, held = block, queries.field("id").to_numpy(), None
                    asked = _matrix(queries.field("vector")).astype(np.float64)
                fresh = best(asked, rows.field("id").to_numpy(), _matrix(rows.field("vector")).astype(np.float64), ids, k)
                held = fresh if held is None else first_of(*map(np.concatenate, zip(held, fresh, strict=True)), k)
        if held is not None:
            yield listed(ids, held)

    return pairs.mapInArrow(run, "query_id long, vec_id long, score double")
