"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent and normalised. An
exponent of 1 keeps the corpus as it is, 0 gives every source the same weight.
The exponent is bisected until the weights reach a target entropy, or until no
source is repeated more often than allowed. The weights are then realised
within a token budget: each source is read in permuted blocks, in whole passes
and one part of a pass, and all sources are spread evenly over the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgeflow.llm.scratch import Scratch
from lodgeflow.llm.text import packed, words

TARGET_ENTROPY = 0.95
MAX_PASSES = 4.0
BLOCK_TOKENS = 1_000_000
KEY_BLOCKS = 4096
PROBES = 31


def fit_exponent(shares: DataFrame, budget: float, entropy: float | None = None, max_passes: float | None = None) -> float:
    """The exponent in [0, 1] that meets the limits, from a table ``tokens`` per source.

    ``entropy`` is the wanted entropy of the weights as a part of the greatest
    possible one; the largest exponent that reaches it is taken. ``max_passes``
    bounds how often a source may be repeated within ``budget`` tokens and is
    kept even if the entropy then falls short. Each step evaluates many
    exponents in one aggregation, so the sources never leave the cluster.
    """
    known = shares.where("tokens > 0")
    total, sources = known.agg(F.sum("tokens"), F.count(F.lit(1))).first()
    if not total or sources < 2:
        return 1.0
    share = F.col("tokens") / F.lit(float(total))
    logs = known.select(F.log(share).alias("log_share"))

    def smallest(holds, low: float = 0.0, high: float = 1.0) -> float:
        """The bracket's end where ``holds`` becomes true, for a condition that stays true above it."""
        while high - low > 1e-6:
            step = (high - low) / (PROBES + 1)
            grid = [low + step * i for i in range(1, PROBES + 1)]
            rows = (
                logs.withColumn("a", F.explode(F.array(*map(F.lit, grid))))
                .groupBy("a")
                .agg(
                    F.sum(F.exp(F.col("a") * F.col("log_share"))).alias("z"),
                    F.sum(F.exp(F.col("a") * F.col("log_share")) * F.col("log_share")).alias("s"),
                    F.max(F.exp((F.col("a") - 1) * F.col("log_share"))).alias("repeat"),
                )
                .select("a", (F.log("z") - F.col("a") * F.col("s") / F.col("z")).alias("entropy"), (F.col("repeat") / F.col("z") * F.lit(budget / total)).alias("passes"))
                .orderBy("a")
                .collect()
            )
            first = next((r.a for r in rows if holds(r)), high)
            low, high = max([low, *(a for a in grid if a < first)]), first
        return high

    exponent = 1.0
    if entropy is not None:
        goal = entropy * logs.select(F.log(F.lit(float(sources)))).first()[0]
        exponent = smallest(lambda r: r.entropy < goal)
    if max_passes is not None:
        exponent = max(exponent, smallest(lambda r: r.passes <= max_passes))
    return exponent


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    budget_tokens: int | None = None,
    entropy: float | None = TARGET_ENTROPY,
    max_passes: float | None = MAX_PASSES,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 17,
) -> DataFrame:
    """The mixed corpus: ``row`` (the document), ``pass``, ``block``, ``place`` and ``weight``.

    A token is a word; the budget defaults to the words of all documents. The
    output order is ``block, place``; every block holds about ``block_tokens``
    tokens in the target weights. A source gets its share of the budget to
    within one document (or one group of rows equal in id and text, which stay
    together). NULL is a source of its own. Documents without words weigh
    nothing: they come once, and once more with each further whole pass.
    """
    scratch = Scratch(docs.sparkSession)
    key = _order_key(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"), seed)
    sizes = scratch.store(docs.select(F.col(f"`{source_col}`").alias("source"), key.alias("key"), F.size(words(F.col(f"`{text_col}`"))).cast("long").alias("tokens")))
    shares = scratch.store(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    total = shares.agg(F.sum("tokens")).first()[0] or 0
    budget = total if budget_tokens is None else budget_tokens
    exponent = fit_exponent(shares, budget, entropy, max_passes)
    plan = scratch.store(_plan(sizes, shares, exponent, budget))

    blocks = max(1, round(budget / block_tokens))
    row = docs.select(packed(docs), F.col(f"`{source_col}`").alias("of"), key.alias("key"))
    turns = row.join(plan, F.col("of").eqNullSafe(F.col("source"))).withColumn("copies", F.col("whole") + (F.col("key") <= F.col("last_key")).cast("int"))
    # Within each pass a document takes a new place, scaled to the source's own length.
    spot = (F.col("pass") - 1 + _unit(F.when(F.col("pass") > F.col("whole"), F.col("key")).otherwise(F.xxhash64("key", "pass")))) / F.greatest("passes", F.lit(1e-9))
    return (
        turns.where("copies > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .withColumn("block", F.least(F.floor(spot * blocks), F.lit(blocks - 1)).cast("long"))
        .select("row", "pass", "block", F.xxhash64("key", "pass", F.lit(seed)).alias("place"), "weight")
    )


def _order_key(doc: Column, text: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc, text)


def _unit(key: Column) -> Column:
    """A 64-bit key as a number in [0, 1)."""
    return key / F.lit(2.0**64) + 0.5


def _plan(sizes: DataFrame, shares: DataFrame, exponent: float, budget: float) -> DataFrame:
    """Per source: weight, passes, whole passes and the last key of the part of a pass.

    The part is found in two steps, so no task sorts a whole source: token sums
    of key blocks give the block in which the quota ends, and only the
    documents of that block are put in order.
    """
    total_weight = shares.where("tokens > 0").agg(F.sum(F.pow("tokens", F.lit(exponent)))).first()[0] or 1.0
    weight = F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(exponent)) / total_weight).otherwise(0.0)
    passes = F.when(F.col("tokens") > 0, F.col("weight") * F.lit(float(budget)) / F.col("tokens")).otherwise(1.0)
    quotas = (
        shares.withColumn("weight", weight)
        .withColumn("passes", passes)
        .withColumn("whole", F.floor(F.col("passes") + 1e-9).cast("int"))
        .withColumn("left", F.greatest(F.lit(0.0), F.col("passes") - F.col("whole")) * F.col("tokens"))
    )
    slot = F.floor(_unit(F.col("key")) * KEY_BLOCKS).cast("int")
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = sizes.groupBy("source", slot.alias("slot")).agg(F.sum("tokens").alias("in_slot")).withColumn("upto", F.sum("in_slot").over(before))
    ends = (
        sums.join(quotas.select(F.col("source").alias("of"), "left"), F.col("source").eqNullSafe(F.col("of")))
        .where("upto - in_slot < left and upto >= left")
        .select("of", F.col("slot").alias("end_slot"), (F.col("left") - F.col("upto") + F.col("in_slot")).alias("rest"))
    )
    order = Window.partitionBy("of").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        sizes.join(ends, F.col("source").eqNullSafe(F.col("of")) & (slot == F.col("end_slot")))
        .withColumn("running", F.sum("tokens").over(order))
        .where("running - tokens < rest")
        .groupBy("of")
        .agg(F.max("key").alias("last_key"))
    )
    return quotas.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "weight", "passes", "whole", F.coalesce("last_key", F.lit(-(2**63))).alias("last_key"))
