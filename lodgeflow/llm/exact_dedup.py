"""Exact deduplication by deterministic block naming.

Each normalised text is cut into blocks of a fixed size. The distinct blocks
are sorted and numbered, so equal blocks get equal integer names and different
blocks different ones. Adjacent names are then paired and the pairs named in
the same way, again and again, until one name stands for the whole text. Two
texts have the same final name exactly when they are equal.

All work is grouping and joining. A text held by a third of all rows is one
distinct block in each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.scratch import Scratch
from lodgeflow.llm.text import GAP

BLOCK_CHARS = 2048


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after each run of ASCII white space
    is replaced by one space; NULL counts as empty. ``keep_id`` is the smallest
    id of the group. Rows that repeat both id and text count as one document. A
    NULL id never wins against another id. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    normal = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.regexp_replace(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), GAP, " ").alias("norm"),
    )
    cut = normal.withColumn("blocks", F.when(F.col("norm") == "", F.array("norm")).otherwise(F.regexp_extract_all("norm", F.lit("(?s).{1,%d}" % block_chars), F.lit(0))))

    # The digest only shortens the join key of the next step; names are given to
    # the distinct texts of blocks, and two blocks with one digest stop the run.
    named = scratch.store(_named(cut.select(F.explode("blocks").alias("block")).select(F.unhex(F.sha2("block", 256)).alias("digest"), "block")).drop("block"))
    if not named.groupBy("digest").count().where("count > 1").isEmpty():
        raise ValueError("two different blocks share a SHA-256 digest")
    level = scratch.store(
        cut.select("id", F.unhex(F.sha2("norm", 256)).alias("sha"), F.size("blocks").alias("n"), F.posexplode("blocks").alias("pos", "block"))
        .select("id", "sha", "n", "pos", F.unhex(F.sha2("block", 256)).alias("digest"))
        .distinct()
        .join(named, "digest")
        .select("id", "sha", "n", "pos", "name")
    )

    whole, depth = [_finished(level, 0)], 0
    longest = level.agg(F.max("n")).first()[0] or 0
    while longest > 1:
        depth += 1
        pairs = (
            level.where("n > 1")
            .groupBy("id", "sha", F.ceil(F.col("n") / 2).cast("int").alias("n"), F.floor(F.col("pos") / 2).cast("int").alias("pos"))
            .agg(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"), F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        )
        names = scratch.store(_named(pairs.select("left", "right")))
        level = scratch.store(pairs.join(names, ["left", "right"]).select("id", "sha", "n", "pos", "name"))
        whole.append(_finished(level, depth))
        longest = (longest + 1) // 2

    identity = whole[0]
    for part in whole[1:]:
        identity = identity.unionByName(part)
    groups = identity.groupBy("depth", "name").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return identity.join(groups, ["depth", "name"]).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256")
    )


def _named(values: DataFrame) -> DataFrame:
    """The distinct rows with an integer name each: their places in sorted order.

    Equal rows meet in one partition, where sorting fixes their order; the
    partition's number is the upper part of the name.
    """
    return values.distinct().sortWithinPartitions(*values.columns).withColumn("name", F.monotonically_increasing_id())


def _finished(level: DataFrame, depth: int) -> DataFrame:
    """Documents down to one name; names of different depths are kept apart."""
    return level.where("n = 1").select("id", "sha", F.lit(depth).alias("depth"), "name")
