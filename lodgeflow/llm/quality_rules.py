"""Quality rules with thresholds learned from the corpus.

Fixed cutoffs suit one language or site and misjudge the next. Here each
measure's usual range is read from quantile sketches kept per language and
source. Sketches merge, so the language's and the corpus's ranges come from the
same ones, and new data can be added later without another look at old texts.
Documents are then joined with the thresholds of their own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.scratch import Scratch
from lodgeflow.llm.text import words

WINDOW = 5
# What is counted in each text, and what it is counted against.
MEASURES = {"symbols": ("n_symbols", "n_words"), "marks": ("n_marks", "n_words"), "capitals": ("n_capitals", "word_chars"), "dup_lines": ("n_dup_lines", "n_lines"), "length": ("word_chars", "n_words")}
# Three quarters of a group lie below its usual rate; up to a quarter may be junk without moving it.
USUAL = 0.75
TIMES_USUAL = 2.0
CHANCE = 4.0
LEAST_GROUP = 200


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Counts per document over its whole text: words, their characters, symbols,
    repeated lines, words in repeated five-word windows, capitals, letters and marks."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    base = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{source_col}`").alias("source"), text.alias("text"))
    split = base.select(
        "doc_id", "lang", "source",
        words(F.col("text")).alias("words"),
        F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.length(F.regexp_replace("text", r"[^!?;:=#*$%&|<>{}\[\]]+", "")).alias("n_marks"),
        F.length(F.regexp_replace("text", r"[^A-Z]+", "")).alias("n_capitals"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    hashed = split.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    windows = hashed.select(
        "doc_id", "lang", "source", "word_chars", "n_symbols", "n_marks", "n_capitals",
        F.size("words").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.when(F.size("hashes") > WINDOW, F.transform(F.sequence(F.lit(0), F.size("hashes") - WINDOW), lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))).alias("windows"),
    )
    # Only texts with a repeated window need its places: equal windows stand side by side when sorted.
    ordered = windows.withColumn(
        "ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))
    ).drop("windows")
    repeated = ordered.withColumn(
        "starts",
        F.sort_array(F.transform(F.filter("ordered", lambda x, i: (x.w == F.get("ordered", i - 1).w) | (x.w == F.get("ordered", i + 1).w)), lambda x: x.i)),
    ).drop("ordered")
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW)))), F.lit(0), lambda a, x: a + x
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    return repeated.select(
        "doc_id", "lang", "source", *[F.col(c).cast("long") for c in counts], F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.col("n_marks").cast("long"), F.col("n_capitals").cast("long"), F.col("n_lines").cast("long"),
    )


def sketches(measured: DataFrame) -> DataFrame:
    """One mergeable quantile sketch of each rate per language and source, from documents with enough words."""
    rates = [F.kll_sketch_agg_double(F.col(count).cast("double") / F.col(of)).alias(k) for k, (count, of) in MEASURES.items()]
    return measured.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("docs"), *rates)


def thresholds(sketched: DataFrame) -> DataFrame:
    """The usual rate of each measure per language and source: the ``USUAL`` quantile of its documents.

    Groups of fewer than ``LEAST_GROUP`` documents use the merged sketches of their language.
    """
    merged = sketched.groupBy("lang").agg(*[F.kll_merge_agg_double(k).alias(f"{k}_all") for k in MEASURES])
    both = sketched.join(merged.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")))
    sketch = lambda k: F.when(F.col("docs") >= LEAST_GROUP, F.col(k)).otherwise(F.col(f"{k}_all"))
    usual = [F.kll_sketch_get_quantile_double(sketch(k), F.lit(USUAL)).alias(f"{k}_usual") for k in MEASURES]
    return both.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *usual)


def is_usual(measure: str) -> Column:
    """Whether a text counts no more than ``TIMES_USUAL`` its group's usual rate explains.

    Short texts vary by chance, so ``CHANCE`` standard deviations of a count come on top,
    that of a single occurrence at least."""
    count, of = MEASURES[measure]
    expected = TIMES_USUAL * F.col(f"{measure}_usual") * F.col(of)
    return F.col(count) <= expected + CHANCE * F.sqrt(F.greatest(expected, F.lit(1.0)))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Every document with its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks fewer than ten words, or more than a fifth of all
    words in five-word windows that occur twice. The rest is kept unless a
    measure is well above what is usual in its group. NULL text has no words; a NULL language
    or source is a group of its own; repeated rows are judged alike.
    """
    scratch = Scratch(docs.sparkSession)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = scratch.store(measure(docs, id_col, text_col, lang_col, source_col).withColumn("base_failed", failed))
    limits = scratch.store(thresholds(sketches(measured.where("not base_failed"))))
    usual = F.lit(True)
    for k in MEASURES:
        usual = usual & is_usual(k)
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    kept = F.when(F.col("base_failed"), False).otherwise(F.coalesce(usual, F.lit(True)))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "lang", "source")
