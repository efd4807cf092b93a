"""The corpus operators applied to a folder's ``documents`` table, with production parameters.

Each function takes the session and the folder, and reads every row and whole text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import byte_bpe, exact_dedup, fill_in_middle, language_id, mixing, neighbour_search, personal_data, pitman_yor, quality_rules, source_audit, substring_dedup


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out(doc_id: Column, folds: int) -> Column:
    """A fixed part of all documents, by a checksum of the id, that models don't learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 1, F.lit(False))


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    return quality_rules.judge(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document, learned from the two thirds that aren't held out."""
    docs = documents(spark, folder)
    net = language_id.train(language_id.sample_windows(docs.where(~held_out(F.col("doc_id"), 3))))
    found = language_id.identify(docs, net)
    return found.select("doc_id", held_out(F.col("doc_id"), 3).alias("held_out"), "lang_pred", "score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which a training run reads the documents when sources are mixed to target weights."""
    mixed = mixing.mix_sources(documents(spark, folder))
    return mixed.select("row.doc_id", "row.source", "weight", "pass", "block", "place")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, and the places of all spans."""
    found = personal_data.find_personal_data(documents(spark, folder))
    always = {k.name: F.col(k.name) for k in personal_data.ALWAYS}
    scored = {k.name: F.col(k.name) for k in personal_data.SCORED}
    return found.select(
        "doc_id",
        *[F.size(c).cast("long").alias(f"n_{k}") for k, c in always.items()],
        F.sha2(personal_data.describe(always), 256).alias("base_sha256"),
        personal_data.describe(always | scored).alias("spans"),
        sum((F.size(c) for c in (always | scored).values()), F.lit(0)).cast("long").alias("n_spans"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which document of it stays."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them."""
    spec = vocabulary()
    decoded = byte_bpe.decode(byte_bpe.encode(documents(spark, folder), spec), spec)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once."""
    cut = substring_dedup.remove_repeated_strings(documents(spark, folder))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document, learned from the four fifths that aren't held out."""
    scored = pitman_yor.score_texts(documents(spark, folder), ~held_out(F.col("doc_id"), 5))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's fill-in-the-middle example and of the text restored from it."""
    restored = fill_in_middle.restore(fill_in_middle.fill_in_middle(documents(spark, folder)))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256")
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's vocabulary is from the other sources of its language, and its most telling terms."""
    return source_audit.audit_sources(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other vectors found for every twentieth vector, by id, of the ``embeddings`` table."""
    return neighbour_search.nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
