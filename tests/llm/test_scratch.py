"""Intermediate tables and shuffle files go as soon as nothing reads them."""

import os
import tempfile
import time
from pathlib import Path

from pyspark.sql import functions as F

from lodgeflow.llm import byte_bpe
from lodgeflow.llm.scratch import Scratch
from lodgeflow.session import checkpoint_root


def shuffle_files(spark):
    return set(Path(spark.conf.get("spark.local.dir", tempfile.gettempdir())).glob("**/blockmgr-*/*/shuffle_*"))


def tables_left(spark, run):
    """How many intermediate tables remain when an operator has returned, and its rows."""
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("corpus-*/*"))
    found = run()
    return len(set(root.glob("corpus-*/*")) - before), found.collect()


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    stored = Scratch(spark).store(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    waited = time.monotonic() + 20
    while (left := shuffle_files(spark) - before) and time.monotonic() < waited:
        time.sleep(0.2)
    assert not left
    assert {r["count"] for r in stored.collect()} == {142, 143}


def test_an_encoder_forgets_words():
    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    bpe = byte_bpe.ByteBpe(vocabulary)
    ids = bpe.encode("lamps by the harbour")
    assert bpe.cache
    bpe.forget(0)
    assert not bpe.cache and not bpe.spaced and not bpe.compatible
    assert bpe.encode("lamps by the harbour") == ids
