"""Fill-in-the-middle examples against plain string slicing, and exact round trips. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lodgeflow.llm import fill_in_middle as fim
from tests.llm.test_corpus_operators import ODD, table

UNITS = re.compile("[A-Za-z]+|[^A-Za-z]")


def by_slicing(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_slicing_and_restore(spark):
    rng = random.Random(4)
    letters = ["a", "Z", "word", " ", "é", "́", "語", "\U0001f600", "<", "P>", "S", "[", "`", "{", "@", "\n", "\r\n", "<M", "7"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(400)]
    texts += [t for t in ODD if not isinstance(t, tuple)] + [(None, "no id here"), (3, "an id that is there twice"), "a <P> b", "<S>", "a<M>"]
    docs = table(spark, texts).repartition(3)
    rows = fim.restore(fim.fill_in_middle(docs)).collect()
    given = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    assert sorted(map(str, map(tuple, rows))) == sorted(str((i, *by_slicing(i, t), t or "")) for i, t in given)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_an_empty_table_gives_no_examples(spark):
    assert fim.restore(fim.fill_in_middle(table(spark, ["x"]).where("false"))).collect() == []


@pytest.mark.parametrize("form", ["psm", "spm", "plain"])
def test_every_cut_can_be_undone(form):
    text = "ab<é 語>".encode()
    for first in range(len(text) + 1):
        for second in range(first, len(text) + 1):
            assert fim.restore_text(fim.rearrange(text, first, second, form), form) == text


def test_another_seed_cuts_elsewhere(spark):
    docs = table(spark, ["one two three four five six seven"] * 40)
    first, second = (fim.fill_in_middle(docs, seed=s).agg(F.sum("prefix_chars")).first()[0] for s in (1, 2))
    assert first != second
