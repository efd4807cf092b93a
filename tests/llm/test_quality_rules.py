"""Quality counts against plain Python, and limits that follow each group. All texts are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from lodgeflow.llm import quality_rules
from tests.llm.test_corpus_operators import ODD, prose, table


def counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_equal_plain_python(spark):
    rng = random.Random(3)
    pieces = ["a", "b", "c", "the", "é#", "$", "\U0001f600", "x|y"]
    texts = ["".join(rng.choice(pieces) + rng.choice([" ", " ", " ", "\n", "\t", "\r\n", ""]) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    texts += [t for t in ODD if not isinstance(t, tuple) and len(t or "") < 5000]
    rows = quality_rules.judge(table(spark, texts)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r.doc_id: tuple(r[n] for n in names) for r in rows} == {i: counts(t) for i, t in enumerate(texts)}


def marked(words, share, seed):
    rng = random.Random(seed)
    return " ".join(w + ("#" if rng.random() < share else "") for w in prose(words, seed).split())


def test_each_group_has_its_own_limit(spark):
    # A source of lists marks a quarter of its words; elsewhere the same share is unusual.
    texts = [marked(120, 0.25 if i % 2 else 0.02, i) for i in range(600)] + [marked(120, 0.25, 600), marked(120, 0.25, 601), marked(120, 1, 602), marked(120, 1, 603)]
    docs = table(spark, texts, sources=("prose", "lists"))
    limits = {r.of_source: r for r in quality_rules.thresholds(quality_rules.sketches(quality_rules.measure(docs))).collect()}
    assert limits["lists"].symbols_usual > 5 * limits["prose"].symbols_usual
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs).collect()}
    assert all(kept[i] for i in range(600)) and [kept[i] for i in range(600, 604)] == [False, True, False, False]


def test_sketches_of_parts_merge(spark):
    """Limits for rows that come later can use the sketches of earlier ones."""
    measured = quality_rules.measure(table(spark, [marked(80, i / 400, i) for i in range(400)])).persist()
    whole = quality_rules.thresholds(quality_rules.sketches(measured)).first().symbols_usual
    parts = quality_rules.sketches(measured.where("doc_id % 2 = 0")).unionAll(quality_rules.sketches(measured.where("doc_id % 2 = 1")))
    merged = parts.agg(F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("symbols"), F.lit(quality_rules.USUAL))).first()[0]
    assert abs(merged - whole) < 0.03
