"""The divergence audit against word-by-word sums over built documents. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from lodgeflow.llm import source_audit
from tests.llm.test_corpus_operators import ODD, WORDS, table

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def word_by_word(rows, top):
    """Every source pair's and every term's value from whole word lists."""
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, found in docs.items():
        kept = [t for t, n in found.items() if n >= 3]
        sources = {s: c for (name, s), c in groups.items() if name == lang}
        everything = sum(sources.values(), Counter())

        def shares(counts):
            size = sum(counts[t] for t in kept)
            return [1 + 10**9 * (counts[t] + 1) // (size + len(kept)) for t in kept]

        price = lambda p, q: (p - q) ** 2 // q
        usual = shares(everything)
        for source, counts in sources.items():
            own = shares(counts)
            pairs = [(other, sum(map(price, own, shares(c)))) for other, c in sources.items() if other != source]
            terms = [(t, price(p, q)) for t, p, q in zip(kept, own, usual) if counts[t] and p > q]
            for part, values, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                values.sort(key=lambda v: (-v[1], v[0].encode()))
                out += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(values[:most])]
    return sorted(out)


def check(spark, texts, sources, langs, top=200):
    docs = table(spark, texts, sources, langs).repartition(3)
    rows = [(r.lang, r.source, r.text) for r in docs.collect()]
    assert sorted(map(tuple, source_audit.audit_sources(docs, top).collect())) == word_by_word(rows, top)


def test_audit_equals_word_by_word_sums(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(WORDS[:60], range(60, 0, -1), k=rng.randint(0, 80))) + rng.choice(["", " Äpfel ÄPFEL", " 語語!", " Ab-aB_c"]) for _ in range(150)]
    check(spark, texts, sources=("a", "b", "b", None, "c d"), langs=("en", "de", None), top=5)


def test_audit_of_odd_rows(spark):
    check(spark, ODD, sources=("s", None), langs=("en", None))
    check(spark, [None, "", "once", "12 34"], sources=("s", "t"), langs=("en",))
    check(spark, ["same words here"] * 9, sources=("only",), langs=("en",))
    assert source_audit.audit_sources(table(spark, ["x"]).where("false")).collect() == []


def test_blocks_with_many_levels_add_up():
    levels = np.random.default_rng(2).integers(0, 5000, (700, 6)) * (np.random.default_rng(3).random((700, 6)) < 0.7)
    found = Counter()
    for cells in source_audit._products(levels):
        for a, level_a, b, level_b, terms in zip(*cells, strict=True):
            found[a, level_a, b, level_b] += terms
    assert found == Counter((a, row[a], b, row[b]) for row in levels for a in range(6) for b in range(a + 1, 6))
