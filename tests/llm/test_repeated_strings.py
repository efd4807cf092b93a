"""Removal of repeated strings where very many texts share parts of one passage."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lodgeflow.llm import substring_dedup

SIZE = substring_dedup.LENGTH


def left(texts):
    """What remains of each text when every repeated string is looked up in a full count."""
    seen = Counter(t[i : i + SIZE] for t in texts for i in range(len(t) - SIZE + 1))
    for t in texts:
        gone = {j for i in range(len(t) - SIZE + 1) if seen[t[i : i + SIZE]] > 1 for j in range(i, i + SIZE)}
        yield "".join(c for j, c in enumerate(t) if j not in gone)


@pytest.mark.parametrize("crowded", [2_000, 2])
def test_passages_cut_and_changed_at_many_places(spark, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    rng = random.Random(5)
    noise = lambda most: "".join(rng.choices("abcdefgh ", k=rng.randint(0, most)))
    passage = "".join(rng.choices("abcdefgh ", k=700))
    texts = []
    for _ in range(60):
        start, end = rng.randint(0, 350), rng.randint(400, 700)
        part = passage[start:end]
        if rng.random() < 0.5:
            at = rng.randrange(len(part))
            part = f"{part[:at]}#{part[at + 1 :]}"
        texts.append(noise(150) + part + noise(150))
    rows = substring_dedup.remove_repeated_strings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [bytes(r.kept).decode() for r in rows] == list(left(texts))
