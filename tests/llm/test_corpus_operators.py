"""Corpus operators on small tables built here, against brute force, round trips and held-out accuracy.

All texts, names and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodgeflow.llm import byte_bpe, exact_dedup, language_id, mixing, personal_data, pitman_yor, quality_rules, substring_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `row` string, `name` string"
PROSE = random.Random(7)
WORDS = ["".join(PROSE.choices("abcdefghilmnoprstu", k=PROSE.randint(2, 9))) for _ in range(600)]


def prose(words, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def table(spark, texts, sources=("s",), langs=("en",)):
    """Documents with columns whose names an operator might use itself; ids as given or by place."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, langs[k % len(langs)], sources[k % len(sources)], None, "r", "n") for k, (i, t) in enumerate(pairs)], SCHEMA)


LONG = prose(9000, 1)
ODD = [None, "", " \t\n", "one", "Ein Wort mehr", LONG, LONG, prose(60, 2), (None, prose(60, 2)), (3, "one"), "the \U0001f600 end\r\nthe \U0001f600 end", "!!! ### 123", "aaaa " * 400]


def test_exact_duplicates(spark):
    texts = [None, "", " ", "\n", "a b", "a \t b", "a b ", LONG, LONG.replace(" ", "  "), LONG + " x", LONG[:-1] + "#"]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    rows = exact_dedup.exact_duplicates(table(spark, texts), block_chars=64).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == want


@pytest.mark.parametrize("crowded", [2_000, 1])
def test_repeated_strings_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    shared = prose(50, 20)
    texts = [f"{prose(30, 21)} {shared} {prose(9, 22)}", f"{shared}", f"é {shared[40:]} {prose(40, 23)}", "ab" * 300, prose(80, 24), shared[:199], None]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    want = []
    for d in data:
        gone = {j for i in range(len(d) - 199) if seen[d[i : i + 200]] > 1 for j in range(i, i + 200)}
        want.append((len(d), len(gone), sum(j - 1 not in gone for j in gone), bytes(b for j, b in enumerate(d) if j not in gone)))
    rows = substring_dedup.remove_repeated_strings(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == want


def edits(a, b):
    """The edit distance of two texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), byte_bpe.ByteBpe(byte_bpe.read_vocabulary(path))
    rng = random.Random(5)
    pieces = ["a", "aa", "the", "ing", " ", "  ", "\n", "\t", "é", "ß", "12", "'s", "日本", "\U0001f600", "<|endoftext|>", "!!", " ", "\x1c"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 30)))
        assert list(memoryview(own.encode(text)).cast("i")) == library.encode(text, add_special_tokens=False).ids, text


def test_personal_data_spans(spark):
    text = "mail a.b@c.org+d@e.de card 4111 1111 1111 1111, not 4111 1111 1111 1112; ip 1.2.3.255 1.2.3.256 +1 (619) 555-0053 call 619 555 0199 or 619 555 0198x DE89 3704 0044 0532 0130 00"
    row = personal_data.find_personal_data(table(spark, [text])).first()
    found = {k: [text[s.start : s.end] for s in row[k]] for k in ("email", "card", "ip", "phone", "iban", "local_phone")}
    assert found["email"] == ["a.b@c.org", "+d@e.de"] and found["card"] == ["4111 1111 1111 1111"] and found["ip"] == ["1.2.3.255"]
    assert found["phone"] == ["+1 (619) 555-0053"] and found["iban"] == ["DE89 3704 0044 0532 0130 00"] and "619 555 0199" in found["local_phone"]


def test_mixing_meets_weights_and_budget(spark):
    texts = [prose(20, i) for i in range(600)]
    docs = table(spark, texts, sources=("big", "big", "big", "big", "small"))
    rows = mixing.mix_sources(docs, entropy=1.0, max_passes=None).groupBy("row.source").agg(F.sum(F.size(F.split("row.text", " "))).alias("n"), F.first("weight").alias("w")).collect()
    for r in rows:
        assert abs(r.w - 0.5) < 0.01 and abs(r.n - 6000) <= 60
    limited = mixing.mix_sources(docs, entropy=1.0, max_passes=2.0).groupBy("row.source", "row.doc_id").count()
    assert limited.agg(F.max("count")).first()[0] == 2


def test_quality_limits_follow_the_group(spark):
    plain = [prose(40, i) for i in range(60)]
    marked = [" ".join(w + "###" for w in prose(40, i).split()) for i in range(3)]
    rows = quality_rules.judge(table(spark, plain + marked + ["few words"])).orderBy("doc_id").collect()
    assert all(r.kept for r in rows[:60]) and not any(r.kept for r in rows[60:]) and rows[-1].base_failed


def test_languages_of_held_out_texts():
    rng = random.Random(1)
    make = {"aa": "abcde ", "bb": "vwxyz "}
    sample = [(k, "".join(rng.choices(v, k=64)).encode()) for k, v in make.items() for _ in range(60)]
    net = language_id.train(sample, steps=60)
    for k, v in make.items():
        assert net.languages[int(net.pool(["".join(rng.choices(v, k=200)).encode()])[0].argmax())] == k


def test_scores_of_held_out_texts_beat_single_word_counts(spark):
    rng = random.Random(2)
    texts = [" ".join(w for _ in range(40) for w in rng.choice([("red", "fox"), ("blue", "sky"), ("old", "oak")])) + f" rare{i}" for i in range(60)]
    rows = pitman_yor.score_texts(table(spark, texts), F.col("doc_id") % 5 != 1).where("not learned").collect()
    assert len(rows) == 12 and all(r.score > r.base_score for r in rows)
    assert all(r.n_tokens == 82 and r.n_known == 81 for r in rows)


def test_each_previous_word_has_its_own_restaurant(spark):
    """With 400 different previous words, each followed by one word only, the next word is nearly certain."""
    rng = random.Random(4)
    texts = [" ".join(f"first{k} second{k}" for k in rng.sample(range(400), 200)) for _ in range(60)]
    rows = pitman_yor.score_texts(table(spark, texts), F.col("doc_id") % 5 != 1).where("not learned").collect()
    # Half of the words could be foreseen: what remains is the choice of 200 pairs, each one of 400.
    assert len(rows) == 12 and all(r.score > -200 * math.log10(400) * 1.15 for r in rows)
