"""Personal data against plain Python over random texts. All numbers, names and keys are made up."""

from __future__ import annotations

import random
import re
import time

from lodgeflow.llm import personal_data
from tests.llm.test_corpus_operators import table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0


HOLDS = {
    "email": lambda hit: True,
    "ip": lambda hit: all(int(p) <= 255 for p in hit.split(".")),
    "card": lambda hit: luhn(re.sub("[^0-9]", "", hit)),
    "phone": lambda hit: 8 <= len(re.sub("[^0-9]", "", hit)) <= 15,
}


def spans(row, kind):
    return [(s.start, s.end) for s in row[kind]]


def test_base_kinds_equal_plain_patterns(spark):
    rng = random.Random(12)
    pieces = ["1", "0", "00", "255", "256", "1000", "9", "4111111111111111", "4111 1111 1111 1111", ".", ".", " ", "-", "+", "@", "a", "é", "\U0001f600", "x.y", "(", ")", "\n", "_", "%"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += [".".join(rng.choices(["0", "7", "007", "0000255", "255", "256", "999", "1000"], k=4)) for _ in range(300)]
    for row in personal_data.find_personal_data(table(spark, texts)).collect():
        text = texts[row.doc_id]
        for kind, pattern in PATTERNS.items():
            assert spans(row, kind) == [m.span() for m in re.finditer(pattern, text) if HOLDS[kind](m.group())], (kind, text)


def test_a_text_with_very_many_matches(spark):
    text = " ".join(f"a{i}@b.org 10.0.0.{i % 256}" for i in range(10_000))
    start = time.monotonic()
    row = personal_data.find_personal_data(table(spark, [text])).first()
    assert time.monotonic() - start < 30
    for kind in ("email", "ip"):
        assert spans(row, kind) == [m.span() for m in re.finditer(PATTERNS[kind], text)]


def test_context_decides_where_no_checksum_can(spark):
    key = "0f3a" * 10
    texts = [f'token = "{key}"', f"commit {key} of the tree", f"API_KEY={key}", "his social security number is 123-45-6789", "part 123-45-6789", "AKIA" + "Q1" * 8, "a" * 40]
    rows = personal_data.find_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    found = [{k: texts[r.doc_id][a:b] for k in ("secret", "national_id", "access_key") for a, b in spans(r, k)} for r in rows]
    assert found == [{"secret": key}, {}, {"secret": key}, {"national_id": "123-45-6789"}, {}, {"access_key": texts[5]}, {}]
