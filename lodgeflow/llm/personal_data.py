"""Personal data in texts: patterns propose, checksums confirm, context decides.

A pattern proposes spans. Card numbers must pass the Luhn check and bank
account numbers the mod-97 check. Spans that no checksum can confirm start with
a low score and are only taken when a word such as "phone" or "token" stands
close before them. Everything runs as built-in expressions on whole texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``context`` words raise the score of a span by 0.4; 0.5 is needed.
    Every match contains ``sign``, so texts without it need no search."""

    name: str
    pattern: str
    score: float
    context: str | None = None
    sign: str = ""


# Possessive repeats keep long runs of digits or letters linear. \G lets a match
# begin right after the one before it; any other match begins at the start of a run.
# Looking at the first character before looking behind it passes over most of a text quickly.
EMAIL = Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, sign="@")
IP = Kind("ip", r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.7)
CARD = Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.9)
PHONE = Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, sign="+")
IBAN = Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}\b", 0.9)
LOCAL_PHONE = Kind(
    "local_phone", r"(?=[(0-9])(?<![0-9+().-])(?<![0-9+().-]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])", 0.2,
    r"(?i)\b(phone|telephone|mobile|call|fax|tel|telefon|teléfono|téléphone)\b",
)
NATIONAL_ID = Kind("national_id", r"(?=[0-9])(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.2, r"(?i)\b(ssn|social\x20security|tax\x20id|passport|ausweis|pasaporte|passeport)\b")
# Long strings with a digit are often hashes or names of files; only words before them tell that they open something.
SECRET = Kind(
    "secret", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+", 0.2,
    r"(?i)(\b|_)(token|secret|password|passwd|credentials?|(api|access|private)[\x20_-]?key)\b",
)
# Keys whose first letters say what they are.
ACCESS_KEY = Kind("access_key", r"(?=[Ag])\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36})\b", 0.9)
ALWAYS = (EMAIL, IP, CARD, PHONE)
SCORED = (IBAN, LOCAL_PHONE, NATIONAL_ID, SECRET, ACCESS_KEY)
NEAR = 40
CHUNK = 512


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and one array column per kind of ``start, end`` spans in characters, end exclusive.

    NULL text counts as empty and has no spans. Repeated rows give repeated
    results. Other columns are ignored.
    """
    text = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    cut = text.select("doc_id", "text", *[_cut(k).alias(k.name) for k in ALWAYS + SCORED])
    placed = cut.select("doc_id", "text", *[_placed(F.col(k.name)).alias(k.name) for k in ALWAYS + SCORED])
    checks = {"ip": _ip_parts_fit, "card": _luhn, "phone": _phone_length, "iban": _mod97}

    def accepted(kind: Kind) -> Column:
        def holds(span: Column) -> Column:
            score = F.lit(kind.score)
            if kind.context:
                before = F.substring(F.col("text"), F.greatest(F.lit(1), span.start - NEAR + 1), F.least(F.lit(NEAR), span.start))
                score = score + F.when(before.rlike(kind.context), 0.4).otherwise(0.0)
            valid = checks[kind.name](span.hit) if kind.name in checks else F.lit(True)
            return valid & (score >= 0.5)

        spans = F.filter(kind.name, holds)
        return F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"))).alias(kind.name)

    return placed.select("doc_id", *[accepted(k) for k in ALWAYS + SCORED])


def describe(spans: dict[str, Column]) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined, by kind and then by start."""

    def part(kind: str, found: Column) -> Column:
        return F.transform(found, lambda s: F.concat(F.lit(f"{kind}:"), s.start.cast("string"), F.lit(":"), s.end.cast("string")))

    return F.array_join(F.concat(*[part(k, c) for k, c in spans.items()]), ",")


def _cut(kind: Kind) -> Column:
    """The matches and the lengths of the text before each of them."""
    text = F.col("text")
    cut = F.struct(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hits"),
        F.transform(F.split(text, kind.pattern, -1), lambda piece: F.length(piece).cast("long")).alias("gaps"),
    )
    return F.when(text.contains(kind.sign) & text.rlike(kind.pattern), cut)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` needs it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _placed(cut: Column) -> Column:
    """Matches with their places, as running sums of the lengths before them."""

    def spans(found: Column) -> Column:
        steps = F.transform(found.hits, lambda h, i: F.get(found.gaps, i) + F.length(h))
        placed = F.arrays_zip(_bound(steps, _running).alias("end"), found.hits.alias("hit"))
        return F.transform(placed, lambda x: F.struct((x["end"] - F.length(x["hit"])).alias("start"), x["end"].alias("end"), x["hit"].alias("hit")))

    return F.coalesce(F.when(cut.isNotNull(), _bound(cut, spans)), F.array().cast("array<struct<start:bigint,end:bigint,hit:string>>"))


def _running(values: Column) -> Column:
    """Running sums of an array, by chunks so that very many matches stay cheap."""

    def scan(part: Column) -> Column:
        empty = F.struct(F.array().cast("array<bigint>").alias("sums"), F.lit(0).cast("bigint").alias("last"))
        return F.aggregate(part, empty, lambda a, x: F.struct(F.concat(a.sums, F.array(a.last + x)).alias("sums"), (a.last + x).alias("last")), lambda a: a.sums)

    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / CHUNK).cast("int")), lambda k: scan(F.slice(values, k * CHUNK + 1, F.lit(CHUNK))))

    def joined(chunks: Column) -> Column:
        ends = scan(F.transform(chunks, lambda c: F.element_at(c, -1)))
        return _bound(ends, lambda e: F.flatten(F.transform(chunks, lambda c, k: _bound(F.coalesce(F.get(e, k - 1), F.lit(0)), lambda before: F.transform(c, lambda x: x + before)))))

    return _bound(chunks, joined)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _ip_parts_fit(hit: Column) -> Column:
    """Four parts of at most 255; leading zeros don't count."""
    return F.forall(F.split(hit, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.coalesce(F.try_to_number(F.right(p, F.lit(3)), F.lit("999")), F.lit(0)) <= 255))


def _phone_length(hit: Column) -> Column:
    return F.length(_digits(hit)).between(8, 15)


def _luhn(hit: Column) -> Column:
    """16 to 19 digits whose weighted sum is a multiple of ten."""

    def passes(digits: Column) -> Column:
        def part(i: Column) -> Column:
            digit = F.greatest(F.ascii(F.substring(digits, -i, F.lit(1))) - 48, F.lit(0))
            return F.when(i % 2 == 1, digit).otherwise(F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit))

        total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + part(i))
        return F.when(F.length(digits).between(16, 19), total % 10 == 0).otherwise(False)

    return _bound(_digits(hit), passes)


def _mod97(hit: Column) -> Column:
    """An account number with its first four characters moved to the end, letters as 10 to 35, leaves 1."""
    plain = F.replace(hit, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    codes = F.transform(F.split(turned, ""), lambda c: F.ascii(c))
    return F.aggregate(codes, F.lit(0), lambda a, c: F.when(c >= 65, (a * 100 + c - 55) % 97).otherwise((a * 10 + F.greatest(c - 48, F.lit(0))) % 97)) == 1
