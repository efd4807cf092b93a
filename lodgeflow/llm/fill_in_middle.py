"""Fill-in-the-middle examples: a text's parts are reordered so that its middle comes last.

The text is cut into prefix, middle and suffix. Sentinels are inserted into a
byte array in front of each part, and two neighbouring blocks change places by
three reversals: each block is reversed, then both together. The same rotation
the other way round restores the text, so nothing but the result and its form is
needed to undo the change.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = (PREFIX, SUFFIX, MIDDLE)
SENTINEL = len(PREFIX)
# prefix-suffix-middle, suffix-prefix-middle, unchanged
PSM, SPM, PLAIN = "psm", "spm", "plain"
PLAIN_PERCENT, SPM_PERCENT = 10, 20
ROWS_AT_ONCE = 256


def unit_starts(text: bytes) -> np.ndarray:
    """Where the units of a UTF-8 text begin: runs of A-Z and a-z, and every other character."""
    data = np.frombuffer(text, np.uint8)
    letter = (data | 32) - np.uint8(97) < 26
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def swap(data: bytearray, start: int, border: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:border`` and ``border:end`` by three reversals."""
    for a, b in ((start, border), (border, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text, cut at two byte offsets, in the order of ``form``."""
    data = bytearray(text)
    if form != PLAIN:
        for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
            data[at:at] = sentinel
        swap(data, first + SENTINEL if form == PSM else 0, second + 2 * SENTINEL, len(data))
    return bytes(data)


def restore_text(output: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` was given."""
    data = bytearray(output)
    if form != PLAIN:
        start, border = (data.index(SUFFIX), data.index(MIDDLE)) if form == PSM else (0, data.index(PREFIX))
        swap(data, start, border, len(data))
        for sentinel in (SUFFIX, MIDDLE, PREFIX):
            at = data.index(sentinel)
            del data[at : at + SENTINEL]
    return bytes(data)


def draws(key: str, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on nothing but the key and the seed."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def _example(text: bytes, key: str, seed: int) -> tuple:
    starts = unit_starts(text)
    cut_a, cut_b, chance, order = draws(key, seed)
    n = len(starts)
    if not n or any(s in text for s in SENTINELS) or chance % 100 >= 100 - PLAIN_PERCENT:
        return n, PLAIN, None, None, text
    offsets = [int(starts[c]) if c < n else len(text) for c in sorted((cut_a % (n + 1), cut_b % (n + 1)))]
    form = SPM if order % 100 < SPM_PERCENT else PSM
    sizes = len(text[: offsets[0]].decode()), len(text[offsets[0] : offsets[1]].decode())
    return n, form, *sizes, rearrange(text, *offsets, form)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for each row.

    The cuts fall between the text's ``n`` units, at places drawn from a hash of
    the id, so a rerun gives the same examples. A tenth of the texts, empty ones and
    those that hold a sentinel already stay plain, without parts. NULL texts count as
    empty, rows without an id share one draw, repeated rows give equal examples, and
    other columns are ignored. Texts are changed where they are read, with no shuffle.
    """
    rows = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"),
        F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")).alias("key"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"),
    )
    schema = StructType([rows.schema["doc_id"]]).add("n", "long").add("form", "string")
    schema = schema.add("prefix_chars", "long").add("middle_chars", "long").add("output", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            made = [_example(t, k, seed) for t, k in zip(batch.column(2).to_pylist(), batch.column(1).to_pylist(), strict=True)]
            n, form, prefix, middle, output = zip(*made, strict=True)
            numbers = [pa.array(x, pa.int64()) for x in (n, prefix, middle)]
            texts = pa.array(output, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), numbers[0], pa.array(form), *numbers[1:], texts], schema.names)

    return rows.mapInArrow(run, schema)


def restore(examples: DataFrame) -> DataFrame:
    """The given rows of :func:`fill_in_middle` with the exact ``text`` rebuilt from ``output`` and ``form``."""
    schema = StructType([*examples.schema.fields]).add("text", "string")
    places = examples.columns.index("output"), examples.columns.index("form")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            outputs, forms = batch.column(places[0]).cast(pa.binary()).to_pylist(), batch.column(places[1]).to_pylist()
            texts = pa.array(map(restore_text, outputs, forms), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], schema.names)

    return examples.mapInArrow(run, schema)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, so that memory follows the longest texts, not the number of rows."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)
