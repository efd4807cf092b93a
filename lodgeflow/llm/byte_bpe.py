"""Byte-pair encoding by backtracking, and decoding by an offset table.

A token sequence is what the merges of byte-pair encoding produce exactly when
every adjacent pair of tokens is: no merge may reach across their border before
both are complete. So a word is encoded by taking the longest token at each
place, found for all places in one Aho-Corasick pass, and stepping back to a
shorter one where a pair is not compatible. A place that led nowhere is never
tried again, which keeps the time linear in the word's length.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

# The words of byte-level vocabularies: contractions, then letters, digits or other signs with one leading space, then white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
IDS = ArrayType(IntegerType())
CACHED_WORDS = 400_000
BATCH_CHARS = 4_000_000
# Decoding holds some hundred bytes of offsets for each id of a slice.
BATCH_IDS = 250_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenBytes:
    """The bytes of every token of a vocabulary file, laid end to end, with each token's offset."""

    def __init__(self, spec: str):
        self._read(json.loads(spec))

    def _read(self, parsed: dict) -> None:
        letters, vocab = _byte_letters(), parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.bytes: list[bytes] = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.bytes[i] = token.encode() if token in self.special else bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.sizes = np.array([len(t) for t in self.bytes], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)[:-1]])
        self.table = np.frombuffer(b"".join(self.bytes), np.uint8)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """Texts of consecutive id lists that end at ``ends``; bytes that form no character become U+FFFD."""
        sizes = self.sizes[ids]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        data = self.table[np.repeat(self.offsets[ids] - upto[:-1], sizes) + np.arange(upto[-1])].tobytes()
        cuts = upto[np.concatenate([[0], ends])]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


class ByteBpe(TokenBytes):
    """All tables of one vocabulary file in the JSON format of byte-level BPE tokenizers."""

    def _read(self, parsed: dict) -> None:
        super()._read(parsed)
        vocab, merges = parsed["model"]["vocab"], parsed["model"]["merges"]

        # rank of the merge of two tokens; how each token was made
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for order, pair in enumerate(merges):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = vocab[left], vocab[right]
            self.rank[a, b] = order
            self.made.setdefault(vocab[left + right], (order, a, b))

        self.automaton = ahocorasick.Automaton()
        ids = {}
        for token, i in vocab.items():
            if token not in self.special:
                ids[self.bytes[i]] = i
                self.automaton.add_word(self.bytes[i].decode("latin-1"), (i, len(self.bytes[i])))
        self.automaton.make_automaton()
        self.shorter = [next((ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ids), -1) for t in self.bytes]
        self.compatible: dict[int, bool] = {}  # by the left token's id in the upper bits and the right one's in the lower
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words = regex.compile(PATTERN)
        self.cache = _Words(self)
        self.spaced = _SpacedWords(self)
        self.lengths = self.sizes.tolist()

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens can stand side by side: no merge joins an end of the
        left one with a beginning of the right one before those are merged inwards.
        Of merges with equal rank, the leftmost comes first."""
        known = self.compatible.get(left << 32 | right)
        if known is None:
            known = self.compatible[left << 32 | right] = self._fits(left, right)
        return known

    def _fits(self, left: int, right: int) -> bool:
        rank = self.rank
        beginnings = self._border(right, 1)
        for x, inward_x in self._border(left, 2):
            for y, inward_y in beginnings:
                joined = rank.get((x, y))
                if joined is not None and joined < inward_x and joined <= inward_y:
                    return False
        return True

    def _border(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts of a token at its right (2) or left (1) end, each with the rank of the merge that takes it in."""
        parts, inward = [], float("inf")
        while token >= 0:
            parts.append((token, inward))
            made = self.made.get(token)
            inward, token = (made[0], made[side]) if made else (0, -1)
        return parts

    def encode_word(self, word: bytes) -> list[int]:
        """Longest matches one after another, if every pair of them is compatible; else by backtracking."""
        letters = word.decode("latin-1")
        found = [token for _, (token, _) in self.automaton.iter_long(letters)]
        compatible, last = self.compatible, found[0]
        for token in found[1:]:
            fits = compatible.get(last << 32 | token)
            if not (self.fits(last, token) if fits is None else fits):
                return self._backtrack(word, letters)
            last = token
        return found

    def _backtrack(self, word: bytes, letters: str) -> list[int]:
        longest = [0] * len(word)
        for end, (token, size) in self.automaton.iter(letters):
            longest[end - size + 1] = token  # ends only grow, so the last is the longest
        compatible, sizes, shorter = self.compatible, self.lengths, self.shorter
        out: list[int] = []
        last, at, token, dead = -1, 0, longest[0], set()
        while True:
            end = at + sizes[token]
            if end not in dead:
                fits = last < 0 or compatible.get(last << 32 | token)
                if self.fits(last, token) if fits is None else fits:
                    out.append(token)
                    if end == len(word):
                        return out
                    last, at, token = token, end, longest[end]
                    continue
            token = shorter[token]
            while token < 0:
                dead.add(at)
                token = out.pop()
                at -= sizes[token]
                last = out[-1] if out else -1
                token = shorter[token]

    def forget(self, most: int) -> None:
        """Empty the caches that hold more than this many entries."""
        for known in (self.cache, self.spaced, self.compatible):
            if len(known) > most:
                known.clear()

    def encode(self, text: str) -> bytes:
        """The ids of a text as consecutive 32-bit integers."""
        self.forget(CACHED_WORDS)
        if self.cut_special is None or not any(map(text.__contains__, self.special)):
            return self._encode_plain(text)
        parts = self.cut_special.split(text)
        return b"".join(np.int32(self.special[p]).tobytes() if p in self.special else self._encode_plain(p) for p in parts)

    def _encode_plain(self, text: str) -> bytes:
        """Encoded by stretches between single spaces where all spaces are single, else word by word."""
        first, *rest = text.split(" ")
        try:
            if first and not first[-1].isspace():
                return self._encode_words(first) + b"".join(map(self.spaced.__getitem__, rest))
        except _NextToSpace:
            pass
        return self._encode_words(text)

    def _encode_words(self, text: str) -> bytes:
        return b"".join(map(self.cache.__getitem__, self.words.findall(text)))


class _NextToSpace(Exception):
    """White space beside a space: the border between words depends on what follows."""


class _Words(dict):
    """Encoded words; a missing one is encoded when first asked for."""

    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = array("i", self.bpe.encode_word(word.encode())).tobytes()
        return ids


class _SpacedWords(_Words):
    """Encoded stretches of text between single spaces, each with the space before it."""

    def __missing__(self, stretch: str) -> bytes:
        if not stretch or stretch[0].isspace() or stretch[-1].isspace():
            raise _NextToSpace
        ids = self[stretch] = self.bpe._encode_words(" " + stretch)
        return ids


_loaded: dict[tuple[type, int], TokenBytes] = {}


def _tables(spec, kind: type[TokenBytes]) -> TokenBytes:
    """The tables of a broadcast vocabulary, built once in each worker."""
    key = kind, hash(spec.value)
    if key not in _loaded:
        _loaded[key] = kind(spec.value)
    return _loaded[key]


def _slices(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Runs of rows whose sizes add up to about ``most``, to bound memory."""
    start = total = 0
    for i, n in enumerate(sizes):
        total += n
        if total >= most:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(sizes):
        yield start, len(sizes)


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file (a megabyte or two) on the driver's disk."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` for each row; the texts of special tokens become those tokens, NULL counts as empty.

    ``vocabulary`` is the text of the vocabulary file. Documents are encoded
    where they are read, with no shuffle. Other columns are ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    carried = rows.schema["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tables(spec, ByteBpe)
        for batch in batches:
            texts = batch.column(1)
            for a, b in _slices(pa.compute.binary_length(texts).to_pylist(), BATCH_CHARS):
                encoded = [bpe.encode(t) for t in texts[a:b].to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in encoded)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], ids], ["doc_id", "ids"])
        # The worker may go on with other work, which needs the room.
        bpe.forget(0)

    return rows.mapInArrow(run, StructType([carried]).add("ids", IDS))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, text`` for rows of ``doc_id, ids``; NULL ids give an empty text."""
    spec = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    rows = encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    carried = rows.schema["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tables(spec, TokenBytes)
        for batch in batches:
            for a, b in _slices(pa.compute.list_value_length(batch.column(1)).to_pylist(), BATCH_IDS):
                part = batch.slice(a, b - a)
                lists = part.column(1)
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                ends = np.cumsum(pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(bpe.decode(ids, ends), pa.string())], ["doc_id", "ids", "text"])

    return rows.mapInArrow(run, StructType([carried]).add("ids", IDS).add("text", "string"))
