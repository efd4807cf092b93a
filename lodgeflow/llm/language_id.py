"""Language identification with a small bidirectional gated recurrent network.

The network reads the UTF-8 bytes of a text in both directions, labels every
position with a language and pools the positions' probabilities over the
document. It is trained with numpy by backpropagation through time on a bounded
sample of labelled windows, and then applied to every byte of every document
where the document is read, with no shuffle.

Texts are read in windows of ``WINDOW`` bytes, each starting from an empty
state, so that many windows advance together and memory stays bounded for texts
of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WINDOW = 64
STATES = 5
SAMPLE_PER_LANGUAGE = 1500
STEPS = 260
BATCH = 256
COLUMNS = 4096
BATCH_BYTES = 8_000_000
UNKNOWN = "und"


@dataclass
class Cell:
    """One direction's weights: ``read`` holds a column for each byte, ``turn`` acts on the state.

    Rows are the update gate, the reset gate and the candidate state, ``STATES`` each.
    """

    read: np.ndarray
    turn: np.ndarray

    def run(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The states after each row of ``data`` (positions by windows)."""
        size = self.turn.shape[1]
        state = np.zeros((size, data.shape[1]), np.float32)
        out = np.empty((len(data), size, data.shape[1]), np.float32)
        for i, row in enumerate(data):
            inputs, turned = self.read.take(row, axis=1), self.turn @ state
            gates = inputs[: 2 * size] + turned[: 2 * size]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            fresh = gates[size:] * turned[2 * size :]
            fresh += inputs[2 * size :]
            np.tanh(fresh, out=fresh)
            if keep is not None:
                keep.append((state, gates, turned[2 * size :], fresh))
            state = np.subtract(state, fresh, out=out[i])
            state *= gates[:size]
            state += fresh
        return out

    def gradients(self, data: np.ndarray, kept: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time: gradients of ``read`` and ``turn`` from those of the states."""
        size = self.turn.shape[1]
        pushed = np.zeros_like(wanted[0])
        by_turn = np.zeros_like(self.turn)
        by_input = np.empty((3 * size, *data.shape), np.float32)
        for i in range(len(data) - 1, -1, -1):
            state, gates, turned, fresh = kept[i]
            update, reset = gates[:size], gates[size:]
            pushed = pushed + wanted[i]
            d_fresh = pushed * (1 - update) * (1 - fresh * fresh)
            d_update = pushed * (state - fresh) * update * (1 - update)
            d_reset = d_fresh * turned * reset * (1 - reset)
            by_input[:, i] = np.concatenate([d_update, d_reset, d_fresh])
            d_turned = np.concatenate([d_update, d_reset, d_fresh * reset])
            by_turn += d_turned @ state.T
            pushed = pushed * update + self.turn.T @ d_turned
        ones = np.zeros((data.size, 256), np.float32)
        ones[np.arange(data.size), data.ravel()] = 1
        return by_input.reshape(3 * size, -1) @ ones, by_turn


@dataclass
class Network:
    languages: list[str]
    forward: Cell
    backward: Cell
    label: np.ndarray
    bias: np.ndarray

    def positions(self, data: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each position's language probabilities and the states that they came from."""
        ahead, behind = keep or (None, None)
        states = np.concatenate([self.forward.run(data, ahead), self.backward.run(data[::-1], behind)[::-1]], axis=1)
        chance = self.label @ states
        chance += self.bias[:, None]
        np.exp(chance, out=chance)
        chance /= chance.sum(axis=1, keepdims=True)
        return chance, states

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """The mean probabilities over all positions of each text, one row per text."""
        sizes = np.array([len(t) for t in texts])
        windows = np.maximum(1, -(-sizes // WINDOW))
        first = np.concatenate([[0], np.cumsum(windows)[:-1]])
        data = np.frombuffer(b"".join(t.ljust(w * WINDOW, b"\0") for t, w in zip(texts, windows.tolist(), strict=True)), np.uint8).reshape(-1, WINDOW)
        filled = np.full(len(data), WINDOW)
        filled[first + windows - 1] = sizes - (windows - 1) * WINDOW
        sums = np.empty((len(data), len(self.languages)), np.float32)
        for a in range(0, len(data), COLUMNS):
            part = np.ascontiguousarray(data[a : a + COLUMNS].T).astype(np.intp)
            chance, _ = self.positions(part)
            if (filled[a : a + COLUMNS] < WINDOW).any():
                chance *= np.arange(WINDOW)[:, None, None] < filled[a : a + COLUMNS]
            sums[a : a + COLUMNS] = chance.sum(axis=0).T
        return np.add.reduceat(sums, first) / np.maximum(sizes, 1)[:, None]


def train(windows: list[tuple[str, bytes]], steps: int = STEPS, states: int = STATES, seed: int = 5) -> Network | None:
    """Fit a network to labelled windows; None without any."""
    languages = sorted({lang for lang, _ in windows})
    if not languages:
        return None
    rng = np.random.default_rng(seed)
    scale = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = Network(languages, Cell(scale(3 * states, 256), scale(3 * states, states)), Cell(scale(3 * states, 256), scale(3 * states, states)), scale(len(languages), 2 * states), np.zeros(len(languages), np.float32))
    data = np.frombuffer(b"".join(w[:WINDOW].ljust(WINDOW, b" ") for _, w in windows), np.uint8).reshape(-1, WINDOW).astype(np.intp)
    truth = np.array([languages.index(lang) for lang, _ in windows])
    by_language = [np.flatnonzero(truth == k) for k in range(len(languages))]
    weights = [net.forward.read, net.forward.turn, net.backward.read, net.backward.turn, net.label, net.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        picked = np.array([rng.choice(by_language[k]) for k in rng.integers(0, len(languages), BATCH)])
        batch = np.ascontiguousarray(data[picked].T)
        kept: tuple[list, list] = ([], [])
        chance, states_ = net.positions(batch, kept)
        error = chance
        error[:, truth[picked], np.arange(BATCH)] -= 1
        error /= batch.size
        by_state = net.label.T @ error
        half = states
        grads = [
            *net.forward.gradients(batch, kept[0], by_state[:, :half]),
            *net.backward.gradients(batch[::-1], kept[1], by_state[::-1, half:]),
            np.einsum("tcn,tsn->cs", error, states_, optimize=True),
            error.sum(axis=(0, 2)),
        ]
        rate = 0.03 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, grads, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def sample_windows(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> list[tuple[str, bytes]]:
    """About ``per_language`` windows of each language, from documents chosen by a hash.

    Rows without text or language are left out. What reaches the driver is
    bounded by the number of languages times ``per_language`` windows.
    """
    text, key = F.col(f"`{text_col}`"), F.xxhash64(F.col(f"`{id_col}`").cast("string"), F.length(F.col(f"`{text_col}`")))
    # Characters of up to four bytes fill a window in any script.
    start = F.pmod(key, F.greatest(F.lit(1), F.length(text) - WINDOW)).cast("int") + 1
    rows = labelled.where(F.col(f"`{lang_col}`").isNotNull() & text.rlike(r"\p{L}")).select(F.col(f"`{lang_col}`").alias("lang"), F.substring(text, start, F.lit(WINDOW)).alias("piece"), F.xxhash64(key).alias("key"))
    rates = rows.groupBy("lang").agg((F.lit(float(per_language)) / F.count(F.lit(1))).alias("rate"))
    chosen = rows.join(rates, "lang").where(F.col("key") / F.lit(2.0**64) + 0.5 < F.col("rate"))
    return [(r.lang, r.piece.encode()) for r in chosen.select("lang", "piece").orderBy("lang", "piece").collect()]


def identify(docs: DataFrame, net: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for each row, from its text alone.

    The score is the language's mean probability over all positions. Texts that
    are NULL or have no letter, and all texts when there is no network, are
    ``und`` with score 0. The id
    may be a whole row as one value; other columns are ignored.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    carried = rows.schema["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, waiting, size = [UNKNOWN] * len(batch), [0.0] * len(batch), [], 0

            def settle() -> None:
                for (i, _), chance in zip(waiting, net.pool([t for _, t in waiting]), strict=True):
                    best = int(chance.argmax())
                    names[i], scores[i] = net.languages[best], min(1.0, float(chance[best]))

            for i, value in enumerate(batch.column(1)):
                text = value.as_py()
                if net is not None and text and any(map(str.isalpha, text)):
                    waiting.append((i, text.encode()))
                    size += len(waiting[-1][1])
                if waiting and size >= BATCH_BYTES:
                    settle()
                    waiting, size = [], 0
            if waiting:
                settle()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(run, StructType([carried]).add("lang_pred", "string").add("score", "double"))
