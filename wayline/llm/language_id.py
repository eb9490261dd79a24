"""Language identification with a bidirectional gated recurrent network over bytes.

One network reads a text forwards, one backwards. At every byte the two states
together give a probability for each language, and a document's probabilities are
the mean over all its bytes. The network is trained here, by backpropagation
through time on a bounded sample of labelled snippets, and is small enough to be
sent with the tasks that score whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
STRIDE = 128  # bytes that are read in one go when scoring; the states start anew after them
ROWS = 2048  # such stretches scored together


@dataclass
class Direction:
    """One gated recurrent layer. The columns of ``read`` are what a byte adds to the reset gate, update gate and candidate."""

    read: np.ndarray  # 3H x 256
    gates: np.ndarray  # 2H x H
    carry: np.ndarray  # H x H

    def step(self, byte: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The gates, the candidate and the next state."""
        width = len(self.carry)
        both = np.take(self.read, byte, axis=1)
        gate, new = both[: 2 * width], both[2 * width :]
        gate += self.gates @ state
        gate *= 0.5
        np.tanh(gate, out=gate)  # the logistic function by way of tanh
        gate += 1
        gate *= 0.5
        new += self.carry @ (gate[:width] * state)
        np.tanh(new, out=new)
        return gate, new, state + gate[width:] * (new - state)


@dataclass
class ByteLanguageModel:
    languages: list[str]
    ahead: Direction
    back: Direction
    out: np.ndarray  # C x 2H
    bias: np.ndarray  # C x 1

    def stretch_sums(self, text: np.ndarray) -> np.ndarray:
        """Sums of each stretch's probabilities (C x N) for bytes ``text`` (T x N); byte 0 is padding."""
        steps, rows, width = len(text), text.shape[1], len(self.ahead.carry)
        read_ahead = np.empty((steps, width, rows), "f4")
        state = np.zeros((width, rows), "f4")
        for t in range(steps):
            state = read_ahead[t] = self.ahead.step(text[t], state)[2]
        state, sums = np.zeros((width, rows), "f4"), np.zeros((len(self.languages), rows), "f4")
        for t in range(steps - 1, -1, -1):
            state = self.back.step(text[t], state)[2]
            odds = self.out[:, :width] @ read_ahead[t] + self.out[:, width:] @ state + self.bias
            np.exp(odds, out=odds)
            odds *= (text[t] > 0) / odds.sum(axis=0)
            sums += odds
        return sums

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """One row of language probabilities for each text; every byte counts."""
        total = np.zeros((len(texts), len(self.languages)))
        held, owners = [], []

        def flush() -> None:
            rows = np.frombuffer(b"".join(held), np.uint8).reshape(-1, STRIDE)
            owner = np.concatenate(owners)
            for at in range(0, len(rows), ROWS):
                sums = self.stretch_sums(np.ascontiguousarray(rows[at : at + ROWS].T))
                np.add.at(total, owner[at : at + ROWS], sums.T)
            held.clear()
            owners.clear()

        for i, text in enumerate(texts):
            n = -(-len(text) // STRIDE)
            held.append(text.ljust(n * STRIDE, b"\0"))
            owners.append(np.full(n, i))
            if sum(map(len, owners[-256:])) >= 8 * ROWS or len(owners) >= 4096:
                flush()
        if held:
            flush()
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def train(
    snippets: Sequence[bytes], labels: Sequence[str], width: int = 12, steps: int = 300, batch: int = 256,
    length: int = 48, rate: float = 0.02, seed: int = 5,
) -> ByteLanguageModel:
    """Fit the network so that every byte of a snippet predicts the snippet's language.

    Each step draws languages evenly, snippets at random and a stretch of
    ``length`` bytes from each, and follows the gradient (Adam) through all of
    the stretch's steps in both directions.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    by_language = [[s for s, x in zip(snippets, labels, strict=True) if x == name] for name in languages]
    weights = {}
    for side in ("ahead", "back"):
        weights[side, "read"] = rng.normal(0, 0.3, (3 * width, 256))
        weights[side, "gates"] = rng.normal(0, width**-0.5, (2 * width, width))
        weights[side, "carry"] = rng.normal(0, width**-0.5, (width, width))
        weights[side, "read"][:, 0] = 0
        weights[side, "read"][width : 2 * width, 0] = -60  # padding keeps the state
    weights["out"] = rng.normal(0, 0.1, (len(languages), 2 * width))
    weights["bias"] = np.zeros((len(languages), 1))
    weights = {k: v.astype("f4") for k, v in weights.items()}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}

    for step in range(1, steps + 1):
        target = rng.integers(0, len(languages), batch)
        text = np.zeros((length, batch), np.uint8)
        for i, x in enumerate(target):
            whole = by_language[x][rng.integers(len(by_language[x]))]
            at = rng.integers(0, max(1, len(whole) - length + 1))
            piece = np.frombuffer(whole[at : at + length], np.uint8)
            text[: len(piece), i] = piece
        for k, slope in gradient(weights, text, target).items():
            if k[-1] == "read":
                slope[:, 0] = 0
            first, second = moments[k]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            weights[k] -= rate * (1 - step / (steps + 1)) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    sides = [Direction(*(weights[side, part] for part in ("read", "gates", "carry"))) for side in ("ahead", "back")]
    return ByteLanguageModel(languages, *sides, weights["out"], weights["bias"])


def gradient(weights: dict, text: np.ndarray, target: np.ndarray) -> dict:
    """Slopes of the mean cross-entropy over all bytes of a batch (T x N)."""
    width, (steps, rows) = weights["out"].shape[1] // 2, text.shape
    slopes = {k: np.zeros_like(v) for k, v in weights.items()}
    states, kept = {}, {}
    for side, order in (("ahead", range(steps)), ("back", range(steps - 1, -1, -1))):
        layer = Direction(*(weights[side, part] for part in ("read", "gates", "carry")))
        state = np.zeros((width, rows), "f4")
        states[side], kept[side] = np.empty((steps, width, rows), "f4"), [None] * steps
        for t in order:
            gate, new, after = layer.step(text[t], state)
            kept[side][t] = (state, gate, new)
            state = states[side][t] = after
    both = np.concatenate([states["ahead"], states["back"]], axis=1)
    odds = weights["out"] @ both + weights["bias"]
    odds = np.exp(odds - odds.max(axis=1, keepdims=True))
    odds /= odds.sum(axis=1, keepdims=True)
    odds[:, target, np.arange(rows)] -= 1
    odds *= (text > 0)[:, None] / max(1, np.count_nonzero(text))
    slopes["out"] = np.einsum("tcn,thn->ch", odds, both, optimize=True)
    slopes["bias"] = odds.sum(axis=(0, 2))[:, None]
    from_out = weights["out"].T @ odds
    for side, order in (("ahead", range(steps - 1, -1, -1)), ("back", range(steps))):
        gates, carry = weights[side, "gates"], weights[side, "carry"]
        part = slice(0, width) if side == "ahead" else slice(width, None)
        due, per_step = np.zeros((width, rows), "f4"), np.empty((steps, 3 * width, rows), "f4")
        for t in order:
            before, gate, new = kept[side][t]
            reset, update = gate[:width], gate[width:]
            due = due + from_out[t, part]
            to_new = due * update * (1 - new * new)
            to_reset = (carry.T @ to_new) * before * reset * (1 - reset)
            to_update = due * (new - before) * update * (1 - update)
            to_gates = np.concatenate([to_reset, to_update])
            slopes[side, "carry"] += to_new @ (reset * before).T
            slopes[side, "gates"] += to_gates @ before.T
            per_step[t] = np.concatenate([to_gates, to_new])
            due = due * (1 - update) + (carry.T @ to_new) * reset + gates.T @ to_gates
        flat, wide = text.ravel(), per_step.transpose(1, 0, 2).reshape(3 * width, -1)
        for row in range(3 * width):
            slopes[side, "read"][row] = np.bincount(flat, wide[row], 256)
    return slopes


def labelled_snippets(docs: DataFrame, text_column: str, label_column: str, per_label: int, chars: int = 200) -> DataFrame:
    """At most ``per_label`` snippets of each label, from places all over the texts.

    Documents fall into ``per_label`` groups by a hash of their text; the one
    with the smallest hash speaks for its group.
    """
    text, order = F.col(text_column), F.xxhash64(text_column)
    at = F.pmod(F.shiftright(order, 20), F.greatest(F.length(text) - chars, F.lit(1)))
    return (
        docs.where(text.isNotNull() & F.col(label_column).isNotNull())
        .select(F.col(label_column).alias("label"), order.alias("h"), F.substring(text, at.cast("int") + 1, F.lit(chars)).alias("snippet"))
        .groupBy("label", F.pmod("h", F.lit(per_label)).alias("group"))
        .agg(F.min_by("snippet", "h").alias("snippet"))
    )


def fit_language_model(
    docs: DataFrame, text_column: str = "text", label_column: str = "lang", per_label: int = 1500, **options
) -> ByteLanguageModel | None:
    """Train on at most ``per_label`` snippets a language; None where no text has a label."""
    rows = labelled_snippets(docs, text_column, label_column, per_label).orderBy("label", "group").collect()
    rows = [(r["snippet"].encode(), r["label"]) for r in rows if r["snippet"]]
    return train([s for s, _ in rows], [x for _, x in rows], **options) if rows else None


def language_of(text: Column, model: ByteLanguageModel | None) -> Column:
    """A struct of ``lang_pred`` and ``score``, its probability.

    Texts that are NULL or hold no letter are undetermined (``und``, score 0).
    Where there is no model, all others have a NULL language and score 0.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return F.struct(F.when(~lettered, UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = model.probabilities([t or b"" for t in texts])
            best = found.argmax(axis=1)
            yield pd.DataFrame({"lang_pred": [model.languages[b] for b in best], "score": found.max(axis=1).clip(0, 1)})

    read = predict(F.when(lettered, text).cast("binary"))
    return F.when(lettered, read).otherwise(unknown)
