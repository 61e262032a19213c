"""Toxicity by a bidirectional gated recurrent network with attention pooling.

A word enters as the sum of an embedding of the whole word and the mean
embedding of its character trigrams, so spellings never seen in training
still mean something. Two gated recurrent passes, one in each direction, read
a window of words; attention pools their states into one logit.

Every text is covered by overlapping windows from its first word to its last,
and its most toxic window decides. Training does the same: after a start on
all windows, each document teaches by the window the network finds most toxic.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textbytes import Bytes, text_chunks

WINDOW, STRIDE = 32, 24
STEPS = 60  # least number of training steps a round
WORDS, GRAMS, WIDTH, HIDDEN = 1 << 13, 1 << 12, 8, 8


def _inputs(hasher: Bytes, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word slots, trigram slots with the word each belongs to, and each text's word range."""
    starts, ends, bounds = hasher.words(data, offsets)
    words = (hasher.range_hashes(data, starts, ends) % np.uint64(WORDS)).astype(np.int32)
    lengths = ends - starts
    owner = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
    places = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(starts, lengths)
    left = np.repeat(ends, lengths) - places
    values, padded = hasher.values, np.concatenate([data, np.zeros(2, np.uint8)])
    code = values[padded[places]] * np.uint64(3)
    code += np.where(left > 1, values[padded[places + 1]], np.uint64(0)) * np.uint64(5)
    code += np.where(left > 2, values[padded[places + 2]], np.uint64(0)) * np.uint64(7)
    return words, (code >> np.uint64(52)).astype(np.int32), owner, bounds


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and number of words of every window; a text without words has none."""
    lengths = np.diff(bounds)
    counts = np.where(lengths > 0, 1 + -(-np.maximum(lengths - WINDOW, 0) // STRIDE), 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    step = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return text, bounds[text] + step * STRIDE, np.minimum(WINDOW, lengths[text] - step * STRIDE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """The network's parameters, and its passes over batches of windows."""

    def __init__(self, seed: int = 0) -> None:
        random = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (scale * random.standard_normal(shape)).astype(np.float32)

        self.p = {
            "words": np.zeros((WORDS, WIDTH), np.float32), "grams": normal(GRAMS, WIDTH, scale=0.1),
            "into": normal(WIDTH, 6 * HIDDEN, scale=0.5), "bias": np.zeros(6 * HIDDEN, np.float32),
            "forth": normal(HIDDEN, 3 * HIDDEN, scale=0.3), "back": normal(HIDDEN, 3 * HIDDEN, scale=0.3),
            "look": normal(2 * HIDDEN, scale=0.3), "out": normal(2 * HIDDEN, scale=0.3), "shift": np.zeros(1, np.float32)}

    def embed(self, words: np.ndarray, grams: np.ndarray, owner: np.ndarray) -> np.ndarray:
        if not len(words):
            return np.zeros((0, WIDTH), np.float32)
        first = np.searchsorted(owner, np.arange(len(words), dtype=owner.dtype))
        sizes = np.diff(np.append(first, len(owner)))
        return self.p["words"][words] + np.add.reduceat(self.p["grams"][grams], first, axis=0) / sizes[:, None].astype(np.float32)

    def forward(self, embedded: np.ndarray, at: np.ndarray, sizes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The logit of each window of ``sizes`` words from word ``at``. ``keep`` collects what ``gradient`` needs."""
        gates = embedded @ self.p["into"] + self.p["bias"]
        steps = int(sizes.max(initial=0))
        states = np.zeros((steps, len(at), 2 * HIDDEN), np.float32)
        for side, name in enumerate(("forth", "back")):
            h = np.zeros((len(at), HIDDEN), np.float32)
            mine = slice(side * HIDDEN, (side + 1) * HIDDEN)
            for t in range(steps) if side == 0 else range(steps - 1, -1, -1):
                live = (t < sizes)[:, None]
                x = gates[np.where(live[:, 0], at + t, 0), side * 3 * HIDDEN:(side + 1) * 3 * HIDDEN]
                u = h @ self.p[name]
                zr = _sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
                z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
                n = np.tanh(x[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
                if keep is not None:
                    keep.append((side, t, h, z, r, n, u[:, 2 * HIDDEN:], live))
                h = np.where(live, n + z * (h - n), 0)
                states[t, :, mine] = h
        weights = np.where(np.arange(steps)[:, None] < sizes, states @ self.p["look"], -1e9)
        weights = np.exp(weights - weights.max(0))
        weights /= weights.sum(0)
        pooled = np.einsum("tb,tbh->bh", weights, states)
        if keep is not None:
            keep.append((states, weights, pooled))
        return pooled @ self.p["out"] + self.p["shift"]

    def gradient(self, embedded: np.ndarray, at: np.ndarray, keep: list, wrong: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the parameters above the embeddings, and of the embedded words, given those of the logits."""
        p, (states, weights, pooled) = self.p, keep.pop()
        grad = {"out": pooled.T @ wrong, "shift": wrong.sum(keepdims=True)}
        d_pooled = wrong[:, None] * p["out"]
        d_weights = np.einsum("bh,tbh->tb", d_pooled, states)
        d_look = weights * (d_weights - (weights * d_weights).sum(0))
        grad["look"] = np.einsum("tb,tbh->h", d_look, states)
        d_states = weights[:, :, None] * d_pooled + d_look[:, :, None] * p["look"]
        d_gates = np.zeros((len(embedded), 6 * HIDDEN), np.float32)
        carried = {0: 0.0, 1: 0.0}
        grad["forth"], grad["back"] = np.zeros_like(p["forth"]), np.zeros_like(p["back"])
        for side, t, h, z, r, n, u, live in reversed(keep):
            name = ("forth", "back")[side]
            d_h = np.where(live, d_states[t, :, side * HIDDEN:(side + 1) * HIDDEN] + carried[side], 0)
            d_n = d_h * (1 - z) * (1 - n * n)
            d_x = np.concatenate([d_h * (h - n) * z * (1 - z), d_n * u * r * (1 - r), d_n], 1)
            d_u = np.concatenate([d_x[:, :2 * HIDDEN], d_n * r], 1)
            grad[name] += h.T @ d_u
            carried[side] = d_h * z + d_u @ p[name].T
            rows = live[:, 0]
            # Windows of one batch may share words, so rows can repeat.
            np.add.at(d_gates[:, side * 3 * HIDDEN:(side + 1) * 3 * HIDDEN], at[rows] + t, d_x[rows])
        grad["into"], grad["bias"] = embedded.T @ d_gates, d_gates.sum(0)
        return grad, d_gates @ p["into"].T


class Detector:
    """A trained network with the calibration from a text's highest logit to a probability."""

    def __init__(self, texts: list[str], toxic: np.ndarray, weights: np.ndarray, seed: int = 0, rounds: int = 8) -> None:
        self.network, self.slope, self.shift = Network(seed), 1.0, 0.0
        random, hasher, moments = np.random.default_rng(seed), Bytes(), {}
        order = random.permutation(len(texts))
        toxic, weights = toxic[order], weights[order]
        chunks = []
        for first, _, data, offsets in text_chunks(pa.array([texts[i] for i in order], pa.large_string())):
            parts = _inputs(hasher, data, offsets)
            text, at, sizes = _windows(parts[3])
            if len(text):
                chunks.append((parts, text + first, at, sizes))
        if not chunks or toxic.min() == toxic.max():
            self.slope, self.shift = 0.0, float(np.log((toxic @ weights + 0.5) / ((1 - toxic) @ weights + 0.5)))
            return
        balance = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
        share = min(1.0, 40_000 / sum(len(chunk[1]) for chunk in chunks))
        chosen = [random.permutation(len(text))[:max(1, int(share * len(text)))] for _, text, _, _ in chunks]
        best = np.full(len(texts), -np.inf)
        for _ in range(rounds):
            batches = [(chunk, batch) for chunk, picked in zip(chunks, chosen)
                       for batch in np.array_split(picked, max(1, len(picked) // 256))]
            batches *= -(-STEPS // len(batches))
            for turn in random.permutation(len(batches)):
                (parts, text, at, sizes), batch = batches[turn]
                self._learn(parts, at[batch], sizes[batch], toxic[text[batch]], balance[text[batch]], moments)
            best[:], chosen = -np.inf, []
            for parts, text, at, sizes in chunks:
                logits = self._logits(parts, at, sizes)
                np.maximum.at(best, text, logits)
                by_text = np.lexsort((logits, text))
                top = by_text[np.append(text[by_text][1:] != text[by_text][:-1], True)]
                chosen.append(random.permutation(np.repeat(top, 2)))
        self._calibrate(best, toxic, weights)

    @property
    def tells_apart(self) -> bool:
        """Whether there were texts of both labels to learn from; if not, all texts with words score the same."""
        return self.slope > 0

    def _logits(self, parts: tuple, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        embedded = self.network.embed(*parts[:3])
        pieces = [self.network.forward(embedded, at[i:i + 4096], sizes[i:i + 4096]) for i in range(0, len(at), 4096)]
        return np.concatenate(pieces) if pieces else np.zeros(0, np.float32)

    def _learn(self, parts: tuple, at: np.ndarray, sizes: np.ndarray, toxic: np.ndarray, balance: np.ndarray, moments: dict) -> None:
        words, grams, owner, _ = parts
        used = np.concatenate([np.arange(a, a + n, dtype=owner.dtype) for a, n in zip(at, sizes)])
        first = np.searchsorted(owner, used)
        counts = np.searchsorted(owner, used, "right") - first
        mine = np.repeat(np.arange(len(used)), counts)
        codes = grams[np.arange(len(mine)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)]
        starts = np.cumsum(sizes) - sizes
        embedded, keep = self.network.embed(words[used], codes, mine), []
        logits = self.network.forward(embedded, starts, sizes, keep)
        wrong = ((_sigmoid(logits) - toxic) * balance / len(at)).astype(np.float32)
        grad, d_words = self.network.gradient(embedded, starts, keep, wrong)
        for name, slots, values in (("words", words[used], d_words), ("grams", codes, (d_words / counts[:, None])[mine])):
            grad[name] = np.column_stack([np.bincount(slots, values[:, i], len(self.network.p[name])) for i in range(WIDTH)])
        moments["step"] = step = moments.get("step", 0) + 1
        for name, g in grad.items():
            mean, square = moments.get(name, (0.0, 0.0))
            mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
            moments[name] = mean, square
            move = 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
            self.network.p[name] -= move.astype(np.float32)

    def _calibrate(self, best: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> None:
        known = np.isfinite(best)
        x = np.column_stack([best[known], np.ones(known.sum())])
        beta = np.array([1.0, 0.0])
        for _ in range(25):
            p = _sigmoid(x @ beta)
            slope = x.T @ (weights[known] * (toxic[known] - p)) - 0.01 * (beta - [1.0, 0.0])
            beta = beta + np.linalg.solve((x.T * (weights[known] * p * (1 - p))) @ x + 0.01 * np.eye(2), slope).clip(-1, 1)
        self.slope, self.shift = max(float(beta[0]), 0.05), float(beta[1])

    def scores(self, hasher: Bytes, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability that each text is toxic; 0 for texts without words."""
        parts = _inputs(hasher, data, offsets)
        text, at, sizes = _windows(parts[3])
        best = np.full(len(offsets) - 1, -np.inf)
        np.maximum.at(best, text, self._logits(parts, at, sizes))
        return np.where(np.isfinite(best), _sigmoid(self.slope * np.where(np.isfinite(best), best, 0) + self.shift), 0.0)


def train(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_per_class: int = 1500, max_chars: int = 20_000) -> Detector:
    """Train on a sample of labelled documents: at most ``max_per_class`` of each label, each of at most ``max_chars``.

    The sample's size has this bound whatever the corpus, so one task fits
    the network; only the network comes to Spark's driver. Without labelled
    texts every text with words scores one half.
    """
    known = labels.where(learn_from).where(F.col(label_col).isin(0, 1)).select(F.col(id_col), F.col(label_col).cast("int").alias("toxic"))
    totals = {row[0]: row[1] for row in known.groupBy("toxic").count().collect()}
    sample = docs.select(F.col(text_col).alias("text"), F.lit(0).alias("toxic")).limit(0)
    for label in sorted(totals):
        picked = known.where(F.col("toxic") == label).orderBy(F.xxhash64(id_col), id_col).limit(max_per_class)
        rows = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(picked), id_col).where(F.length("text") <= max_chars)
        sample = sample.union(rows.select("text", "toxic").limit(2 * max_per_class))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["toxic", "text"])
        weights = rows["toxic"].map(totals) / rows.groupby("toxic")["text"].transform("size")
        model = Detector(rows["text"].tolist(), rows["toxic"].to_numpy(float), (weights / weights.mean()).to_numpy(float))
        return pd.DataFrame({"model": [pickle.dumps((model.network.p, model.slope, model.shift))]})

    fitted = sample.groupBy().applyInPandas(fit, "model binary").first()
    model = Detector([], np.zeros(0), np.zeros(0))
    if fitted:
        model.network.p, model.slope, model.shift = pickle.loads(fitted["model"])
    return model


def score_toxicity(docs: DataFrame, model: Detector, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` for every row of ``docs``: the probability that its text is toxic, from 0 to 1.

    Windows cover the whole text, however long. Null texts and texts without
    words score 0. Other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Bytes()
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1), 1 << 19):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(model.scores(hasher, data, offsets), pa.float64())], [id_col, "score"])

    rows = docs.select(F.col(id_col).cast("long"), text_col)
    return rows.mapInArrow(score, f"`{id_col}` long, score double")
