"""Language identification with a bidirectional gated recurrent network over bytes.

A text is cut into windows of a fixed number of bytes.  One recurrent layer
reads each window forwards, another backwards, and from both states every
byte gets a probability for each language; a document's probabilities are
the mean over all its bytes.  The network is trained here, by
backpropagation through time, on windows of a bounded sample of labelled
documents.

Each layer keeps a state h and reads a byte x as

    gate  z = sigmoid(Wz[x] + h Uz)
    new   c = tanh(Wc[x] + h Uc)
    state h = h + z (c - h)

As sigmoid(a) = (1 + tanh(a / 2)) / 2, one tanh serves both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.llm.batches import pieces
from itinera.sources.raw import read_table

UNKNOWN = "und"
WINDOW = 64  # bytes read without a break
STATES = 8  # size of the state in each direction
SAMPLE_DOCS = 2_000  # labelled documents used for training, about
SAMPLE_WINDOWS = 8  # windows used of each
BATCH = 2_048  # windows labelled at a time

# Bytes as the network sees them: A-Z count as a-z.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


@dataclass
class ByteNetwork:
    """Weights; the first axis of ``table``, ``recur`` is the direction."""

    languages: list[str]
    table: np.ndarray  # (2, 256, 2 * states): input weights of each byte, gate then new
    recur: np.ndarray  # (2, states, 2 * states)
    out: np.ndarray  # (2 * states + 1, languages), the last row is the bias

    def run(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States (2, time + 1, states, windows) and activations (2, time, 2 * states, windows) in reading order."""
        count, length = windows.shape
        n = self.recur.shape[1]
        states = np.zeros((2, length + 1, n, count), dtype=np.float32)
        acts = np.empty((2, length, 2 * n, count), dtype=np.float32)
        weights = np.empty((2 * n, count), dtype=np.float32)
        for d, read in enumerate((windows.T, windows.T[::-1])):
            table, recur = np.ascontiguousarray(self.table[d].T), np.ascontiguousarray(self.recur[d].T)
            for t in range(length):
                h, a = states[d, t], acts[d, t]
                np.matmul(recur, h, out=a)
                np.take(table, read[t], axis=1, out=weights, mode="clip")
                a += weights
                np.tanh(a, out=a)
                step = a[n:] - h
                step *= a[:n] * 0.5 + 0.5
                np.add(h, step, out=states[d, t + 1])
        return states, acts

    def label(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities (time, languages, windows) of every position, with states and activations."""
        states, acts = self.run(windows)
        n = self.recur.shape[1]
        scores = self.out[:n].T @ states[0, 1:]
        scores += self.out[n:-1].T @ states[1, :0:-1]
        scores += self.out[-1][:, None]
        np.exp(scores, out=scores)  # states lie in (-1, 1), so scores stay small
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, states, acts

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all positions and the gradients of table, recur and out."""
        probs, states, acts = self.label(windows)
        length, _, count = probs.shape
        n = self.recur.shape[1]
        rows = np.arange(count)
        loss = -float(np.log(probs[:, labels, rows] + 1e-9).mean())
        error = probs
        error[:, labels, rows] -= 1
        error /= length * count
        ahead, back = states[0, 1:], states[1, :0:-1]
        d_out = np.concatenate([np.einsum("tnb,tlb->nl", ahead, error, optimize=True),
                                np.einsum("tnb,tlb->nl", back, error, optimize=True), error.sum(axis=(0, 2))[None]])
        d_table, d_recur = np.zeros_like(self.table), np.zeros_like(self.recur)
        for d, read in enumerate((windows.T, windows.T[::-1])):
            into = self.out[:n] @ error if d == 0 else self.out[n:-1] @ error[::-1]
            carry = np.zeros((n, count), dtype=np.float32)
            inner = np.empty((length, 2 * n, count), dtype=np.float32)
            for t in range(length - 1, -1, -1):
                carry = carry + into[t]
                h, a = states[d, t], acts[d, t]
                gate = a[:n] * 0.5 + 0.5
                inner[t, :n] = carry * (a[n:] - h) * 0.5 * (1 - a[:n] ** 2)
                inner[t, n:] = carry * gate * (1 - a[n:] ** 2)
                carry = carry * (1 - gate) + self.recur[d] @ inner[t]
            d_recur[d] = np.einsum("tnb,tkb->nk", states[d, :-1], inner, optimize=True)
            order = read.reshape(-1)
            for k in range(2 * n):
                d_table[d, :, k] = np.bincount(order, weights=inner[:, k].reshape(-1), minlength=256)
        return loss, [d_table, d_recur, d_out.astype(np.float32)]

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all bytes of each text (texts, languages); zeros for an empty text."""
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        parts = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(texts)), parts)
        first = np.cumsum(parts) - parts
        padded = np.zeros(int(parts.sum()) * WINDOW, dtype=np.uint8)
        for text, at in zip(texts, first):
            padded[at * WINDOW:at * WINDOW + len(text)] = np.frombuffer(text, dtype=np.uint8)
        windows = FOLD[padded].reshape(-1, WINDOW)
        used = np.minimum(sizes[owner] - (np.arange(len(owner)) - first[owner]) * WINDOW, WINDOW)
        total = np.zeros((len(texts), len(self.languages)))
        for a in range(0, len(windows), BATCH):
            probs, _, _ = self.label(windows[a:a + BATCH])
            probs *= (np.arange(WINDOW)[:, None] < used[a:a + BATCH])[:, None]
            np.add.at(total, owner[a:a + BATCH], probs.sum(axis=0).T)
        return total / np.maximum(sizes, 1)[:, None]


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 700, batch: int = 256,
          rate: float = 0.02, seed: int = 5) -> ByteNetwork:
    """Fit a network to labelled windows (count, WINDOW) of bytes by Adam steps of falling size."""
    rng = np.random.default_rng(seed)
    scale = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = ByteNetwork(languages, scale(2, 256, 2 * STATES), scale(2, STATES, 2 * STATES),
                      scale(2 * STATES + 1, len(languages)))
    weights = [net.table, net.recur, net.out]
    mean = [np.zeros_like(w) for w in weights]
    square = [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(windows), batch)
        _, grads = net.gradients(FOLD[windows[pick]], labels[pick])
        now = rate * (1 - step / (steps + 1))
        for w, g, m, s in zip(weights, grads, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return net


def labelled_windows(docs: DataFrame, most: int = SAMPLE_DOCS) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Windows, labels and languages of a sample of about ``most`` labelled documents.

    Each language gives an equal share, chosen by a hash of the id, so the
    sample does not grow with the collection.  Only short cuts at hashed
    places of the chosen texts reach the driver.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return np.zeros((0, WINDOW), dtype=np.uint8), np.zeros(0, dtype=np.int64), []
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = F.lit(False)
    for name, count in counts.items():
        chosen = chosen | ((F.col("lang") == name) & (lot < int(1_000_000 * most / len(counts) / count) + 1))
    start = F.pmod(F.xxhash64("doc_id", "cut"), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    rows = (labelled.where(chosen).withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_WINDOWS))))
            .select("lang", F.substring("text", start, F.lit(WINDOW)).alias("cut")).where("cut <> ''").collect())
    cuts = sorted((r["lang"], r["cut"].encode()[:WINDOW].ljust(WINDOW, b"\0")) for r in rows)
    windows = np.frombuffer(b"".join(cut for _, cut in cuts), dtype=np.uint8).reshape(-1, WINDOW)
    return windows, np.array([languages.index(name) for name, _ in cuts], dtype=np.int64), languages


def learn(docs: DataFrame) -> ByteNetwork | None:
    """Network trained on the labelled rows of ``docs``; none if no row has a language."""
    windows, labels, languages = labelled_windows(docs)
    return train(windows, labels, languages) if len(windows) else None


def disguised(windows: np.ndarray, seed: int = 7) -> np.ndarray:
    """Copies of ``windows``, each with its letters exchanged by a random key of its own.

    They look like text in a language that nobody has seen: words keep their
    lengths and repetitions, but not their spelling.  Bytes of other scripts
    and accents are exchanged among themselves.  In every fourth copy letters
    become such bytes, as in a script that the samples don't hold.
    """
    rng = np.random.default_rng(seed)
    out = FOLD[windows]
    for low, high in ((97, 123), (128, 192), (192, 256)):
        keys = rng.random((len(out), high - low)).argsort(axis=1).astype(np.uint8) + low
        row, place = np.nonzero((out >= low) & (out < high))
        out[row, place] = keys[row, out[row, place] - low]
    foreign = out[::4]
    keys = rng.integers(128, 256, (len(foreign), 26), dtype=np.uint8)
    row, place = np.nonzero((foreign >= 97) & (foreign < 123))
    foreign[row, place] = keys[row, foreign[row, place] - 97]
    return out


def learn_with_strangers(docs: DataFrame) -> ByteNetwork | None:
    """As ``learn``, with disguised text as one more language, ``UNKNOWN``, the last."""
    windows, labels, languages = labelled_windows(docs)
    if not len(windows):
        return None
    return train(np.concatenate([windows, disguised(windows)]),
                 np.concatenate([labels, np.full(len(labels), len(languages))]), [*languages, UNKNOWN])


def strangeness(text: Column, network: ByteNetwork) -> Column:
    """Probability, 0 to 1, that a whole text is in none of the languages; short texts tell less and get less."""
    @F.arrow_udf("double")
    def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            found = [np.zeros(0)]
            for a, b in pieces(texts):
                part = [t or b"" for t in texts[a:b].cast(pa.binary()).to_pylist()]
                sizes = np.array([len(t) for t in part])
                found.append(network.predict(part)[:, -1] * sizes / (sizes + WINDOW))
            yield pa.array(np.concatenate(found), pa.float64())

    return measure(text)


def language_of(text: Column, network: ByteNetwork | None) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there was nothing to learn from.
    """
    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            names, scores = [], []
            for a, b in pieces(texts):
                found = network.predict([t or b"" for t in texts[a:b].cast(pa.binary()).to_pylist()])
                names += [network.languages[i] for i in found.argmax(axis=1)]
                scores.append(found.max(axis=1))
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.clip(np.concatenate(scores or [[]]), 0, 1), pa.float64())],
                names=["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown
    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(readable, identify(F.when(readable, text))).otherwise(unknown)


def reject_unreadable(docs: DataFrame, most: float = 0.8) -> DataFrame:
    """``docs`` without documents that are in none of the languages learned from their own labels.

    Rejected are texts without a letter and texts whose ``strangeness`` is
    above ``most``.  It doesn't depend on how many languages there are, and
    texts that mix them stay.  So do texts of less than about 250 bytes, and
    many in a language that is spelt much like a learned one.  If no row is
    labelled, only texts without a letter go.
    """
    readable = docs.where(F.col("text").rlike(r"\p{L}"))
    network = learn_with_strangers(docs)
    if network is None:
        return readable
    found = readable.select(F.struct("*").alias("row")).withColumn("strange", strangeness(F.col("row.text"), network))
    return found.where(F.col("strange") <= most).select("row.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the rest is marked ``held_out``."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language_of(F.col("text"), learn(docs.where(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
