"""A quality classifier for documents, from random-indexing word vectors and a small network.

Every token has a fixed random index vector, and a token's word vector is the sum of the index vectors
of its neighbours over the whole corpus, so tokens used alike get like vectors.  A document is the
mean of its tokens' vectors.  A two-layer network learns from labelled documents to tell good from
bad, and a temperature fitted on documents it did not learn from makes its scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margincraft.llm.batches import arrow_schema, as_batch
from margincraft.llm.text_arrays import WORDS, TextBlock, text_blocks, texts_of

DIMENSIONS = 32
FEATURES = DIMENSIONS + 3
SLOTS = 1 << 13
HIDDEN = 32
MAX_LABELLED = 20_000
#: Texts are read in blocks of about this many bytes, and the vectors of this many tokens looked up at a time.
BLOCK_BYTES = 1 << 19
TOKENS_AT_ONCE = 1 << 16

#: Letters, digits and signs are separate tokens, so that "word!!" shares its parts with others.
_TOKENS = WORDS * 3
_TOKENS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_TOKENS[48:58] = 2
_INDEX = np.random.default_rng(3).choice(np.array([-1, 1], np.float32), (SLOTS, DIMENSIONS))
_COLUMNS = [f"v{i}" for i in range(DIMENSIONS)]


def _slots(block: TextBlock) -> np.ndarray:
    """Each token's place in the table of word vectors; a few rare tokens may share one."""
    return (block.word_hashes() >> np.uint64(51)).astype(np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors from the neighbours of every token of every text: SLOTS rows of unit length.

    Tasks add up their own texts; only tables of this fixed size are shuffled and collected.
    """
    schema = "slot int, " + ", ".join(f"{c} double" for c in _COLUMNS)
    arrow = arrow_schema(schema)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SLOTS, DIMENSIONS))
        for batch in batches:
            for block in text_blocks(texts_of(batch.column(0)), BLOCK_BYTES, _TOKENS):
                all_slots, all_text = _slots(block), block.word_text()
                for start in range(0, len(all_slots) - 1, TOKENS_AT_ONCE):
                    # one token more, so that every pair of neighbours is in one part
                    part = slice(start, start + TOKENS_AT_ONCE + 1)
                    slots, text = all_slots[part], all_text[part]
                    near = np.zeros((len(slots), DIMENSIONS), np.float32)
                    together = (text[1:] == text[:-1])[:, None]
                    near[1:] += _INDEX[slots[:-1]] * together
                    near[:-1] += _INDEX[slots[1:]] * together
                    for i in range(DIMENSIONS):
                        total[:, i] += np.bincount(slots, near[:, i], SLOTS)
        used = np.flatnonzero(total.any(axis=1))
        yield as_batch({"slot": used} | {c: total[used, i] for i, c in enumerate(_COLUMNS)}, arrow)

    summed = docs.select("text").mapInArrow(add_up, schema).groupBy("slot").agg(*(F.sum(c).alias(c) for c in _COLUMNS))
    vectors = np.zeros((SLOTS, DIMENSIONS), np.float32)
    for slot, *vector in summed.collect():
        vectors[slot] = vector
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Each text's mean word vector, followed by three numbers that say how far to trust it.

    They are the mean's length, which is large where few tokens repeat, the logarithm of the number of
    tokens, and the share of tokens that repeat the one before.
    """
    out = np.zeros((len(texts), FEATURES), np.float32)
    for block in text_blocks(texts_of(texts), BLOCK_BYTES, _TOKENS):
        filled = np.flatnonzero(block.n_words())
        if len(filled):
            slots, starts, n = _slots(block), block.word_from[filled], block.n_words()[filled]
            text = block.word_text()
            for start in range(0, len(slots), TOKENS_AT_ONCE):
                part = slice(start, start + TOKENS_AT_ONCE)
                first = np.flatnonzero(np.diff(text[part], prepend=-1))
                out[block.first + text[part][first], :DIMENSIONS] += np.add.reduceat(vectors[slots[part]], first, axis=0)
            out[block.first + filled, :DIMENSIONS] /= n[:, None]
            again = np.zeros(len(slots))
            again[1:] = slots[1:] == slots[:-1]
            out[block.first + filled, -2] = np.log1p(n)
            out[block.first + filled, -1] = np.add.reduceat(again, starts) / n
    out[:, DIMENSIONS] = np.linalg.norm(out[:, :DIMENSIONS], axis=1)
    return out


@dataclass
class QualityModel:
    """Word vectors and the trained network; a few megabytes whatever the corpus."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is of label 1."""
        return _sigmoid(_logits(self.layers, (pooled(texts, self.vectors) - self.mean) / self.scale)[1] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logits(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2[0]


def _train(x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 128, rate: float = 3e-3) -> list[np.ndarray]:
    """Fit the two layers by Adam on the logistic loss, both labels weighing the same in total."""
    random = np.random.default_rng(5)
    layers = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for start in range(0, len(x), batch):
            own = order[start : start + batch]
            hidden, logit = _logits(layers, x[own])
            error = (_sigmoid(logit) - y[own]) * weight[own] / len(own)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [x[own].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            for w, slope, (first, second) in zip(layers, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                w -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return layers


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    choices = np.geomspace(0.25, 8, 61)
    p = [np.clip(_sigmoid(logits / t), 1e-9, 1 - 1e-9) for t in choices]
    return float(choices[np.argmax([np.where(y == 1, np.log(q), np.log(1 - q)).mean() for q in p])]) if len(y) else 1.0


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) about ``docs`` (doc_id, text).

    Word vectors use all texts.  The network is fitted on at most ``max_labelled`` labelled documents,
    picked by a hash of their doc_id; a fifth of them only sets the temperature.  Rows without a
    label or without a document are ignored.  Without labelled documents every score is one half.
    """
    vectors = word_vectors(docs)

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        found = pooled(texts, vectors)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    labelled = docs.select("doc_id", features("text").alias("features")).join(
        labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id"
    )
    rows = labelled.orderBy(F.xxhash64("doc_id"), "quality").limit(max_labelled).select("features", "quality").toArrow()
    x = np.array(rows.column("features").to_pylist(), float).reshape(-1, FEATURES)
    y = rows.column("quality").to_numpy()
    if not len(y):
        blank = [np.zeros((FEATURES, 1)), *np.zeros((3, 1))]
        return QualityModel(vectors, np.zeros(FEATURES), np.ones(FEATURES), blank, 1.0)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - mean) / scale
    learn = np.arange(len(y)) % 5 > 0
    layers = _train(x[learn], y[learn]) if learn.any() else _train(x, y)
    return QualityModel(vectors, mean, scale, layers, _temperature(_logits(layers, x[~learn])[1], y[~learn]))


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``df`` with a column ``score``: the probability that the text is of good quality.

    Null and empty texts are scored like a text without tokens.  Rows and other columns stay; a column
    already named ``score`` is replaced.
    """

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return df.withColumn(score, scored(F.col(text)))
