"""A quality classifier learned from pairwise preferences (Bradley-Terry).

A good document should win against a bad one: the probability is the logistic function of the
difference of their scores. With scores linear in a text's features, learning is a logistic
regression on feature differences, over all pairs: texts of about equal score are compared together.
A quantile of the learned scores is the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.segments import (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    char_classes,
    code_points,
    span_keys,
    text_batches,
)
from cardwatch.session import ensure_checkpoint_dir

#: Texts are compared by their scores in so many bins, and the threshold is one of so many cuts.
BINS = 128
CUTS = 2**16
RIDGE = 1e-3
#: A text scored so or higher is predicted to be good.
CUT = 0.7
#: Where the Latin letters end; capitals are counted among these.
_LATIN = 0x250
FEATURES = (
    "log characters",
    "letters",
    "digits",
    "white space",
    "other characters",
    "capitals among letters",
    "words without a letter",
    "words that repeat the one before",
    "repeated marks",
    "words ending in repeated marks",
    "bars, hashes and other symbols",
    "word length",
    "long words",
    "line length",
    "sentence ends",
    "distinct characters",
)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ends = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(ends[offsets]).astype(float)


def text_features(texts: Sequence[str]) -> np.ndarray:
    """A row of FEATURES for each text, shares of its characters or words for the most part."""
    codes, offsets = code_points(texts)
    classes = char_classes()[codes]
    letter, space, other = classes == LETTER, classes == SPACE, classes == OTHER
    border = np.zeros(len(codes) + 1, bool)
    border[offsets] = True
    gap = np.concatenate([[True], space, [True]])
    start = np.flatnonzero(~space & (gap[:-2] | border[:-1]))
    end = np.flatnonzero(~space & (gap[2:] | border[1:])) + 1
    first = np.searchsorted(start, offsets)
    keys, letters_before = span_keys(codes, start, end), np.concatenate([[0], np.cumsum(letter)])
    again = np.zeros(len(keys), bool)
    again[1:] = keys[1:] == keys[:-1]
    again[first[:-1][first[:-1] < len(keys)]] = False
    repeated = np.zeros(len(codes), bool)
    repeated[1:] = other[1:] & (codes[1:] == codes[:-1])
    marks = np.isin(codes, np.frombuffer("|#$%&*<>{}[]\\^~=@_+".encode("utf-32-le"), np.uint32))
    stops = np.isin(codes, np.frombuffer(".!?".encode("utf-32-le"), np.uint32))
    capital = _capitals()[np.minimum(codes, _LATIN)]
    n = np.maximum(np.diff(offsets), 1).astype(float)
    words = np.maximum(np.diff(first), 1).astype(float)
    letters = np.maximum(_sums(letter, offsets), 1)
    lines = 1 + _sums(codes == ord("\n"), offsets)
    return np.column_stack([
        np.log1p(np.diff(offsets)),
        letters / n,
        _sums(classes == NUMBER, offsets) / n,
        _sums(space, offsets) / n,
        _sums(other, offsets) / n,
        _sums(capital, offsets) / letters,
        _sums(letters_before[end] == letters_before[start], first) / words,
        _sums(again, first) / words,
        _sums(repeated, offsets) / n,
        _sums(repeated[end - 1], first) / words,
        _sums(marks, offsets) / n,
        np.log1p(_sums(end - start, first) / words),
        _sums(end - start > 12, first) / words,
        np.log1p(n / lines),
        _sums(stops, offsets) / words,
        [np.log1p(len(set(t))) for t in texts],
    ])


@lru_cache(maxsize=1)
def _capitals() -> np.ndarray:
    return np.array([chr(c).isupper() for c in range(_LATIN)] + [False])


class Model(NamedTuple):
    """Weights of standardised features, and the raw score at which a text is predicted to be good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    spread: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1; CUT at the threshold."""
        raw = np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights
        logit = (raw - self.threshold) / self.spread + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def _standardised(features: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((features - mean) / scale, -8, 8)


def _moments(x: np.ndarray, good: np.ndarray, w: np.ndarray, width: float) -> np.ndarray:
    """Per kind of text and bin of its score `x @ w`: the number of texts, and the sums of their values and products."""
    place = np.clip(np.floor(x @ w / width) + BINS // 2, 0, BINS - 1).astype(int) + BINS * good
    order = np.argsort(place, kind="stable")
    rows = np.column_stack([np.ones(len(x)), x])[order]
    found, first = np.unique(place[order], return_index=True)
    out = np.zeros((2 * BINS, rows.shape[1], rows.shape[1]))
    for i, part in zip(found, np.split(rows, first[1:]), strict=False):
        out[i] = part.T @ part
    return out.reshape(2, BINS, *out.shape[1:])


def _newton_step(moments: np.ndarray, w: np.ndarray) -> np.ndarray:
    """A step on the mean logistic loss of all pairs of a good and a bad text, those of a bin with their mean score."""
    n = moments[:, :, 0, 0]
    center, products = moments[:, :, 0, 1:] / np.maximum(n, 1)[..., None], moments[:, :, 1:, 1:]
    scores, share = center @ w, n / n.sum(1, keepdims=True)
    lost = 1 / (1 + np.exp(np.clip(scores[1][:, None] - scores[0], -30, 30)))
    pull = share[1][:, None] * share[0] * lost
    gradient = pull.sum(1) @ center[1] - pull.sum(0) @ center[0] - RIDGE * w
    bend = pull * (1 - lost)
    both = center[1].T @ bend @ center[0]
    each = np.stack([bend.sum(0), bend.sum(1)]) / np.maximum(n, 1)
    hessian = np.tensordot(each, products, 2) - both - both.T + RIDGE * np.eye(len(w))
    return np.linalg.solve(hessian, gradient)


def learn(total: Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]) -> Model:
    """Learns from every pair of a good and a bad text; then chooses the threshold.

    `total(part)` adds up `part(features, good)` over all labelled texts. The threshold is the score that best
    separates the two kinds, both counting alike. Without texts of both kinds there is nothing to prefer, and
    every text scores 0.7.
    """
    w = np.zeros(len(FEATURES))
    kinds = total(lambda features, good: _moments(features, good, w, 1.0)).sum(1)
    if not kinds[:, 0, 0].all():
        return Model(w, np.ones(len(w)), w, 0.0, 1.0)
    n, sums, squares = kinds[:, 0, 0].sum(), kinds[:, 0, 1:].sum(0), np.diagonal(kinds.sum(0))[1:]
    mean = sums / n
    scale = np.maximum(np.sqrt(np.maximum(squares / n - mean**2, 0)), 1e-6)
    spread = 0.0
    for _ in range(25):
        width = 12 * spread / BINS or 1.0
        moments = total(lambda features, good, w=w, width=width: _moments(_standardised(features, mean, scale), good, w, width))
        step = _newton_step(moments, w)
        w = w + step
        x = moments.sum((0, 1)) / n
        spread = float(np.sqrt(max(w @ (x[1:, 1:] - np.outer(x[0, 1:], x[0, 1:])) @ w, 0)))
        if np.abs(step).max() < 1e-3 * max(1, np.abs(w).max()):
            break
    most = 8 * np.abs(w).sum() or 1.0  # no score is further from 0

    def counts(features: np.ndarray, good: np.ndarray) -> np.ndarray:
        raw = _standardised(features, mean, scale) @ w
        return np.stack([np.histogram(raw[kind], CUTS, (-most, most))[0] for kind in (~good, good)])

    below = np.cumsum(total(counts), 1)
    apart = below[0] / below[0, -1] - below[1] / below[1, -1]
    best = np.flatnonzero(apart >= apart.max() - 1e-12)
    threshold = (best[len(best) // 2] + 1) * 2 * most / CUTS - most
    return Model(mean, scale, w, float(threshold), max(spread, 1e-6))


def fit(features: np.ndarray, good: np.ndarray) -> Model:
    """Learns from labelled texts at hand, see :func:`learn`."""
    return learn(lambda part: part(features, good))


def train(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality") -> Model:
    """Fits a model to the texts of all labelled documents for which `usable` holds.

    `usable` is a condition on doc_id. Rows without a label, and labels without a document, are ignored. The
    features are stored once; each step of learning adds up a table of fixed size over them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = labels.filter(F.col(label).isNotNull()).select("doc_id", (F.col(label) == 1).alias("good"))
    fields = docs.select("doc_id").schema.add("features", "binary")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            for a, b in text_batches(texts):
                values = pa.array([row.tobytes() for row in text_features(texts[a:b])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], values], ["doc_id", "features"])

    # Features are far smaller than texts, so they are what is shuffled to meet the labels.
    found = docs.filter(F.col("doc_id").isNotNull() & usable).select("doc_id", "text").mapInArrow(features, fields)
    found = found.join(chosen, "doc_id").select("features", "good").checkpoint()

    def total(part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = None
            for batch in batches:
                values = np.frombuffer(b"".join(batch.column("features").to_pylist())).reshape(-1, len(FEATURES))
                more = part(values, batch.column("good").to_numpy(zero_copy_only=False).astype(bool))
                out = more if out is None else out + more
            if out is not None:
                yield pa.RecordBatch.from_arrays([pa.array([out.astype(float).tobytes()], pa.binary())], ["sums"])

        empty = part(np.zeros((0, len(FEATURES))), np.zeros(0, bool)).astype(float)
        added = found.mapInArrow(sums, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums))
        return added.treeAggregate(np.zeros(empty.size), np.add, np.add).reshape(empty.shape)

    return learn(total)


def score(text: Column | str, model: Model) -> Column:
    """The score of a text column; null counts as empty."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        values = texts.fill_null("").to_pylist()
        found = [model.scores(text_features(values[a:b])) for a, b in text_batches(values)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return scores(text)
