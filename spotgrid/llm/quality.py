"""Text quality classifier: Naive Bayes features under a linear support vector machine.

A text becomes the set of its token n-grams.  A token is a short word itself, or the
shape of a longer one (``Xx,`` for ``Hello,``), or stands for a run of at least 2, 4, 8
... repeats of one word; so the model learns how good text is written, not what it is about.
Indicators are scaled by the log ratio of their frequencies in the two classes, a
linear hinge-loss model is fitted on them by dual coordinate descent, and held-back
margins turn its output into a probability.

The model is fitted in one task on at most ``sample_rows`` labelled rows (those with the
smallest hashes of their ids), which bounds its memory at any size of the corpus.
Scoring runs inside the tasks that scan the table and reads whole texts.

Defined results: null and empty texts have no features and score the model's
constant; labels other than 0 and 1, null labels and labels without a document are
ignored; without labels every score is 0.5, with labels of one class only the
smoothed share of label 1.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
SAMPLE_ROWS = 20_000
EPOCHS = 12
KEEP_FROM = 0.3  # scores from here on count as good
COST = 1.0
MIX = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio's bits, for multiplicative hashing


def token(word: str) -> str:
    """A short lower-case word as it is; of any other the classes of its characters."""
    if len(word) <= 3 and word.isalpha() and word.islower():
        return word
    shape = re.sub(r"[^\W\d_]+", lambda m: "X" if m[0].isupper() and len(m[0]) > 1
                   else "Xx" if m[0][0].isupper() else "x", word)
    return re.sub(r"\d+", "0", shape)


@lru_cache(maxsize=1 << 16)
def token_code(word: str) -> int:
    return zlib.crc32(token(word).encode("utf-8", "replace"))


def features(text: str | None) -> np.ndarray:
    """Sorted bucket numbers of a text's distinct token 1-, 2- and 3-grams."""
    words = (text or "").split()
    if not words:
        return np.array([], np.int64)
    codes = np.fromiter(map(token_code, words), np.uint64, len(words))
    same = np.fromiter(map(str.__eq__, words[1:], words), bool, len(words) - 1)
    if same.any():
        edges = np.flatnonzero(np.diff(np.r_[False, same, False].astype(np.int8)))
        longest = int(np.log2((edges[1::2] - edges[::2]).max() + 1))
        codes = np.r_[codes[np.r_[True, ~same]], np.arange(1, longest + 1, dtype=np.uint64)]
    grams, joined = [codes * MIX], codes
    for n in (1, 2):
        joined = (joined[:-1] * MIX) ^ codes[n:]
        grams.append((joined + np.uint64(n)) * MIX)
    return np.unique(np.concatenate(grams) >> np.uint64(46)).astype(np.int64)


def log_count_ratios(rows: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """Per bucket the log ratio of its smoothed frequency among good and among poor texts."""
    counts = [np.bincount(np.concatenate([np.array([], np.int64), *(x for x, own in zip(rows, y) if own == label)]),
                          minlength=BUCKETS) + 1.0 for label in (1, -1)]
    return np.log(counts[0] / (1 + (y > 0).sum())) - np.log(counts[1] / (1 + (y < 0).sum()))


def dual_coordinate_descent(rows: list[np.ndarray], y: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weights (the last is the constant) of the hinge-loss model over unit-length rows."""
    scaled = [np.append(ratios[x], 1.0) for x in rows]
    scaled = [v / np.linalg.norm(v) for v in scaled]
    rows = [np.append(x, BUCKETS) for x in rows]
    share = np.where(y > 0, (y > 0).mean(), (y < 0).mean())
    bound = COST / (2 * share)  # both classes weigh the same
    weights, alpha = np.zeros(BUCKETS + 1), np.zeros(len(y))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        moved = 0.0
        for i in order.permutation(len(y)):
            x, v = rows[i], scaled[i]
            new = min(max(alpha[i] + 1 - y[i] * (weights[x] @ v), 0.0), bound[i])
            if new != alpha[i]:
                weights[x] += (new - alpha[i]) * y[i] * v
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights


def margin(x: np.ndarray, weights: np.ndarray, ratios: np.ndarray) -> float:
    v = ratios[x]
    return float((weights[x] @ v + weights[-1]) / np.sqrt(v @ v + 1))


def sigmoid_fit(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton's method on smoothed targets."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    X, beta = np.c_[margins, np.ones(len(margins))], np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(X @ beta, -30, 30)))
        step = np.linalg.solve((X.T * (p * (1 - p))) @ X + 1e-3 * np.eye(2), X.T @ (target - p) - 1e-3 * beta)
        beta += np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fitted(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Combined weights per bucket, then constant, slope and offset; see ``probability``."""
    y = np.where(labels > 0, 1, -1)
    held = np.arange(len(y)) % 5 == 0
    if min((y[~held] > 0).sum(), (y[~held] < 0).sum(), held.sum()) == 0:
        share = ((y > 0).sum() + 1) / (len(y) + 2)
        return np.r_[np.zeros(2 * BUCKETS + 1), 0.0, np.log(share / (1 - share))]
    kept = [x for x, h in zip(rows, held) if not h]
    ratios = log_count_ratios(kept, y[~held])
    weights = dual_coordinate_descent(kept, y[~held], ratios)
    slope, offset = sigmoid_fit(np.array([margin(x, weights, ratios) for x, h in zip(rows, held) if h]),
                                y[held] > 0)
    return np.r_[ratios, weights, slope, offset]


def probability(x: np.ndarray, model: np.ndarray) -> float:
    """The probability of label 1 for a row of features."""
    z = model[-2] * margin(x, model[BUCKETS:-2], model[:BUCKETS]) + model[-1]
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


class QualityModel:
    """A fitted classifier whose weights are held once per executor."""

    def __init__(self, docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS):
        """Learn ``labels(doc_id, quality)`` from the texts of ``docs(doc_id, text)``."""
        sample = (labels.where(labels.quality.isin(0, 1) & labels.doc_id.isNotNull())
                  .select("doc_id", "quality").dropDuplicates(["doc_id"])
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

        @F.arrow_udf("array<long>")
        def text_features(texts: pa.Array) -> pa.Array:
            return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.int64()))

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [b for b in batches if b.num_rows]
            if not held:
                return
            table = pa.Table.from_batches(held).sort_by([("h", "ascending"), ("quality", "ascending")])
            rows = [x.values.to_numpy() for x in table["x"]]
            model = fitted(rows, table["quality"].to_numpy())
            yield pa.RecordBatch.from_pydict({"model": pa.array([model.tobytes()], pa.binary())})

        # The sample is bounded, so it may be broadcast: texts are read in place, not shuffled.
        rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                .select(F.xxhash64("doc_id").alias("h"), F.col("quality").cast("int").alias("quality"),
                        text_features(F.make_valid_utf8("text")).alias("x")))
        model = rows.repartition(1).mapInArrow(fit, "model binary").first()
        packed = model[0] if model else fitted([], np.array([])).tobytes()
        self.packed = docs.sparkSession.sparkContext.broadcast(bytes(packed))

    def score(self, text: Column) -> Column:
        """double: the probability that a text is of good quality."""
        packed = self.packed

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            model = np.frombuffer(packed.value)
            return pa.array([probability(features(t.as_py()), model) for t in texts], pa.float64())

        return quality(F.make_valid_utf8(text))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, by the checksum of their ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
