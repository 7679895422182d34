"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Each text becomes a short vector of statistics: its length, kinds of
characters, repetition, and the same for its worst stretch, since good text can
hold a spoiled part.  Each class has a mean and a covariance, shrunk towards
the pooled one.  A score compares the two Gaussian log-densities; Mahalanobis
distances come from Cholesky factors that are computed once.

Class sums are gathered over all labelled documents, so the model's size is
fixed and its training is one pass.

Odd input: null and empty texts have statistics of zero and get a score like
any other; labels that are null, or of no document, teach nothing; with one
class only, or none, every score is that class's share, or one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivalcep.llm.documents import batch, in_parts, map_batches, texts_of, utf8_of
from arrivalcep.llm.shingles import word_hashes
from arrivalcep.session import ship_package

#: Share of the pooled covariance, and of its mean variance, in each class's own.
SHRINK_TO_POOLED, SHRINK_TO_ROUND = 0.1, 0.01
#: Bytes and words of the stretches among which the worst counts.
STRETCH_BYTES, STRETCH_WORDS = 256, 32
#: Added to a text's size in its shares, so that one mark doesn't spoil a short text.
FEW_BYTES, FEW_WORDS = 200, 30
NAMES = ("length", "word_length", "line_length", "blank", "upper", "digit", "mark", "symbol", "repeats", "few_words",
         "worst_upper", "worst_digit", "worst_symbol", "worst_repeats")


def _kinds() -> np.ndarray:
    """For each byte, which of the counted kinds it is."""
    kinds = np.zeros((6, 256), np.int32)
    for row, members in zip(kinds, (b" \t\n\v\f\r", range(65, 91), range(48, 58), b".,;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~", b"\n"), strict=True):
        row[list(members)] = 1
    return kinds


KINDS = _kinds()


def _worst(total: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
    """For each text, the largest share of ones in a stretch of ``step`` places, from running sums."""
    counts = np.diff(at)
    pieces = np.maximum(1, -(-counts // step))
    text = np.repeat(np.arange(len(counts)), pieces)
    first = np.concatenate([[0], np.cumsum(pieces)])
    begin = at[text] + (np.arange(first[-1]) - first[text]) * step
    begin = np.maximum(np.minimum(begin, at[text + 1] - step), at[text])
    end = np.minimum(begin + step, at[text + 1])
    return np.maximum.reduceat((total[end] - total[begin]) / step, first[:-1])


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of transformed statistics for each text; columns are ``NAMES``."""
    return np.concatenate([np.zeros((0, len(NAMES))), *map(_statistics, in_parts(texts))])


def _statistics(texts: pa.Array) -> np.ndarray:
    data, at = utf8_of(texts)
    words, word_at = word_hashes(data, at)
    size, count = np.diff(at), np.diff(word_at)
    found, worst = [], []
    for kind in KINDS:
        total = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        found.append(total[at[1:]] - total[at[:-1]])
        worst.append(np.sqrt(_worst(total, at, STRETCH_BYTES)))
    share = [n / (size + FEW_BYTES) for n in found]
    again = np.zeros(len(words) + 1, np.int64)
    for back in (1, 2):
        again[1 + back :] |= words[back:] == words[:-back]
    again = np.cumsum(again)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(word_at[:-1], word_at[1:], strict=True)])
    lines = found[5] + 1
    root = np.sqrt
    return np.stack([
        np.log1p(size), np.log1p(size / np.maximum(count, 1)), np.log1p(count / lines), root(share[0]), root(share[1]),
        root(share[2]), root(share[3]), root(share[4]), root((again[word_at[1:]] - again[word_at[:-1]]) / (count + FEW_WORDS)),
        np.log1p(count) - np.log1p(distinct), worst[1], worst[2],
        worst[4], root(_worst(again, word_at, STRETCH_WORDS)),
    ], 1)


@dataclass
class QualityModel:
    """Class priors, means, inverse Cholesky factors and log-determinants."""

    log_prior: np.ndarray
    mean: np.ndarray
    factor: np.ndarray
    log_det: np.ndarray
    share_good: float

    @classmethod
    def from_sums(cls, n: np.ndarray, first: np.ndarray, second: np.ndarray) -> QualityModel:
        """From each class's count, sum of vectors and sum of their outer products."""
        width, share = first.shape[1], float(n[1] / n.sum()) if n.sum() else 0.5
        if min(n) < 2:
            return cls(np.zeros(2), np.zeros((2, width)), np.zeros((2, width, width)), np.zeros(2), share)
        mean = first / n[:, None]
        own = second / n[:, None, None] - mean[:, :, None] * mean[:, None, :]
        pooled = (own * n[:, None, None]).sum(0) / n.sum()
        shrunk = (1 - SHRINK_TO_POOLED) * own + SHRINK_TO_POOLED * pooled
        shrunk = (1 - SHRINK_TO_ROUND) * shrunk + SHRINK_TO_ROUND * np.diag(np.diag(pooled) + 1e-6)
        lower = np.linalg.cholesky(shrunk)
        log_det = 2 * np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(1)
        return cls(np.log(n / n.sum()), mean, np.linalg.inv(lower), log_det, share)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of statistics."""
        if not self.factor.any():
            return np.full(len(x), self.share_good)
        density = [
            p - (((x - m) @ f.T) ** 2).sum(1) / 2 - d / 2
            for p, m, f, d in zip(self.log_prior, self.mean, self.factor, self.log_det, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Learn from all documents that ``labels`` marks 1 (good) or 0."""
    width = len(NAMES)
    texts = texts_of(docs, id_col, text_col)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = statistics(b["text"])
            yield batch(id=b["id"], x=pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), width).cast(pa.list_(pa.float64())))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(2), np.zeros((2, width + width * width))
        for b in batches:
            x, label = b["x"].flatten().to_numpy().reshape(-1, width), b["label"].to_numpy()
            for k in (0, 1):
                own = x[label == k]
                n[k] += len(own)
                total[k] += np.concatenate([own.sum(0), (own.T @ own).ravel()])
        for k in (0, 1):
            yield batch(label=[k] * (1 + total.shape[1]), place=np.arange(1 + total.shape[1]), value=np.concatenate([[n[k]], total[k]]))

    marked = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    marked = marked.groupBy(F.col(id_col).alias("id")).agg(F.min(F.col(label_col).cast("int")).alias("label"))
    known = map_batches(texts, vectors, "id long, x array<double>").join(marked, "id").select("x", "label")
    parts = map_batches(known, sums, "label long, place long, value double")
    out = np.zeros((2, 1 + width + width * width))
    for row in parts.groupBy("label", "place").agg(F.sum("value").alias("value")).collect():
        out[row.label, row.place] = row.value
    return QualityModel.from_sums(out[:, 0], out[:, 1 : width + 1], out[:, width + 1 :].reshape(2, width, width))


def quality_score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """A column with each text's probability of good quality."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics(texts)))

    return score(F.coalesce(F.col(text_col), F.lit("")))
