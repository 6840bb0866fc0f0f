"""Quality classifier: regularised quadratic discriminant analysis over text statistics.

Each class is a normal distribution of transformed statistics. Its covariance is shrunk
towards the covariance of both classes together, and that towards its diagonal. Scores
compare log densities: Mahalanobis distances from Cholesky factors that the model keeps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.llm.text_arrays import IS_SPACE, WordBlock, blocks

_CODES = np.arange(256)
_KINDS = {
    "upper": (_CODES >= 65) & (_CODES <= 90),
    "digit": (_CODES >= 48) & (_CODES <= 57),
    "stop": np.isin(_CODES, list(b".,;:!?'\"()-")),
    "sign": (_CODES > 32) & (_CODES < 127) & ~np.isin(_CODES, list(b".,;:!?'\"()-"))
    & ~((_CODES >= 48) & (_CODES <= 57)) & ~((_CODES >= 65) & (_CODES <= 90)) & ~((_CODES >= 97) & (_CODES <= 122)),
    "bang": np.isin(_CODES, list(b"!?")),
    "line": _CODES == 10,
    "space": IS_SPACE,
    "wide": _CODES >= 128,
}
STATISTICS = ("bytes", "words", "word length", "distinct words", "commonest word", *_KINDS)


def _logit(share: np.ndarray) -> np.ndarray:
    return np.log((share + 1e-3) / (1 - share + 1e-3))


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of transformed statistics per text: logarithms of sizes, log odds of shares."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for a, b in blocks(texts):
        block = WordBlock(texts[a:b])
        data = np.frombuffer(b"\n".join(texts[a:b]) + b"\n", np.uint8)
        starts = np.concatenate([[0], block.text_ends[:-1]])
        size = block.text_ends - starts - 1
        words = np.bincount(block.document, minlength=b - a)
        letters = np.bincount(block.document, block.ends - block.starts, minlength=b - a)
        order = np.lexsort((block.hashes, block.document))
        document, hashes = block.document[order], block.hashes[order]
        new = np.flatnonzero((np.diff(document, prepend=-1) != 0) | (np.diff(hashes, prepend=np.uint64(0)) != 0))
        repeats = np.diff(new, append=len(order))
        commonest = np.zeros(b - a)
        np.maximum.at(commonest, document[new], repeats)
        some = np.maximum(words, 1)
        rows = [np.log1p(size), np.log1p(words), np.log1p(letters / some), _logit(np.bincount(document[new], minlength=b - a) / some), _logit(commonest / some)]
        for kind in _KINDS.values():
            count = np.add.reduceat(kind[data], starts, dtype=np.int64)
            count -= kind[10]  # the line break that ends each text of the block
            rows.append(_logit(count / np.maximum(size, 1)))
        out[a:b] = np.stack(rows, axis=1)
    return out


def statistics_column(text: Column) -> Column:
    """The statistics of a text column as an array; null counts as empty."""

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_statistics([text or b"" for text in texts])))

    return statistics(text.cast("binary"))


@dataclass
class QualityModel:
    """Means, inverted Cholesky factors and log weights of class 0 and class 1."""

    means: np.ndarray
    whiten: np.ndarray
    weights: np.ndarray
    slope: float = 1.0

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0, with their prior odds."""
        density = [
            weight - 0.5 * np.square((rows - mean) @ whiten.T).sum(axis=1)
            for mean, whiten, weight in zip(self.means, self.whiten, self.weights)
        ]
        return density[1] - density[0]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability-like scores of class 1, between 0 and 1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(rows), -500, 500)))


def fit(count: np.ndarray, sums: np.ndarray, products: np.ndarray, to_pooled: float = 0.1, to_diagonal: float = 0.05) -> QualityModel:
    """The model from the moments of each class; a class without rows takes those of the other."""
    width = sums.shape[1]
    total = max(count.sum(), 1)
    means = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], sums.sum(axis=0) / total)
    scatter = products - np.einsum("c,ci,cj->cij", count, means, means)
    pooled = scatter.sum(axis=0) / total
    pooled = (1 - to_diagonal) * pooled + to_diagonal * np.diag(np.diag(pooled)) + 1e-4 * np.eye(width)
    whiten, weights = [], []
    for n, spread in zip(count, scatter):
        shrink = max(to_pooled, width / (width + n))
        factor = np.linalg.cholesky((1 - shrink) * spread / max(n, 1) + shrink * pooled)
        whiten.append(np.linalg.inv(factor))
        weights.append(np.log((n + 1) / (total + 2)) - np.log(np.diag(factor)).sum())
    return QualityModel(means, np.array(whiten), np.array(weights), slope=1 / np.sqrt(width))


def train(labelled: DataFrame) -> QualityModel:
    """Fits the model on all rows of `statistics, quality` whose quality is 0 or 1."""
    width = len(STATISTICS)
    values = [F.lit(1.0)] + [F.col("statistics")[i] for i in range(width)]
    moments = [F.sum(values[i] * values[j]) for i in range(width + 1) for j in range(i, width + 1)]
    upper = np.triu_indices(width + 1)
    table = np.zeros((2, width + 1, width + 1))
    for row in labelled.where(F.col("quality").isin(0, 1)).groupBy("quality").agg(*moments).collect():
        table[int(row[0])][upper] = row[1:]
    full = table + np.transpose(np.triu(table, 1), (0, 2, 1))
    return fit(full[:, 0, 0], full[:, 0, 1:], full[:, 1:, 1:])


def score_column(model: QualityModel):
    """Column function from `statistics` to the score."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(rows.to_list())) if len(rows) else np.zeros(0))

    return score


def classify(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Rows with `statistics`, and their `score` (0 to 1, higher: better) and `predicted` (1 from `threshold` on).

    Null texts count as empty; empty texts have a score like any other. Other columns stay.
    """
    scored = docs.withColumn("score", score_column(model)("statistics"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
