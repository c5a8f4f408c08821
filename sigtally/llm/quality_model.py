"""A quality classifier: regularised quadratic discriminant over text counts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigtally.llm.textstats import text_statistics


def features() -> dict[str, Column]:
    """Document statistics on scales where each class is roughly normal."""
    share = lambda part, whole: F.sqrt(F.greatest(part, F.lit(0)) / F.greatest(whole, F.lit(1)))
    classes = lambda i: F.get("classes", F.lit(i))
    common = F.col("n_words") - F.element_at("common", -1)
    return {
        "length": F.log1p("n_words"),
        "word_length": F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
        "upper": share(classes(0), F.col("word_chars")),
        "digits": share(classes(1), F.col("word_chars")),
        "stops": share(classes(2), F.col("word_chars")),
        "symbols": share(classes(3), F.col("word_chars")),
        "common": share(common, F.col("n_words")),
        "distinct": share(F.col("n_distinct_words"), F.col("n_words")),
        "copied_lines": share(F.col("n_dup_lines"), F.col("n_lines")),
    }


def document_features(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The features of each row of ``docs`` and the columns named in ``keep``."""
    return text_statistics(docs, keep, windows=False).select(*keep, *[value.alias(name) for name, value in features().items()])


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Per class: mean, inverse Cholesky factor of the covariance, and log weight."""

    names: list[str]
    means: np.ndarray
    whitening: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, label: str, names: list[str], shrinkage: float = 0.1) -> QuadraticDiscriminant:
        """Fit on all rows of ``rows`` whose ``label`` is 0 or 1.

        Spark sums the features and their products per class, so only a few
        hundred numbers reach the driver whatever the number of rows.  Each
        class covariance is drawn by ``shrinkage`` towards the diagonal of the
        pooled one, which keeps it invertible when a feature is constant in a
        class.  Without rows of both classes, the
        score is the same for all: the share of class 1, with one more row of each."""
        pairs = [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]
        sums = rows.where(F.col(label).isin(0, 1)).groupBy(label).agg(
            F.count("*").alias("n"), *[F.sum(a) for a in names], *[F.sum(F.col(a) * F.col(b)) for a, b in pairs]
        )
        found = {int(row[0]): np.array(row[1:], dtype=float) for row in sums.collect()}
        if set(found) != {0, 1}:
            counts = np.array([found[c][0] + 1 if c in found else 1 for c in (0, 1)])
            return cls([], np.zeros((2, 0)), np.zeros((2, 0, 0)), np.log(counts / counts.sum()))
        d = len(names)
        counts = np.array([found[c][0] for c in (0, 1)])
        means = np.array([found[c][1 : d + 1] / found[c][0] for c in (0, 1)])
        spread = np.zeros((2, d, d))
        for c in (0, 1):
            low = np.zeros((d, d))
            low[np.tril_indices(d)] = found[c][d + 1 :] / counts[c]
            spread[c] = low + np.tril(low, -1).T - np.outer(means[c], means[c])
        pooled = np.diag(np.diag(np.tensordot(counts / counts.sum(), spread, 1))) + 1e-4 * np.eye(d)
        factors = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * pooled)
        weights = np.log(counts / counts.sum()) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        return cls(names, means, np.linalg.inv(factors), weights)

    def score(self) -> Column:
        """Probability of class 1: the logistic of the difference in log density."""
        density = [self._log_density(c) for c in (0, 1)]
        return 1 / (1 + F.exp(F.least(F.greatest(density[0] - density[1], F.lit(-700.0)), F.lit(700.0))))

    def _log_density(self, c: int) -> Column:
        centred = [F.col(name) - float(mean) for name, mean in zip(self.names, self.means[c], strict=True)]
        distance = F.lit(0.0)
        for i, row in enumerate(self.whitening[c]):
            part = F.lit(0.0)
            for j in range(i + 1):
                part = part + centred[j] * float(row[j])
            distance = distance + part * part
        return F.lit(float(self.weights[c])) - distance / 2
