"""Feature preparation: population standardisation and PCA by explained variance.

Both are fitted from moments computed by Spark aggregates (means, then
centred cross-products, each one pass with map-side combining). Only the
d x d covariance matrix (d = 8 features) reaches the driver for the eigen
decomposition; the transforms are plain column arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Share of variance the kept principal components must exceed.
VARIANCE_SHARE = 0.95


@dataclass
class Standardizer:
    features: list[str]
    means: list[float]
    sds: list[float]

    @classmethod
    def fit(cls, rows: DataFrame, features: list[str]) -> Standardizer:
        stats = rows.agg(
            *[F.avg(F.col(f).cast("double")).alias(f"m{i}") for i, f in enumerate(features)],
            *[F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}") for i, f in enumerate(features)],
        ).first()
        means = [float(stats[f"m{i}"] or 0.0) for i in range(len(features))]
        sds = [float(stats[f"s{i}"] or 0.0) for i in range(len(features))]
        return cls(features, means, sds)

    def z(self, i: int) -> Column:
        """Standardised feature i; 0 for a constant feature, and 0 (the mean) for a missing value."""
        f, m, s = self.features[i], self.means[i], self.sds[i]
        if s <= 0.0:
            return F.lit(0.0)
        return F.coalesce((F.col(f).cast("double") - F.lit(m)) / F.lit(s), F.lit(0.0))

    def columns(self, prefix: str = "z_") -> list[Column]:
        return [self.z(i).alias(f"{prefix}{f}") for i, f in enumerate(self.features)]


@dataclass
class PrincipalComponents:
    standardizer: Standardizer
    eigenvalues: np.ndarray
    vectors: np.ndarray
    k: int

    @classmethod
    def fit(cls, rows: DataFrame, features: list[str], share: float = VARIANCE_SHARE) -> PrincipalComponents:
        std = Standardizer.fit(rows, features)
        d = len(features)
        zs = rows.select(*std.columns("_z"))
        names = [f"_z{f}" for f in features]
        sums = zs.agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(F.col(names[i]) * F.col(names[j])).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)],
        ).first()
        n = sums["n"]
        cov = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                cov[i, j] = cov[j, i] = (sums[f"c{i}_{j}"] or 0.0) / n if n else 0.0
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(vals)[::-1]
        vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
        total = vals.sum()
        ratios = vals / total if total > 0 else np.zeros_like(vals)
        cum = np.cumsum(ratios)
        k = int(np.argmax(cum > share) + 1) if (cum > share).any() else d
        return cls(std, vals, vecs, k)

    @property
    def ratios(self) -> np.ndarray:
        total = self.eigenvalues.sum()
        return self.eigenvalues / total if total > 0 else np.zeros_like(self.eigenvalues)

    def projection(self) -> Column:
        """The kept coordinates as array<double>: z . v_c for each kept eigenvector."""
        zs = [self.standardizer.z(i) for i in range(len(self.standardizer.features))]
        coords = []
        for c in range(self.k):
            expr = None
            for i, z in enumerate(zs):
                term = z * F.lit(float(self.vectors[i, c]))
                expr = term if expr is None else expr + term
            coords.append(expr)
        return F.array(*coords)

    def vector(self) -> Column:
        """The kept coordinates as an ML vector, for MLlib estimators."""
        return array_to_vector(self.projection())

    def summary_rows(self) -> list[tuple[int, float, float]]:
        ratios = self.ratios
        cum = np.cumsum(ratios)
        return [(c + 1, float(ratios[c]), float(cum[c])) for c in range(self.k)]
