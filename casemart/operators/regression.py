"""Ordinary least squares from a single aggregation.

Only means and covariances are collected to the driver. Unlike an iterative solver, this gives the
exact fitted values even when features are constant or collinear, and it handles empty input.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Eigenvalues below these tolerances are rounding noise: one relative to the largest eigenvalue, one absolute.
_RELATIVE_NOISE, _ABSOLUTE_NOISE = 1e-13, 1e-20


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model and its training row count."""

    intercept: float
    slopes: dict[str, float]
    rows: int

    def predict(self) -> Column:
        """Return the prediction expression, which references the feature columns by name."""
        return sum(
            (F.col(name) * slope for name, slope in self.slopes.items()),
            F.lit(self.intercept),
        )


def least_squares(
    df: DataFrame, target: str, features: Sequence[str], ridge: float = 0.0
) -> LinearModel:
    """Fit ``target`` on non-null ``features`` and an intercept. ``ridge`` shrinks slopes with little data toward 0."""
    columns = [*features, target]
    moments = (
        df.select(*columns, F.posexplode(F.array(*columns)).alias("index", "value"))
        .groupBy("index")
        .agg(
            F.count("*"),
            F.avg("value"),
            F.array(*[F.covar_pop("value", column) for column in columns]),
        )
        .collect()
    )
    if not moments:
        return LinearModel(0.0, dict.fromkeys(features, 0.0), 0)

    _, counts, means, covariance = (
        np.array(values) for values in zip(*sorted(moments))
    )
    row_count = int(counts[0])
    eigvals, eigvecs = np.linalg.eigh(covariance[:-1, :-1])
    nonzero = eigvals > max(eigvals.max() * _RELATIVE_NOISE, _ABSOLUTE_NOISE)
    slopes = eigvecs[:, nonzero] @ (
        covariance[:-1, -1]
        @ eigvecs[:, nonzero]
        / (eigvals[nonzero] + ridge / row_count)
    )
    return LinearModel(
        float(means[-1] - slopes @ means[:-1]),
        dict(zip(features, slopes.tolist())),
        row_count,
    )
