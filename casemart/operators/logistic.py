"""Fit a least-squares logistic curve to each series: size / (1 + exp(-rate * (t - midpoint))).

The loss has many local minima, so fitting starts with a grid search over rates and midpoints, for which the
optimal size has a closed form. The best candidate is then refined with damped Gauss-Newton steps.
Series are fitted on the executors in vectorized batches of a few hundred.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from casemart.functions.columns import ColumnOrName

MAX_SIZE_TO_PEAK_RATIO = 10.0
MIN_RATE, MAX_RATE = 0.001, 1.0
MIDPOINT_MARGIN_DAYS = 365.0

_FIT_SCHEMA = StructType(
    [
        StructField(name, DoubleType())
        for name in ("final_size", "rate", "midpoint", "rmse")
    ]
)
# Series in a batch share one day axis. These limits bound the matrix sizes even if their days barely overlap.
_MAX_SERIES = 512
_MAX_SHARED_DAYS = 1024
_MAX_GRID_CELLS = 2**21
_GRID_RATES = np.geomspace(MIN_RATE, MAX_RATE, 19)
# Spacing of grid midpoints and their maximum distance from an observation, in units of 1 / rate.
_GRID_STEP, _GRID_REACH = 0.5, 6.0
# Refinement runs in rounds of steps, until a round reduces the RMSE by less than this fraction of the peak.
_STEPS_PER_BURST = 6
_MAX_BURSTS = 40
_SETTLED_GAIN = 1e-7


def logistic_fit(days: ColumnOrName, counts: ColumnOrName) -> Column:
    """Fit arrays of distinct day numbers and their counts, returning a ``(final_size, rate, midpoint, rmse)`` struct.

    Time is measured from the first day, and the largest count must be positive.
    Size, rate and midpoint are constrained to this module's bounds.
    """
    return _fit_batch(days, counts)


@F.pandas_udf(_FIT_SCHEMA)
def _fit_batch(days: pd.Series, counts: pd.Series) -> pd.DataFrame:
    day_offsets = [series - series.min() for series in days]
    return pd.DataFrame(
        _fit_in_groups(day_offsets, counts.to_list()), columns=_FIT_SCHEMA.names
    )


def _fit_in_groups(days: list[np.ndarray], counts: list[np.ndarray]) -> np.ndarray:
    half = len(days) // 2
    if half and (
        len(days) > _MAX_SERIES
        or len(np.unique(np.concatenate(days))) > _MAX_SHARED_DAYS
    ):
        return np.vstack(
            [
                _fit_in_groups(days[:half], counts[:half]),
                _fit_in_groups(days[half:], counts[half:]),
            ]
        )
    return _SeriesBatch(days, counts).fit()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _search_grid(days: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Yield each rate with chunks of candidate midpoints. Higher rates use a finer grid, closer to ``days``."""
    for rate in _GRID_RATES:
        step = min(_GRID_STEP / rate, MIDPOINT_MARGIN_DAYS / 5)
        max_offset = np.ceil(_GRID_REACH / rate / step)
        midpoints = (
            np.unique(np.rint(days / step))[:, None]
            + np.arange(-max_offset, max_offset + 1)
        ) * step
        midpoints = np.unique(np.maximum(midpoints, -MIDPOINT_MARGIN_DAYS))
        chunk_size = max(1, _MAX_GRID_CELLS // len(days))
        for start in range(0, len(midpoints), chunk_size):
            yield rate, midpoints[start : start + chunk_size]


class _SeriesBatch:
    """A batch of concatenated series, each normalized to a peak of 1. Parameters are rows of (size, rate, midpoint)."""

    def __init__(self, days: list[np.ndarray], counts: list[np.ndarray]):
        self.days, self.counts = days, counts
        self.lengths = np.array([len(series) for series in days])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.owner = np.repeat(np.arange(len(days)), self.lengths)
        self.t = np.concatenate(days).astype(float)
        self.peaks = np.array([series.max() for series in counts], dtype=float)
        self.y = np.concatenate(counts) / self.peaks[self.owner]
        self.lower = np.array([0, MIN_RATE, -MIDPOINT_MARGIN_DAYS])
        self.upper = np.array(
            [
                [MAX_SIZE_TO_PEAK_RATIO, MAX_RATE, t.max() + MIDPOINT_MARGIN_DAYS]
                for t in days
            ]
        )

    def fit(self) -> np.ndarray:
        """Return one row of size, rate, midpoint and RMSE per series, in the original scale of the counts."""
        candidates, errors = zip(*self._grid_candidates())
        best_params = self._polish(
            np.array(candidates)[np.argmin(errors, axis=0), np.arange(len(self.peaks))]
        )
        rmse = self._rmse(best_params)
        return np.column_stack(
            [best_params[:, 0] * self.peaks, best_params[:, 1:], rmse * self.peaks]
        )

    def _sum(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts, axis=-1)

    def _rmse(self, params: np.ndarray) -> np.ndarray:
        size, rate, midpoint = params.T[:, self.owner]
        return np.sqrt(
            self._sum((self.y - size * _sigmoid(rate * (self.t - midpoint))) ** 2)
            / self.lengths
        )

    def _with_best_size(self, params: np.ndarray) -> np.ndarray:
        _, rate, midpoint = params.T[:, self.owner]
        curve = _sigmoid(rate * (self.t - midpoint))
        size = np.clip(
            self._sum(curve * self.y) / self._sum(curve**2), 0, MAX_SIZE_TO_PEAK_RATIO
        )
        return np.column_stack([size, params[:, 1:]])

    def _grid_candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each grid chunk, yield the best parameters per series and their squared error minus a constant."""
        days, day_index = np.unique(self.t, return_inverse=True)
        observed, mask = np.zeros((2, len(self.peaks), len(days)))
        observed[self.owner, day_index], mask[self.owner, day_index] = self.y, 1
        series_index = np.arange(len(self.peaks))
        for rate, midpoints in _search_grid(days):
            curves = _sigmoid(rate * (days[:, None] - midpoints))
            sum_xy = observed @ curves
            sum_xx = mask @ curves**2
            sizes = np.clip(sum_xy / sum_xx, 0, MAX_SIZE_TO_PEAK_RATIO)
            errors = np.where(
                midpoints <= self.upper[:, 2:],
                sizes * (sizes * sum_xx - 2 * sum_xy),
                np.inf,
            )
            best = errors.argmin(axis=1)
            params = np.column_stack(
                [
                    sizes[series_index, best],
                    np.full(len(series_index), rate),
                    midpoints[best],
                ]
            )
            yield params, errors[series_index, best]

    def _polish(self, start: np.ndarray) -> np.ndarray:
        """Refine the initial parameters ``start`` until they converge or the iteration limit is reached.

        Most series converge immediately and a few very slowly, so each round refits only the unconverged ones.
        """
        params = start.copy()
        damping = np.full(len(start), 1e-2)
        active = np.arange(len(start))
        for _ in range(_MAX_BURSTS):
            active_batch = _SeriesBatch(
                [self.days[i] for i in active], [self.counts[i] for i in active]
            )
            params[active], damping[active], improvement = active_batch._burst(
                params[active], damping[active]
            )
            active = active[improvement > _SETTLED_GAIN]
            if not len(active):
                return params
        message = "%d growth curves were still improving after %d bursts; their best fits so far are kept"
        logging.getLogger(__name__).warning(message, len(active), _MAX_BURSTS)
        return params

    def _burst(
        self, params: np.ndarray, damping: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        initial_error = error = self._rmse(params)
        for _ in range(_STEPS_PER_BURST):
            trial = self._with_best_size(
                np.clip(params + self._step(params, damping), self.lower, self.upper)
            )
            trial_error = self._rmse(trial)
            improved = trial_error < error
            params = np.where(improved[:, None], trial, params)
            error = np.where(improved, trial_error, error)
            damping = np.where(improved, np.maximum(damping / 5, 1e-7), damping * 20)
        return params, damping, initial_error - error

    def _step(self, params: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Compute a Levenberg-Marquardt step, holding parameters with an active bound constraint fixed."""
        size, rate, midpoint = params.T[:, self.owner]
        curve = _sigmoid(rate * (self.t - midpoint))
        slope = size * curve * (1 - curve)
        jacobian = np.array([curve, slope * (self.t - midpoint), -slope * rate])
        neg_gradient = self._sum(jacobian * (self.y - size * curve)).T
        is_free = np.where(neg_gradient > 0, params < self.upper, params > self.lower)
        normal_matrix = (
            self._sum(jacobian[:, None] * jacobian).T
            * is_free[:, :, None]
            * is_free[:, None, :]
        )
        damped_matrix = normal_matrix + np.eye(3) * (
            normal_matrix * damping[:, None, None] + 1e-12
        )
        return np.linalg.solve(damped_matrix, (neg_gradient * is_free)[:, :, None])[
            :, :, 0
        ]
