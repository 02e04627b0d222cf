"""Search light curves for their strongest period by least-squares sine fits."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECONDS_PER_DAY = 86400
# Trial frequencies are 1, 2, ... TRIALS times a step of 1/50 per day.
STEPS_PER_CYCLE_DAY = 50
TRIALS = 1000
CELLS_AT_ONCE = 1 << 20
# Fits whose power differs by less than rounding noise count as equal.
TIE = 1e-10
BEST_SCHEMA = T.StructType([T.StructField("period_days", T.DoubleType()), T.StructField("power", T.DoubleType())])


def fit_powers(times: np.ndarray, mags: np.ndarray) -> np.ndarray:
    """The share of the magnitudes' variance that a sine of each trial frequency explains.

    Phases are computed in whole seconds, so they are exact for any span of time. The two waves are
    made orthogonal before the fit; one that is constant or repeats the other adds nothing.
    """
    times = np.asarray(times, dtype=np.int64)
    shift = times - (times.min() + times.max()) // 2
    y = np.asarray(mags, dtype=float)
    y = y / np.abs(y).max()
    y = y - y.mean()
    cycle = SECONDS_PER_DAY * STEPS_PER_CYCLE_DAY
    powers = []
    steps = np.arange(1, TRIALS + 1)
    for some in np.array_split(steps, min(TRIALS, -(-TRIALS * len(y) // CELLS_AT_ONCE))):
        angle = ((np.outer(some, shift) + cycle // 2) % cycle - cycle // 2) * (2 * np.pi / cycle)
        sine, cosine = np.sin(angle), -2 * np.sin(angle / 2) ** 2
        explained = np.zeros(len(some))
        fitted: list[tuple[np.ndarray, np.ndarray]] = []
        for wave in (sine, cosine):
            wave -= wave.mean(axis=1, keepdims=True)
            for _ in range(2):
                for other, size in fitted:
                    wave -= (np.einsum("ij,ij->i", wave, other) / size)[:, None] * other
            size = np.einsum("ij,ij->i", wave, wave)
            real = size > 1e-26 * len(y)
            size = np.where(real, size, 1.0)
            wave[~real] = 0
            explained += (wave @ y) ** 2 / size
            fitted.append((wave, size))
        powers.append(explained)
    return np.minimum(np.concatenate(powers) / (y @ y), 1.0)


@F.pandas_udf(BEST_SCHEMA)
def strongest_period(times: pd.Series, mags: pd.Series) -> pd.DataFrame:
    rows = []
    for t, m in zip(times, mags):
        powers = fit_powers(t, m)
        first = int(np.flatnonzero(powers >= powers.max() - TIE)[0])
        rows.append((STEPS_PER_CYCLE_DAY / (first + 1), float(powers.max())))
    return pd.DataFrame(rows, columns=["period_days", "power"])


def find_periods(archive: DataFrame, min_times: int = 10) -> DataFrame:
    """The strongest period of every star with enough exposures: ``star_id, n_points, period_days, power``.

    Points are the distinct pairs of exposure time and finite magnitude, so copies of rows are gone
    before a light curve is gathered and its size is bounded by the number of exposures. Stars with
    fewer than ``min_times`` exposure times or constant magnitude are left out.
    """
    points = archive.where(F.abs("mag") < float("inf")).select("star_id", "timestamp", "mag").distinct()
    curves = points.groupBy("star_id").agg(
        F.count("*").alias("n_points"), F.min("mag").alias("low"), F.max("mag").alias("high"), F.array_sort(F.collect_list(F.struct("timestamp", "mag"))).alias("curve")
    )
    varying = curves.where("low < high").where(F.size(F.array_distinct("curve.timestamp")) >= min_times)
    found = varying.select("star_id", "n_points", strongest_period("curve.timestamp", "curve.mag").alias("best"))
    return found.select("star_id", "n_points", "best.period_days", "best.power")
