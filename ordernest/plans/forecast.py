"""Weekly late-delivery share per shipping mode and its forecast.

The weekly history is a Spark aggregate over the carriers' delivery log, by
cleaned shipping mode and the Monday of the receipt week. It has one row per
mode and week, so it is bounded by the calendar whatever the data volume. One
logistic model is fitted to the history of all modes: each mode has its own
level, drift over the years and season, and the season is drawn towards the one
that all modes share, so that few deliveries don't bend it. The forecast is
checked against the plain mean by repeating it from earlier weeks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordernest.functions.columns import clean_code
from ordernest.functions.dates import parse_date
from ordernest.plans.sqltext import clean, ymd
from ordernest.sources.tables import read_table

# Weeks forecast after the last one of the history.
HORIZON = 4
# Earlier forecasts that the check repeats, one HORIZON apart: a year of weeks.
CHECKED_FORECASTS = 13
# Weeks of history that the check leaves to its first forecast.
MIN_HISTORY = 104
# Sine waves of the yearly season.
WAVES = 2
# Weight of the pull towards the season and drift that all modes share.
SHRINKAGE = 1.0

FORECAST_SCHEMA = (
    "shipmode string, week date, horizon int, forecast_late_share double, "
    "history_weeks bigint, backtest_mae double, baseline_mae double"
)


def weekly_late_share(deliveries: DataFrame) -> DataFrame:
    """``shipmode, week, deliveries, late_deliveries, late_share`` over received deliveries.

    Copies of a row count once. Rows without a shipping mode belong to no series
    and are left out, as are those still under way.
    """
    once = deliveries.select("deliverykey", "shipmode", "commitdate", "receiptdate").distinct()
    received = once.select(clean_code("shipmode").alias("shipmode"), parse_date("commitdate").alias("commit"),
                           parse_date("receiptdate").alias("receipt")).where("shipmode IS NOT NULL AND receipt IS NOT NULL")
    late = F.coalesce(F.col("commit") < F.col("receipt"), F.lit(False)).cast("long")
    weekly = received.groupBy("shipmode", F.date_trunc("week", "receipt").cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum(late).alias("late_deliveries"))
    return weekly.withColumn("late_share", F.col("late_deliveries") / F.col("deliveries"))


class SeasonalModel:
    """Logistic model of the late share by mode, with a yearly season and a drift."""

    def __init__(self, history: pd.DataFrame):
        self.modes = sorted(history["shipmode"].unique())
        self.start = history["week"].min()
        terms = self._terms(history)
        count, late = history["deliveries"].to_numpy(float), history["late_deliveries"].to_numpy(float)
        self.weights = np.zeros(terms.shape[1])
        for _ in range(25):  # Newton steps; the penalised likelihood has one maximum
            share = self._share(terms)
            slope = terms.T @ (late - count * share) - SHRINKAGE * self.weights
            bend = (terms * (count * share * (1 - share))[:, None]).T @ terms + SHRINKAGE * np.eye(len(slope))
            step = np.linalg.solve(bend, slope)
            self.weights += step
            if np.abs(step).max() < 1e-8:
                break

    def _terms(self, rows: pd.DataFrame) -> np.ndarray:
        """Per row the level, drift and season of all modes, and the same for its own mode."""
        angle = 2 * np.pi * rows["week"].dt.dayofyear.to_numpy() / 365.25
        years = (rows["week"] - self.start).dt.days.to_numpy() / 365.25
        shared = np.stack([np.ones(len(rows)), years / 10,
                           *(wave(k * angle) for k in range(1, WAVES + 1) for wave in (np.sin, np.cos))], axis=1)
        own = rows["shipmode"].to_numpy()[:, None] == np.array(self.modes, dtype=object)
        return np.concatenate([shared, (own[:, :, None] * shared[:, None, :]).reshape(len(rows), -1)], axis=1)

    def _share(self, terms: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(terms @ self.weights, -30, 30)))

    def forecast(self, rows: pd.DataFrame) -> np.ndarray:
        """The expected late share of each ``shipmode`` and ``week``."""
        return self._share(self._terms(rows))


def forecast_errors(history: pd.DataFrame) -> pd.DataFrame:
    """Mean absolute error per mode of forecasts made at earlier weeks
    (``backtest_mae``) and of the mode's mean until then (``baseline_mae``)."""
    last, errors = history["week"].max(), []
    for back in range(CHECKED_FORECASTS, 0, -1):
        cut = last - pd.Timedelta(weeks=back * HORIZON)
        known = history[history["week"] <= cut]
        asked = history[(history["week"] > cut) & (history["week"] <= cut + pd.Timedelta(weeks=HORIZON))]
        asked = asked[asked["shipmode"].isin(known["shipmode"])]
        if asked.empty or (cut - known["week"].min()).days < 7 * MIN_HISTORY:
            continue
        sums = known.groupby("shipmode")[["late_deliveries", "deliveries"]].sum()
        mean = asked["shipmode"].map(sums["late_deliveries"] / sums["deliveries"])
        errors.append(pd.DataFrame({
            "shipmode": asked["shipmode"],
            "backtest_mae": (asked["late_share"] - SeasonalModel(known).forecast(asked)).abs(),
            "baseline_mae": (asked["late_share"] - mean).abs()}))
    if not errors:
        return pd.DataFrame(columns=["backtest_mae", "baseline_mae"], dtype=float)
    return pd.concat(errors).groupby("shipmode").mean()


def forecast_weeks(history: pd.DataFrame) -> pd.DataFrame:
    """The forecast of every mode for the ``HORIZON`` weeks after the last one."""
    history = history.assign(week=pd.to_datetime(history["week"]))
    weeks = history.groupby("shipmode")["week"].nunique()
    ahead = pd.DataFrame([(mode, history["week"].max() + pd.Timedelta(weeks=h), h) for mode in weeks.index
                          for h in range(1, HORIZON + 1)], columns=["shipmode", "week", "horizon"])
    errors = forecast_errors(history).reindex(ahead["shipmode"])
    return ahead.assign(
        forecast_late_share=SeasonalModel(history).forecast(ahead), week=ahead["week"].dt.date,
        history_weeks=ahead["shipmode"].map(weeks), backtest_mae=errors["backtest_mae"].to_numpy(),
        baseline_mae=errors["baseline_mae"].to_numpy())


def weekly_late_share_forecast(deliveries: DataFrame) -> DataFrame:
    """Late-share forecast for the next weeks per cleaned shipping mode.

    ``backtest_mae`` and ``baseline_mae`` are missing (NaN) where the history is too
    short for the check. Without any received delivery the result is empty.
    """
    return weekly_late_share(deliveries).groupBy().applyInPandas(forecast_weeks, FORECAST_SCHEMA)


def weekly_late_share_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_late_share_forecast(read_table(spark, source_dir, "dss_delivery"))


WEEKLY_LATE_SHARE_SQL = f"""
SELECT {clean('shipmode')} AS shipmode, CAST(date_trunc('week', {ymd('receiptdate')}) AS DATE) AS week,
       count(*) AS deliveries,
       sum(CASE WHEN {ymd('commitdate')} < {ymd('receiptdate')} THEN 1 ELSE 0 END) AS late_deliveries
FROM (SELECT DISTINCT deliverykey, shipmode, commitdate, receiptdate FROM dss_delivery)
WHERE shipmode IS NOT NULL AND {ymd('receiptdate')} IS NOT NULL
GROUP BY 1, 2
"""
