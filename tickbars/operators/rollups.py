"""Daily and per-minute roll-ups of bars and ticks.

Every roll-up is one hash aggregate with a partial (map-side) step: each task
reduces its rows to one per group before the shuffle, so a hot symbol costs
one partial row per task rather than all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def silver_measures():
    """The silver day measures: mean close, greatest high, least low, mean volume.

    Close and volume are means, not the last close or the total.
    """
    return [F.avg("close").alias("daily_close"),
            F.max("high").alias("daily_high"),
            F.min("low").alias("daily_low"),
            F.avg("volume").alias("daily_volume")]


def daily_rollup(bars: DataFrame) -> DataFrame:
    """One row per (symbol, date); NULL keys form their own groups."""
    return bars.groupBy("symbol", "date").agg(*silver_measures())


def sort_daily(df: DataFrame) -> DataFrame:
    """Total order by symbol then date, ascending, NULLs first."""
    return df.orderBy(F.col("symbol").asc_nulls_first(), F.col("date").asc_nulls_first())


# Merge-able silver state: sums and counts instead of means.
SILVER_STATE_COLUMNS = ("sum_close", "n_close", "daily_high", "daily_low", "sum_volume", "n_volume",
                        "n_records")


def silver_state(bars: DataFrame) -> DataFrame:
    """Per (symbol, date) partial state that can be combined across loads."""
    return bars.groupBy("symbol", "date").agg(
        F.sum("close").alias("sum_close"), F.count("close").alias("n_close"),
        F.max("high").alias("daily_high"), F.min("low").alias("daily_low"),
        F.sum("volume").alias("sum_volume"), F.count("volume").alias("n_volume"),
        F.count(F.lit(1)).alias("n_records"))


def combine_silver_state(states: DataFrame) -> DataFrame:
    """Combine partial states of the same (symbol, date) from several loads."""
    return states.groupBy("symbol", "date").agg(
        F.sum("sum_close").alias("sum_close"), F.sum("n_close").alias("n_close"),
        F.max("daily_high").alias("daily_high"), F.min("daily_low").alias("daily_low"),
        F.sum("sum_volume").alias("sum_volume"), F.sum("n_volume").alias("n_volume"),
        F.sum("n_records").alias("n_records"))


def finish_silver_state(state: DataFrame) -> DataFrame:
    """Silver rows from combined state (means divide once, at the end), followed by the sums and counts."""
    def _mean(s, n):
        return F.when(F.col(n) > 0, F.col(s).cast("double") / F.col(n))
    return state.select("symbol", "date", _mean("sum_close", "n_close").alias("daily_close"),
                        F.col("daily_high").cast("double").alias("daily_high"),
                        F.col("daily_low").cast("double").alias("daily_low"),
                        _mean("sum_volume", "n_volume").alias("daily_volume"),
                        *[c for c in SILVER_STATE_COLUMNS if not c.startswith("daily_")])


def tick_daily_rollup(ticks: DataFrame) -> DataFrame:
    """Per (symbol, UTC day of event time): mean, high and low price and tick count."""
    return ticks.groupBy("symbol", F.to_date("event_time").alias("date")).agg(
        F.avg("price").alias("avg_price"), F.max("price").alias("high_price"),
        F.min("price").alias("low_price"), F.count(F.lit(1)).alias("n_ticks"))


def minute_bars(ticks: DataFrame) -> DataFrame:
    """One-minute OHLC bars per symbol.

    Open is the price of the earliest tick (ties to the least ``msg_id``), close
    that of the latest (ties to the greatest ``msg_id``).
    """
    order = F.struct("event_time", "msg_id")
    return ticks.groupBy("symbol", F.date_trunc("minute", "event_time").alias("minute")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("n_ticks"))
