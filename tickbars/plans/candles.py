"""Clean minute bars from both raw feeds, and what analysts derive from bars and daily candles."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.functions import jsonvalues as J
from tickbars.functions.bars import PRICE_COLUMNS, is_blank, parse_csv_line
from tickbars.functions.timeparse import epoch_seconds_to_timestamp, iso_timestamp
from tickbars.operators.ordered import first_n
from tickbars.plans import landed
from tickbars.plans.silver import DAILY_CANDLES_SQL, daily_ohlcv
from tickbars.session import scratch_dir
from tickbars.sources.tables import overwrite_by_symbol, read_table

GOLD = ("symbol STRING, date DATE, close DOUBLE, change_ratio DOUBLE, avg_close_5 DOUBLE, "
        "volatility_10 DOUBLE, peak_ratio DOUBLE")
SHORT_BARS, LONG_BARS = 5, 20
PARTNERS, COMMON_DAYS = 5, 10
#: A close is forecast from so many earlier ones.
HISTORY = 5
#: Symbols are compared in tiles of about so many by so many.
TILE_SYMBOLS = 512


def _time(text: Column, number: Column) -> Column:
    digits = F.when(text.rlike("^[0-9]+$"), text.try_cast("decimal(38,6)"))
    return F.coalesce(iso_timestamp(text), epoch_seconds_to_timestamp(F.coalesce(number, digits)))


def bar_candidates(csv_lines: DataFrame, json_lines: DataFrame) -> DataFrame:
    """Every line of both bar feeds that could be a bar, parsed, with ``usable`` telling whether it is one.

    Header lines of CSV files and blank JSON lines are left out.  A bar is usable with a symbol,
    a time and four prices above 0 of which none lies outside high and low.
    """
    row = F.col("_row")
    csv = J.evaluate_once(csv_lines.where(F.col("line_no") > 1), "_row", parse_csv_line(F.col("line"))).select(
        F.lit("csv").alias("source"), "source_file", F.col("line_no").cast("long").alias("line_no"), "line", row["symbol"].alias("symbol"),
        _time(row["timestamp"], F.lit(None).cast("decimal(38,6)")).alias("time"), *[row[c].alias(c) for c in PRICE_COLUMNS])
    doc = F.when(J.is_object(F.col("_doc")), F.col("_doc"))
    stamp = J.field(doc, "timestamp")
    json = J.evaluate_once(json_lines.where(~is_blank(F.col("line"))), "_doc", J.parse(F.col("line"))).select(
        F.lit("json").alias("source"), "source_file", F.lit(0).cast("long").alias("line_no"), "line", J.as_string(J.field(doc, "symbol")).alias("symbol"),
        _time(J.as_string(stamp), J.as_decimal(stamp)).alias("time"), *[J.as_double(J.field(doc, c)).alias(c) for c in PRICE_COLUMNS])
    symbol = F.upper(F.regexp_replace("symbol", r"^(?U)\s+|(?U)\s+$", ""))
    prices = [F.col(c) for c in PRICE_COLUMNS]
    usable = reduce(Column.__and__, [(p > 0) & ~F.isnan(p) & p.between(F.col("low"), F.col("high")) for p in prices]) \
        & (F.col("symbol") != "") & F.col("time").isNotNull()
    return csv.unionByName(json).withColumn("symbol", symbol).withColumn("usable", F.coalesce(usable, F.lit(False)))


def run_clean_bars(csv_lines: DataFrame, json_lines: DataFrame, work: str) -> None:
    """Write one trustworthy bar per symbol and minute to ``work/bars``; unusable lines go to ``work/candidates/usable=false``.

    CSV goes before JSON, later files before earlier ones and later lines before earlier ones;
    JSON lines, which have no number, go by their prices.  Each line is parsed once.
    """
    spark = csv_lines.sparkSession
    bar_candidates(csv_lines, json_lines).withColumn("line", F.when(~F.col("usable"), F.col("line"))) \
        .write.mode("overwrite").partitionBy("usable").parquet(f"{work}/candidates")
    rank = F.struct((F.col("source") == "csv").alias("csv"), "source_file", "line_no", "close", "high", "low", "open", "source")
    bars = spark.read.parquet(f"{work}/candidates").where("usable = 'true'") \
        .groupBy("symbol", F.date_trunc("minute", "time").alias("minute")).agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("n_lines"))
    bars.select("symbol", "minute", *[f"best.{c}" for c in (*PRICE_COLUMNS, "source")], "n_lines").write.mode("overwrite").parquet(f"{work}/bars")


def clean_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw bar feeds cleaned into one table of minute bars, with unusable lines set aside."""
    work = scratch_dir(spark, "clean_bars")
    run_clean_bars(landed.csv_lines(spark, data_dir), landed.json_lines(spark, data_dir), work)
    return spark.read.parquet(f"{work}/bars")


def crossover_results(bars: DataFrame, short: int = SHORT_BARS, long: int = LONG_BARS) -> DataFrame:
    """Per symbol, the growth from holding it only while its short average close was above the long one.

    The averages of a bar decide about the next bar, so no decision uses a later price.  A symbol
    has at most one bar per minute, which bounds its history however many lines it came from.
    """
    order = Window.partitionBy("symbol").orderBy("minute")
    short_mean, long_mean = (F.avg("close").over(order.rowsBetween(1 - n, 0)) for n in (short, long))
    signals = bars.select("symbol", "minute", "close", F.row_number().over(order).alias("number"), F.lag("close").over(order).alias("before"),
                          (short_mean > long_mean * (1 + 1e-9)).alias("signal"))
    held = signals.withColumn("held", (F.col("number") > long) & F.lag("signal").over(order))
    entered = held.withColumn("entered", F.col("held") & ~F.coalesce(F.lag("held").over(order), F.lit(False)))
    return entered.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_bars"), F.count_if("held").alias("n_held"), F.count_if("entered").alias("n_entries"),
        F.coalesce(F.product(F.when(F.col("held"), F.col("close") / F.col("before"))), F.lit(1.0)).alias("growth"),
        (F.max_by("close", "number") / F.max(F.when(F.col("number") == long, F.col("close")))).alias("growth_hold")).where(F.col("n_bars") > long)


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of the moving-average crossover, 5 against 20 bars, over the clean minute bars of every symbol."""
    return crossover_results(clean_minute_bars(spark, data_dir))


def priced_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_ohlcv(spark, data_dir).where("close > 0").select("symbol", "date", "close")


def gold_rows(candles: DataFrame) -> DataFrame:
    """Change, trend, volatility and drawdown of each candle (symbol, date, close) from those up to its date."""
    order = Window.partitionBy("symbol").orderBy("date")
    latest_5, latest_10 = order.rowsBetween(-4, 0), order.rowsBetween(-9, 0)
    changes = candles.withColumn("change_ratio", F.col("close") / F.lag("close").over(order))
    return changes.select(
        "symbol", "date", "close", "change_ratio",
        F.when(F.count("close").over(latest_5) == 5, F.avg("close").over(latest_5)).alias("avg_close_5"),
        F.when(F.count("change_ratio").over(latest_10) == 10, F.stddev_samp("change_ratio").over(latest_10)).alias("volatility_10"),
        (F.col("close") / F.max("close").over(order.rowsBetween(Window.unboundedPreceding, 0))).alias("peak_ratio"))


def gold_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold table: daily metrics per symbol, written by symbol in place of the earlier table, and read back."""
    path = scratch_dir(spark, "gold")
    overwrite_by_symbol(gold_rows(priced_candles(spark, data_dir)), path, sorted_by=("date",))
    return read_table(spark, path, GOLD).select("symbol", "date", "close", "change_ratio", "avg_close_5", "volatility_10", "peak_ratio")


def market_changes(candles: DataFrame) -> DataFrame:
    """(symbol, day, change): each close divided by that of the market day just before, where the symbol has both.

    Market days are the weekdays on which any symbol has a close; ``day`` numbers them.
    """
    weekdays = candles.where(F.weekday("date") < 5)
    # One row for each day on the calendar, whatever the number of symbols.
    days = weekdays.select("date").distinct().select("date", F.row_number().over(Window.orderBy("date")).alias("day"))
    order = Window.partitionBy("symbol").orderBy("day")
    placed = weekdays.join(F.broadcast(days), "date").select(
        "symbol", "day", (F.col("close") / F.lag("close").over(order)).alias("change"), F.lag("day").over(order).alias("before"))
    return placed.where(F.col("before") == F.col("day") - 1).select("symbol", "day", "change")


def _correlations(x: np.ndarray, y: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of every row of ``x`` with every row of ``y`` over their common days, and the number of those.

    NaN marks a missing change, and in the result a pair with too few days or a constant side.
    """
    own_x, own_y = ~np.isnan(x), ~np.isnan(y)
    # Changes lie close to 1; taking it off first keeps the digits that matter.
    dx, dy = np.where(own_x, x - 1, 0), np.where(own_y, y - 1, 0)
    mx, my = own_x.astype(float), own_y.astype(float)
    n = mx @ my.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_x, sum_y = dx @ my.T, mx @ dy.T
        square_x, square_y = dx ** 2 @ my.T, mx @ (dy ** 2).T
        var_x, var_y = square_x - sum_x ** 2 / n, square_y - sum_y ** 2 / n
        result = (dx @ dy.T - sum_x * sum_y / n) / np.sqrt(var_x * var_y)
        unsure = (n >= min_days) & ~((var_x > 1e-9 * square_x) & (var_y > 1e-9 * square_y))
    result[n < min_days] = np.nan
    for i, j in np.argwhere(unsure):
        # Sums cannot tell a constant side from one that hardly moves.
        common = own_x[i] & own_y[j]
        a, b = x[i, common], y[j, common]
        result[i, j] = np.nan if np.ptp(a) == 0 or np.ptp(b) == 0 else np.corrcoef(a, b)[0, 1]
    return np.clip(result, -1, 1), n.astype(int)


def closest_partners(changes: DataFrame, *, best: int = PARTNERS, min_days: int = COMMON_DAYS, tile_symbols: int = TILE_SYMBOLS) -> DataFrame:
    """For each symbol, the ``best`` others whose changes (symbol, day, change) correlate most with its own.

    Symbols are dealt into blocks, and every two blocks meet in one tile, where matrix products
    give the correlations of all their pairs.  A tile keeps only the best partners of each
    symbol, so the pairs themselves are never written.
    """
    symbols = changes.select("symbol").distinct().count()
    blocks = max(1, -(-symbols // (tile_symbols // 2)))
    series = changes.groupBy("symbol").agg(F.collect_list("day").alias("days"), F.collect_list("change").alias("changes"))
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    dealt = series.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "symbol", "days", "changes")

    def compare(rows: pa.Table) -> pa.Table:
        names = np.array(rows["symbol"].to_pylist(), dtype=object)
        matrix = np.full((len(names), max((max(d) for d in rows["days"].to_pylist()), default=0) + 1), np.nan)
        for i, (days, values) in enumerate(zip(rows["days"].to_pylist(), rows["changes"].to_pylist())):
            matrix[i, days] = values
        first = rows["block"].to_numpy() == rows["low"].to_numpy()
        left = np.flatnonzero(first)
        right = left if rows["low"][0].as_py() == rows["high"][0].as_py() else np.flatnonzero(~first)
        result, days = _correlations(matrix[left], matrix[right], min_days)
        if left is right:
            result = np.triu(result, 1) + np.triu(result, 1).T
            np.fill_diagonal(result, np.nan)
        out = [[], [], [], []]
        for own, others, values, counts in ((left, right, result, days), *([] if left is right else [(right, left, result.T, days.T)])):
            by_name = np.argsort(np.array([n.encode() for n in names[others]], dtype=object), kind="stable")
            for i, row in enumerate(own):
                order = by_name[np.argsort(-values[i, by_name], kind="stable")][:best]
                order = order[~np.isnan(values[i, order])]
                for column, part in zip(out, (names[[row]].repeat(len(order)), names[others[order]], values[i, order], counts[i, order])):
                    column.extend(part.tolist())
        return pa.table([pa.array(out[0], pa.string()), pa.array(out[1], pa.string()), pa.array(out[2], pa.float64()), pa.array(out[3], pa.int32())],
                        names=["symbol", "other_symbol", "correlation", "n_days"])

    tiles = dealt.groupBy("low", "high").applyInArrow(compare, "symbol string, other_symbol string, correlation double, n_days int")
    ranked = first_n(tiles.withColumn("falling", -F.col("correlation")), group=["symbol"], order=["falling", "other_symbol"], n=best)
    return ranked.select("symbol", F.col("rank").cast("int").alias("rank"), "other_symbol", "correlation", "n_days")


def co_moving_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five symbols whose daily changes follow each symbol's own most closely, to spread risk or pick pairs."""
    return closest_partners(market_changes(priced_candles(spark, data_dir)))


def forecast_closes(candles: DataFrame, first_day: str, history: int = HISTORY) -> DataFrame:
    """Forecast of each candle's close from the ``history`` candles before it, for candles from ``first_day`` on.

    A linear regression learns, over all symbols together, how the logarithm of the next change
    depends on where the earlier closes lie relative to the latest one.  It sees candles before
    ``first_day`` only; with none to learn from, the latest close is the forecast.
    """
    order = Window.partitionBy("symbol").orderBy("date")
    lags = [F.lag("close", k).over(order) for k in range(1, history + 1)]
    known = candles.select("symbol", "date", "close", lags[0].alias("prev_close"),
                           *[F.log(lag / lags[0]).alias(f"relative_{k}") for k, lag in enumerate(lags[1:], 2)]) \
        .where(f"relative_{history} IS NOT NULL").withColumn("change", F.log(F.col("close") / F.col("prev_close")))
    assembled = VectorAssembler(inputCols=[f"relative_{k}" for k in range(2, history + 1)], outputCol="features").transform(known)
    learnt, asked = (assembled.where(condition) for condition in (F.col("date") < first_day, F.col("date") >= first_day))
    if learnt.isEmpty():
        forecast = asked.withColumn("expected", F.lit(0.0))
    else:
        model = LinearRegression(labelCol="change", predictionCol="expected", regParam=1e-4, solver="normal").fit(learnt)
        forecast = model.transform(asked)
    return forecast.select("symbol", "date", "prev_close", (F.col("prev_close") * F.exp("expected")).alias("forecast"), "close")


def close_forecast(spark: SparkSession, data_dir: str, first_day: str = "2025-03-24") -> DataFrame:
    """Each symbol's daily close as forecast from its past candles, beside the close that came."""
    return forecast_closes(priced_candles(spark, data_dir).where(F.weekday("date") < 5), first_day)


# Reference SQL (DuckDB dialect, tables as views named after them).
_NUMBERS = "'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'"

CLEAN_BARS_SQL = f"""
WITH csv AS (
    SELECT source_file, line_no, [CASE WHEN x = '' THEN NULL ELSE regexp_replace(x, '^"(.*)"$', '\\1') END FOR x IN string_split(line, ',')] AS v
    FROM csv_bar_lines WHERE line_no > 1
), objects AS (
    SELECT source_file, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS obj FROM json_bar_lines
), json AS (
    SELECT source_file, CASE WHEN json_type(obj, '$.symbol') = 'VARCHAR' THEN json_extract_string(obj, '$.symbol') END AS symbol,
           CASE WHEN json_type(obj, '$.timestamp') IN ('VARCHAR', {_NUMBERS}) THEN json_extract_string(obj, '$.timestamp') END AS time,
           {", ".join(f"CASE WHEN json_type(obj, '$.{c}') IN ({_NUMBERS}) THEN CAST(json_extract(obj, '$.{c}') AS DOUBLE) END AS {c}" for c in PRICE_COLUMNS)}
    FROM objects
), candidates AS (
    SELECT 1 AS is_csv, source_file, line_no, v[1] AS symbol, v[2] AS time,
           {", ".join(f"TRY_CAST(v[{i}] AS DOUBLE) AS {c}" for i, c in enumerate(PRICE_COLUMNS, 3))}
    FROM csv
    UNION ALL SELECT 0, source_file, 0, * EXCLUDE (source_file) FROM json
), timed AS (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol,
                      CASE WHEN regexp_full_match(time, '-?[0-9.]+') THEN
                                CASE WHEN abs(CAST(time AS DOUBLE)) < 1e12 THEN make_timestamp(CAST(CAST(time AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) END
                           ELSE CAST(TRY_CAST(time AS TIMESTAMPTZ) AS TIMESTAMP) END AS time)
    FROM candidates
)
SELECT symbol, date_trunc('minute', time) AS minute,
       {", ".join(f"first({c} ORDER BY is_csv DESC, source_file DESC, line_no DESC, close DESC, high DESC, low DESC, open DESC) AS {c}" for c in PRICE_COLUMNS)},
       CASE WHEN max(is_csv) = 1 THEN 'csv' ELSE 'json' END AS source, count(*) AS n_lines
FROM timed
WHERE symbol <> '' AND time IS NOT NULL AND least(open, high, low, close) > 0 AND open IS NOT NULL AND high IS NOT NULL
  AND low IS NOT NULL AND close IS NOT NULL AND greatest(open, close, low) <= high AND least(open, close) >= low
GROUP BY ALL
"""

CROSSOVER_SQL = f"""
WITH averages AS (
    SELECT symbol, minute, close, row_number() OVER own AS number, lag(close) OVER own AS before,
           avg(close) OVER (PARTITION BY symbol ORDER BY minute ROWS 4 PRECEDING) > avg(close) OVER (PARTITION BY symbol ORDER BY minute ROWS 19 PRECEDING) * (1 + 1e-9) AS above
    FROM ({CLEAN_BARS_SQL}) WINDOW own AS (PARTITION BY symbol ORDER BY minute)
), holdings AS (
    SELECT *, number > 20 AND lag(above) OVER (PARTITION BY symbol ORDER BY minute) AS held FROM averages
), entries AS (
    SELECT *, held AND NOT coalesce(lag(held) OVER (PARTITION BY symbol ORDER BY minute), false) AS entered FROM holdings
)
SELECT symbol, count(*) AS n_bars, count(*) FILTER (WHERE held) AS n_held, count(*) FILTER (WHERE entered) AS n_entries,
       coalesce(product(close / before) FILTER (WHERE held), 1) AS growth,
       arg_max(close, number) / max(close) FILTER (WHERE number = 20) AS growth_hold
FROM entries GROUP BY symbol HAVING count(*) > 20
"""

GOLD_SQL = f"""
WITH changes AS (
    SELECT symbol, date, close, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) AS change_ratio
    FROM ({DAILY_CANDLES_SQL}) WHERE close > 0
)
SELECT symbol, date, close, change_ratio,
       CASE WHEN count(*) OVER five = 5 THEN avg(close) OVER five END AS avg_close_5,
       CASE WHEN count(change_ratio) OVER ten = 10 THEN stddev_samp(change_ratio) OVER ten END AS volatility_10,
       close / max(close) OVER (PARTITION BY symbol ORDER BY date) AS peak_ratio
FROM changes
WINDOW five AS (PARTITION BY symbol ORDER BY date ROWS 4 PRECEDING), ten AS (PARTITION BY symbol ORDER BY date ROWS 9 PRECEDING)
"""

PARTNERS_SQL = f"""
WITH closes AS (
    SELECT symbol, date, close FROM ({DAILY_CANDLES_SQL}) WHERE close > 0 AND isodow(date) < 6
), days AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS before FROM (SELECT DISTINCT date FROM closes)
), changes AS (
    SELECT c.symbol, c.date, c.close / p.close AS change
    FROM closes c JOIN days USING (date) JOIN closes p ON p.symbol = c.symbol AND p.date = days.before
), pairs AS (
    SELECT a.symbol, b.symbol AS other_symbol, corr(a.change, b.change) AS correlation, CAST(count(*) AS INTEGER) AS n_days
    FROM changes a JOIN changes b ON a.date = b.date AND a.symbol <> b.symbol
    GROUP BY ALL HAVING count(*) >= 10 AND max(a.change) > min(a.change) AND max(b.change) > min(b.change)
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, other_symbol) AS INTEGER) AS rank, other_symbol, correlation, n_days
FROM pairs QUALIFY rank <= 5
"""
