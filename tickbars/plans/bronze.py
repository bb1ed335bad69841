"""The bronze job and the reports over raw CSV bars.

Bronze rows come from raw CSV bar files: each file's first line is a header
and is skipped; fields bind by position to symbol, timestamp, open, high, low,
close; missing fields are NULL, extra fields are ignored and quotes removed;
a price that is not a number is NULL on its own; ``event_timestamp`` is the
timestamp read as ISO-8601 in UTC (``Z`` and offsets honoured, epoch digits
and other text NULL).  Symbols are kept exactly, case and spaces included.

The reports parse the archived lines directly with the same CSV parser, which
keeps each row's file and line number; the bronze job itself reads the files.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.functions.bars import PRICE_COLUMNS, bars_from_lines, field_count, parse_csv_line, with_event_timestamp
from tickbars.functions.timeparse import iso_timestamp, seconds_between
from tickbars.operators.ordered import prefix_max_before
from tickbars.operators.windows import sliding_mean
from tickbars.plans import landed
from tickbars.session import scratch_dir, stored
from tickbars.sources.bar_files import land_lines, read_bars_csv
from tickbars.sources.tables import append_by_symbol, compact_by_symbol, compacted_path, overwrite_symbols, read_symbol, read_table

log = logging.getLogger(__name__)

BRONZE_COLUMNS = ("symbol", "open", "high", "low", "close", "event_timestamp", "ingestion_timestamp")


def ingestion_stamp(at=None) -> Column:
    """The load time: one instant for the whole run (or ``at`` for a reproducible run)."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def bronze_rows(bars: DataFrame, at=None) -> DataFrame:
    """Typed bronze rows from raw CSV bars (``symbol, timestamp`` text and four prices)."""
    typed = with_event_timestamp(bars.select("symbol", "timestamp", *PRICE_COLUMNS))
    return typed.withColumn("ingestion_timestamp", ingestion_stamp(at)).select(*BRONZE_COLUMNS)


def run_bronze(spark: SparkSession, src: str, dst: str, at=None):
    """Load the CSV bar files under ``src``, append them to bronze at ``dst`` and return the load's stamp.

    Appends under ``symbol=`` folders (a NULL symbol goes to the default
    partition).  No filtering or de-duplication: a rerun appends the rows again.
    """
    at = at or datetime.now(timezone.utc)
    append_by_symbol(bronze_rows(read_bars_csv(spark, src), at), compacted_path(spark, dst))
    return at


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """The bronze table, from its newest compacted copy if there is one."""
    return read_table(spark, compacted_path(spark, path), schemas.BRONZE).select(*BRONZE_COLUMNS)


def land_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived CSV bar lines back out as files; returns their folder."""
    raw = scratch_dir(spark, "raw_csv_bars")
    land_lines(landed.csv_lines(spark, data_dir), raw)
    return raw


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bronze load of the raw CSV bar files into an empty table, read back."""
    src, dst = land_csv_files(spark, data_dir), scratch_dir(spark, "bronze")
    run_bronze(spark, src, dst)
    return read_bronze(spark, dst)


def with_run_number(table: DataFrame, loads: Sequence | None = None) -> DataFrame:
    """Number the loads in a table by their ingestion stamps (1 = earliest).

    ``loads`` holds the stamps of all its loads, as :func:`run_bronze` returned them.  Without them the
    table is read once more to find them, which takes long where it has very many files.
    """
    if loads:
        stamps = F.array_sort(F.array(*[ingestion_stamp(at) for at in loads]))
        return table.withColumn("run", F.array_position(stamps, F.col("ingestion_timestamp")).cast("int"))
    # One stamp per load, so the ranked stamps are tiny and broadcast.
    stamps = table.select("ingestion_timestamp").distinct()
    ranked = stamps.select("ingestion_timestamp",
                           F.dense_rank().over(Window.orderBy("ingestion_timestamp")).cast("int").alias("run"))
    return table.join(F.broadcast(ranked), on="ingestion_timestamp", how="left")


def compact_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite the bronze table at ``path`` as fewer, larger files per symbol and read it back."""
    compact_by_symbol(spark, path, schemas.BRONZE)
    return read_bronze(spark, path)


def bronze_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze load twice over the same files, as a retry does: every row twice."""
    src, dst = land_csv_files(spark, data_dir), scratch_dir(spark, "bronze")
    loads = [run_bronze(spark, src, dst) for _ in range(2)]
    return with_run_number(read_bronze(spark, dst), loads).select("run", *BRONZE_COLUMNS)


def bronze_symbol_read(spark: SparkSession, data_dir: str, symbol: str = "QZNT",
                       start: str = "2025-03-10 00:00:00", end: str = "2025-03-15 00:00:00") -> DataFrame:
    """One symbol's bars in [start, end) read back from bronze; only its folder is scanned."""
    src, dst = land_csv_files(spark, data_dir), scratch_dir(spark, "bronze")
    run_bronze(spark, src, dst)
    rows = read_symbol(spark, dst, schemas.BRONZE, symbol)
    in_range = (F.col("event_timestamp") >= F.lit(start).cast("timestamp")) & \
               (F.col("event_timestamp") < F.lit(end).cast("timestamp"))
    return rows.where(in_range).select("event_timestamp", "open", "high", "low", "close")


def csv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze-shaped rows parsed from the archived lines, with ``source_file`` and ``line_no``."""
    return bars_from_lines(landed.csv_lines(spark, data_dir))


def bronze_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows rolled up per (symbol, UTC day): mean close, high, low and bar count."""
    bars = csv_bars(spark, data_dir).withColumn("date", F.to_date("event_timestamp"))
    return bars.groupBy("symbol", "date").agg(
        F.avg("close").alias("daily_close"), F.max("high").alias("daily_high"),
        F.min("low").alias("daily_low"), F.count(F.lit(1)).alias("n_bars"))


def bar_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute moving average of bar close prices per symbol, sliding by 1 minute."""
    bars = csv_bars(spark, data_dir).where(
        F.col("symbol").isNotNull() & F.col("close").isNotNull() & F.col("event_timestamp").isNotNull())
    return sliding_mean(bars, "event_timestamp", "close", avg_name="avg_close", count_name="n_bars")


def bronze_symbol_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How bronze rows spread over symbol partitions: rows, share and rank per symbol."""
    counts = csv_bars(spark, data_dir).groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per symbol from here on, so the global ranking window is small.
    total = F.sum("n_rows").over(Window.partitionBy())
    ranked = counts.select("symbol", "n_rows", (F.col("n_rows") / total).alias("share"),
                           F.rank().over(Window.orderBy(F.col("n_rows").desc())).cast("int").alias("rank"))
    return ranked


def bar_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose prices contradict each other, with the sorted list of failed checks."""
    bars = csv_bars(spark, data_dir).where(
        F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull()
        & F.col("close").isNotNull())
    o, h, lo, c = (F.col(x) for x in PRICE_COLUMNS)
    checks = [F.when(h < lo, F.lit("high_below_low")),
              F.when((o > h) | (o < lo), F.lit("open_outside")),
              F.when((c > h) | (c < lo), F.lit("close_outside")),
              F.when((o < 0) | (h < 0) | (lo < 0) | (c < 0), F.lit("negative"))]
    flagged = bars.withColumn("flags", F.array_sort(F.array_compact(F.array(*checks))))
    return flagged.where(F.size("flags") > 0).select(
        "source_file", "line_no", "symbol", "event_timestamp", *PRICE_COLUMNS, "flags")


def csv_bar_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw CSV file: header, body lines, and rows losing symbol, time or a price.

    Counts are reduced per (file, field count) first, so a huge file is summed
    in every task; only a short field-count histogram per file meets the header.
    """
    lines = landed.csv_lines(spark, data_dir)
    parsed = lines.withColumn("_nf", field_count(F.col("line"))).withColumn("_r", parse_csv_line(F.col("line")))
    body = F.col("line_no") > 1
    bad_price = F.col("_r.open").isNull() | F.col("_r.high").isNull() | F.col("_r.low").isNull() \
        | F.col("_r.close").isNull()
    partial = parsed.groupBy("source_file", "_nf").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.count_if(body).alias("n_rows"),
        F.count_if(body & F.col("_r.symbol").isNull()).alias("n_null_symbol"),
        F.count_if(body & iso_timestamp(F.col("_r.timestamp")).isNull()).alias("n_null_time"),
        F.count_if(body & bad_price).alias("n_bad_price"),
        F.count_if(body & (F.col("_nf") < 6)).alias("n_short"))
    per_file = partial.groupBy("source_file").agg(
        F.max("header").alias("header"),
        F.max(F.when(F.col("header").isNotNull(), F.col("_nf"))).alias("_header_nf"),
        F.collect_list(F.struct("_nf", "n_rows")).alias("_hist"),
        *[F.sum(c).alias(c) for c in ("n_rows", "n_null_symbol", "n_null_time", "n_bad_price", "n_short")])
    extra = F.aggregate(F.filter("_hist", lambda x: x["_nf"] > F.col("_header_nf")), F.lit(0).cast("bigint"),
                        lambda acc, x: acc + x["n_rows"])
    return per_file.select("source_file", "header", F.col("n_rows").cast("bigint"),
                           F.col("n_null_symbol").cast("bigint"), F.col("n_null_time").cast("bigint"),
                           F.col("n_bad_price").cast("bigint"), extra.alias("n_extra_fields"),
                           F.col("n_short").cast("bigint"))


def csv_out_of_order_bars(spark: SparkSession, data_dir: str, lines_per_bucket: int = 4096) -> DataFrame:
    """Per raw CSV file: bars filed after later bars, and how far back they reach.

    The running latest time is scanned in line-number buckets so a huge file
    is spread over many tasks.
    """
    bars = csv_bars(spark, data_dir).where(F.col("event_timestamp").isNotNull()) \
        .select("source_file", "line_no", "event_timestamp")
    scanned = prefix_max_before(bars, group=["source_file"], order=["line_no"],
                                bucket=F.floor(F.col("line_no") / lines_per_bucket),
                                value="event_timestamp", out="_latest_before")
    late = F.col("_latest_before") > F.col("event_timestamp")
    behind = seconds_between(F.col("_latest_before"), F.col("event_timestamp"))
    return scanned.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.coalesce(late, F.lit(False))).alias("n_out_of_order"),
        F.coalesce(F.max(F.when(late, behind)), F.lit(0.0)).alias("max_behind_seconds"))


@dataclass
class MergeReport:
    merged_rows: int
    left_out_null_key: int


KEYED_SCHEMA = ("symbol STRING, event_timestamp TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, "
                "close DOUBLE, source_file STRING, line_no INT, merged_at TIMESTAMP")
MERGE_COLUMNS = ("symbol", "event_timestamp", "open", "high", "low", "close", "source_file", "line_no",
                 "merged_at")


def merge_bars(spark: SparkSession, bars: DataFrame, table: str, existing: bool) -> MergeReport:
    """Upsert bars into a table keyed by (symbol, event_timestamp); the last line merged wins.

    Within one merge, files apply in name (byte) order and lines in line order;
    a later merge wins over an earlier one.  Rows with a NULL key cannot be
    keyed and are counted and left out.  Only the symbol folders the new bars
    touch are rewritten.
    """
    keyed = F.col("symbol").isNotNull() & F.col("event_timestamp").isNotNull()
    left_out = bars.where(~keyed).count()
    incoming = bars.where(keyed).select(*MERGE_COLUMNS[:-1], F.current_timestamp().alias("merged_at"))
    if existing:
        touched = incoming.select("symbol").distinct()
        # Existing rows of the touched symbols only: a semi join on the partition column.
        current = spark.read.schema(KEYED_SCHEMA).parquet(table).select(*MERGE_COLUMNS) \
            .join(touched, on="symbol", how="left_semi")
        incoming = incoming.unionByName(current)
    order = F.struct("merged_at", "source_file", "line_no")
    winners = incoming.groupBy("symbol", "event_timestamp").agg(
        F.max_by(F.struct(*MERGE_COLUMNS[2:]), order).alias("_w"))
    merged = winners.select("symbol", "event_timestamp", *[F.col(f"_w.{c}").alias(c) for c in MERGE_COLUMNS[2:]])
    # Materialise before rewriting: the result must not be read from the folders it replaces.
    overwrite_symbols(stored(merged, "bars_merged"), table)
    n = spark.read.schema(KEYED_SCHEMA).parquet(table).count()
    log.info("merged bars into %s: %d rows, %d rows left out for a NULL key", table, n, left_out)
    return MergeReport(n, left_out)


def bronze_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV bars into a keyed table twice; the second merge changes nothing."""
    table = scratch_dir(spark, "bronze_keyed")
    bars = csv_bars(spark, data_dir)
    merge_bars(spark, bars, table, existing=False)
    merge_bars(spark, bars, table, existing=True)
    out = spark.read.schema(KEYED_SCHEMA).parquet(table)
    return out.select("symbol", "event_timestamp", "open", "high", "low", "close")


# Reference SQL (DuckDB dialect, tables as views named after them).  Lines split
# on commas with surrounding quotes removed (quoted fields hold no commas here).
BRONZE_ROWS_SQL = """
WITH fields AS (
    SELECT source_file, line_no, line, string_split(line, ',') AS f
    FROM csv_bar_lines
    WHERE line_no > 1
), cleaned AS (
    SELECT source_file, line_no, len(f) AS n_fields,
           [CASE WHEN x = '' THEN NULL ELSE regexp_replace(x, '^"(.*)"$', '\\1') END FOR x IN f] AS v
    FROM fields
)
SELECT source_file, line_no, n_fields,
       v[1] AS symbol,
       CAST(TRY_CAST(v[2] AS TIMESTAMPTZ) AS TIMESTAMP) AS event_timestamp,
       TRY_CAST(v[3] AS DOUBLE) AS open, TRY_CAST(v[4] AS DOUBLE) AS high,
       TRY_CAST(v[5] AS DOUBLE) AS low, TRY_CAST(v[6] AS DOUBLE) AS close
FROM cleaned
"""

BRONZE_DAILY_SQL = f"""
SELECT symbol, CAST(event_timestamp AS DATE) AS date,
       CAST(sum(CAST(close AS DECIMAL(28, 6))) AS DOUBLE) / count(close) AS daily_close,
       max(high) AS daily_high, min(low) AS daily_low, count(*) AS n_bars
FROM ({BRONZE_ROWS_SQL})
GROUP BY ALL
"""

BAR_WINDOWS_SQL = f"""
WITH windows AS (
    SELECT symbol, close,
           time_bucket(INTERVAL 1 MINUTE, event_timestamp) - INTERVAL 1 MINUTE * unnest(range(5)) AS window_start
    FROM ({BRONZE_ROWS_SQL})
    WHERE symbol IS NOT NULL AND close IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       CAST(sum(CAST(close AS DECIMAL(28, 6))) AS DOUBLE) / count(close) AS avg_close,
       count(*) AS n_bars
FROM windows
GROUP BY symbol, window_start
"""

SYMBOL_SKEW_SQL = f"""
SELECT symbol, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER () AS share,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM ({BRONZE_ROWS_SQL})
GROUP BY symbol
"""

QZNT_BARS_SQL = f"""
SELECT event_timestamp, open, high, low, close
FROM ({BRONZE_ROWS_SQL})
WHERE symbol = 'QZNT'
  AND event_timestamp >= TIMESTAMP '2025-03-10 00:00:00' AND event_timestamp < TIMESTAMP '2025-03-15 00:00:00'
"""

LAST_LINE_PER_KEY_SQL = f"""
SELECT symbol, event_timestamp, open, high, low, close
FROM ({BRONZE_ROWS_SQL})
WHERE symbol IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, event_timestamp
                           ORDER BY CAST(source_file AS BLOB) DESC, line_no DESC) = 1
"""

OUT_OF_ORDER_SQL = f"""
WITH scanned AS (
    SELECT source_file, event_timestamp,
           max(event_timestamp) OVER (PARTITION BY source_file ORDER BY line_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM ({BRONZE_ROWS_SQL})
    WHERE event_timestamp IS NOT NULL
)
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE latest_before > event_timestamp) AS n_out_of_order,
       coalesce(max(CASE WHEN latest_before > event_timestamp
                         THEN (epoch_us(latest_before) - epoch_us(event_timestamp)) / 1000000.0 END), 0.0)
           AS max_behind_seconds
FROM scanned
GROUP BY source_file
"""

FILE_REPORT_SQL = f"""
WITH headers AS (
    SELECT source_file, line AS header, len(string_split(line, ',')) AS header_fields
    FROM csv_bar_lines WHERE line_no = 1
)
SELECT b.source_file, h.header, count(*) AS n_rows,
       count(*) FILTER (WHERE symbol IS NULL) AS n_null_symbol,
       count(*) FILTER (WHERE event_timestamp IS NULL) AS n_null_time,
       count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS n_bad_price,
       count(*) FILTER (WHERE n_fields > h.header_fields) AS n_extra_fields,
       count(*) FILTER (WHERE n_fields < 6) AS n_short
FROM ({BRONZE_ROWS_SQL}) AS b JOIN headers AS h USING (source_file)
GROUP BY b.source_file, h.header
"""
