"""Symbol-partitioned Parquet tables (bronze, silver, tick tables) and CSV results.

Tables are written under ``symbol=<value>`` folders so a read of one symbol
touches only its folder.  They are always read back with an explicit schema:
partition values are text (``0417`` stays ``0417``) and a NULL symbol lives in
the default partition.  Spark would put an empty symbol there too, so folders name
it ``~``; symbols that begin with ``~`` get one more in front.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.session import MANY_FILES, settings


def folder_value(symbol: Column) -> Column:
    """The folder name of a symbol, different for every symbol and for NULL."""
    return F.when((symbol == "") | symbol.startswith("~"), F.concat(F.lit("~"), symbol)).otherwise(symbol)


def _from_folder(value: Column) -> Column:
    return F.when(value.startswith("~"), F.substring(value, 2, 1 << 30)).otherwise(value)


def by_folder(df: DataFrame, partition_col: str = "symbol") -> DataFrame:
    """Rows (or a stream of them) brought together by symbol, which now holds the folder name.

    Each folder then gets few files, not one from every task.  Adaptive execution splits hot
    symbols over several tasks.
    """
    return df.withColumn(partition_col, folder_value(F.col(partition_col))).hint("rebalance", partition_col)


def write_folders(rows: DataFrame, path: str, partition_col: str, mode: str, **options: str) -> None:
    """Write the rows of :func:`by_folder` as one folder per symbol.

    The time goes by the folder, not by the byte.  Spark would merge the partitions by their
    bytes until there are about as many as cores; left as they are, they keep all cores busy to the end.
    """
    with settings(rows.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows.write.mode(mode).options(**MANY_FILES, **options).partitionBy(partition_col).parquet(path)


def append_by_symbol(df: DataFrame, path: str, partition_col: str = "symbol") -> None:
    """Append rows under per-symbol folders.  Rerunning the same load duplicates rows."""
    write_folders(by_folder(df, partition_col), path, partition_col, "append")


def overwrite_by_symbol(df: DataFrame, path: str, partition_col: str = "symbol",
                        sorted_by: tuple[str, ...] | None = None) -> None:
    """Replace the whole table, removing symbols missing from the new data.

    ``sorted_by`` keeps rows ordered within each written file.
    """
    out = by_folder(df, partition_col)
    if sorted_by:
        out = out.sortWithinPartitions(partition_col, *sorted_by)
    write_folders(out, path, partition_col, "overwrite", partitionOverwriteMode="static")


def overwrite_symbols(df: DataFrame, path: str, partition_col: str = "symbol") -> None:
    """Rewrite only the symbol folders present in ``df``; other symbols are untouched."""
    write_folders(by_folder(df, partition_col), path, partition_col, "overwrite", partitionOverwriteMode="dynamic")


def read_table(spark: SparkSession, path: str, schema: str, partition_col: str = "symbol", folder: Column | None = None) -> DataFrame:
    """Read a symbol-partitioned table back with its declared schema; ``folder`` narrows it to one folder."""
    stored = spark.read.schema(schema).parquet(path)
    if folder is not None:
        stored = stored.where(F.col(partition_col) == folder)
    return stored.withColumn(partition_col, _from_folder(F.col(partition_col)))


def read_symbol(spark: SparkSession, path: str, schema: str, symbol: str,
                partition_col: str = "symbol") -> DataFrame:
    """One symbol's rows; the filter prunes every other partition folder."""
    return read_table(spark, path, schema, partition_col, folder_value(F.lit(symbol)))


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet; other errors are raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def compacted_path(spark: SparkSession, path: str) -> str:
    """Where the rows of a table are now: the newest compacted copy, or ``path`` itself before any compaction."""
    copies = read_if_present(spark, f"{path}_copies/log", "folder STRING, at TIMESTAMP")
    newest = copies and copies.agg(F.max_by("folder", "at")).first()[0]
    return f"{path}_copies/{newest}" if newest else path


def compact_by_symbol(spark: SparkSession, path: str, schema: str) -> str:
    """Rewrite a table that many loads appended to as fewer, larger files per symbol; returns the new folder.

    The rows go to a new folder, which counts only once it is complete and logged.  If the
    compaction stops midway, readers and loads go on with the old one.  Loads must not run
    at the same time; they append to :func:`compacted_path`.  Old folders are kept.
    """
    folder = f"copy-{uuid.uuid4().hex[:12]}"
    append_by_symbol(read_table(spark, compacted_path(spark, path), schema), f"{path}_copies/{folder}")
    spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("at")) \
        .write.mode("append").parquet(f"{path}_copies/log")
    return f"{path}_copies/{folder}"


# Result CSV: a header, microsecond timestamps with offset, and text kept exactly
# (the writer would otherwise trim padded symbols such as " QZNT").
CSV_RESULT_OPTIONS = {"header": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                      "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_results_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    """Store result rows as CSV (a structured window must be flattened first)."""
    df.write.mode(mode).options(**CSV_RESULT_OPTIONS).csv(path)


def read_results_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Results read back.  Without a format Spark reads these timestamps all the same, in half the time."""
    options = {name: value for name, value in CSV_RESULT_OPTIONS.items() if name != "timestampFormat"}
    return spark.read.schema(schema).options(**options).csv(path)
