"""Landed vendor quote responses, one row per poll of the quote service."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import schemas


def read_quote_responses(spark: SparkSession, path: str, *, tickers: Iterable[str] | None = None,
                         streaming: bool = False, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Responses for the chosen tickers (all when ``tickers`` is None), as a table or stream.

    Tickers match exactly; the filter reaches the Parquet scan.
    """
    reader = (spark.readStream if streaming else spark.read).schema(schemas.QUOTE_RESPONSES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(path)
    if tickers is not None:
        df = df.where(F.col("ticker").isin(list(tickers)))
    return df
