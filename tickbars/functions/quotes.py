"""Vendor quote responses: which are quotes, why the others failed, and tick shape.

A quote is a response whose body is a JSON object holding numeric, non-null
``c`` (last price) and ``t`` (epoch seconds of the last trade).  Every other
response is a failed fetch that the producer skips and reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions import jsonvalues as J

FAILURE_REASONS = ("no_response", "not_json", "error", "missing_field")


def with_quote_fields(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``is_quote``, ``c`` (DOUBLE), ``t`` (whole epoch seconds) and ``reason``.

    ``reason`` is NULL for a quote, else the first that applies: no_response
    (NULL body), not_json (not a JSON object), error (object with key
    ``error``), missing_field (``c`` or ``t`` absent, null or not a number).
    """
    out = J.evaluate_once(df, "_doc", J.parse(F.col(body))).withColumn("_is_object", J.is_object(F.col("_doc")))
    c_v = J.field(F.col("_doc"), "c")
    t_v = J.field(F.col("_doc"), "t")
    is_quote = F.col("_is_object") & J.is_number(c_v) & J.is_number(t_v)
    out = (out.withColumn("is_quote", F.coalesce(is_quote, F.lit(False)))
              .withColumn("c", F.when(F.col("is_quote"), J.as_double(c_v)))
              .withColumn("t", F.when(F.col("is_quote"), J.as_decimal(t_v).try_cast("bigint"))))
    reason = (F.when(F.col("is_quote"), None)
               .when(F.col(body).isNull(), "no_response")
               .when(~F.col("_is_object"), "not_json")
               .when(J.field(F.col("_doc"), "error").isNotNull(), "error")
               .otherwise("missing_field"))
    return out.withColumn("reason", reason).drop("_doc", "_is_object")


def quotes_to_ticks(quotes: DataFrame) -> DataFrame:
    """Shape quotes as ticks: ticker -> symbol, c -> price, t -> timestamp.

    Other body keys are dropped; zero prices and repeated quotes pass.
    """
    return quotes.select(
        *[c for c in ("response_id", "requested_at") if c in quotes.columns],
        F.col("ticker").alias("symbol"),
        F.col("c").alias("price"),
        F.col("t").alias("timestamp"))


def split_quotes(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quotes, failures) as two complementary filters over the classified responses."""
    classified = with_quote_fields(responses)
    return classified.where("is_quote"), classified.where("NOT is_quote")

