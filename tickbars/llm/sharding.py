"""Shards along a Hilbert curve over several metadata columns.

Every column is cut into 256 steps at the exact quantiles of all its values.  Neighbours on the Hilbert
curve through that grid are close in all columns at once, so each shard covers a small box
and readers that filter on any of the columns can skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.session import checkpoint_root, stored

STEP_BITS = 8


def hilbert_index(cells: np.ndarray, bits: int = STEP_BITS) -> np.ndarray:
    """Place of each grid cell (one row, one integer per dimension) on the Hilbert curve.

    The cells' bits are turned into the curve's by Gray codes and rotations, from the
    highest bit down; at most 63 bits in all.
    """
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        low = q - 1
        for i in range(len(x)):
            swap = np.where(x[i] & q, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] & q, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = np.zeros_like(x[0]), top
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            place = place << 1 | row >> bit & 1
    return place


def step_edges(df: DataFrame, column: str) -> np.ndarray:
    """The values that start a column's steps: its exact quantiles over all rows, ascending and distinct.

    Distinct values are counted and range-partitioned; a running count then gives each value's
    ranks.  Only the values at the ranks of the quantiles, at most 255, reach the driver.
    """
    value = F.col(column)
    if dict(df.dtypes)[column] in ("double", "float"):
        value = F.when(~F.isnan(value), value)
    counts = df.select(value.alias("_value")).where("_value IS NOT NULL").groupBy("_value").agg(F.count("*").alias("_rows"))
    laid = stored(counts.repartitionByRange("_value").withColumn("_part", F.spark_partition_id()), "step_counts")
    # One row for each partition.
    everything = Window.partitionBy(F.lit(0))
    parts = laid.groupBy("_part").agg(F.sum("_rows").alias("_own")).select(
        "_part", (F.sum("_own").over(everything.orderBy("_part")) - F.col("_own")).alias("_before"),
        F.sum("_own").over(everything).alias("_total"))
    ranked = laid.withColumn("_upto", F.sum("_rows").over(Window.partitionBy("_part").orderBy("_value"))) \
        .join(F.broadcast(parts), "_part").withColumn("_upto", F.col("_before") + F.col("_upto"))
    last = 2 ** STEP_BITS - 2
    # Quantile i lies at rank i * (total - 1) div last; a value is an edge if one of them is among its ranks.
    return ranked.where(f"""_upto = _rows OR ({last} * _upto - 1) div greatest(_total - 1, 1)
                            > ({last} * (_upto - _rows) - 1) div greatest(_total - 1, 1)""") \
        .select("_value").orderBy("_value").toPandas()["_value"].to_numpy()


def curve_place(df: DataFrame, columns: Sequence[str]) -> Column:
    """The Hilbert index of each row over number or text columns; NULL takes the lowest step."""
    edges = [step_edges(df, c) for c in columns]

    @F.pandas_udf("long")
    def places(*values: pd.Series) -> pd.Series:
        cells = np.zeros((len(values[0]), len(values)), dtype=np.int64)
        for i, (own, edge) in enumerate(zip(values, edges)):
            known = own.notna().to_numpy()
            if len(edge):
                cells[known, i] = np.searchsorted(edge, own[known].to_numpy().astype(edge.dtype), side="right")
        return pd.Series(hilbert_index(cells))

    return places(*columns)


def hilbert_shards(df: DataFrame, columns: Sequence[str], shards: int, *, tie: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Rows are sorted by curve index, then by ``tie``, and cut into runs whose lengths differ by
    at most one row; with fewer rows than shards some shards stay empty.  Rows on one place of
    the curve may fall into two neighbouring shards.  Every row stays, repeated ones too;
    columns named shard and slot are replaced.
    """
    checkpoint_root(df.sparkSession)
    order = ["_curve", *tie]
    # The tie columns also split a curve place that holds a large part of all rows.
    laid = df.drop("shard", "slot").withColumn("_curve", curve_place(df, columns)) \
        .repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    # One row for each partition.
    sizes = laid.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    everything = Window.partitionBy(F.lit(0))
    before = sizes.select("_part", (F.sum("_rows").over(everything.orderBy("_part")) - F.col("_rows")).alias("_before"),
                          F.sum("_rows").over(everything).alias("_total"))
    return laid.withColumn("_part", part).join(F.broadcast(before), "_part") \
        .withColumn("_rank", F.col("_before") + within) \
        .withColumn("shard", F.expr(f"CAST({shards} * _rank div _total AS INT)")) \
        .withColumn("slot", F.expr(f"_rank - (shard * _total + {shards - 1}) div {shards}")) \
        .drop("_curve", "_at", "_part", "_before", "_total", "_rank")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows with ``shard`` and ``slot`` as Parquet, one folder per shard, in slot order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)
