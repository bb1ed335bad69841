"""The next row of a whole table in the order of its ids, without gathering all rows in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, id_col: str, values: Mapping[str, Column], blocks: int | None = None) -> DataFrame:
    """Add a column for each of ``values``, taken from the row with the next greater id; the last row's next is the first.

    The ids, which must be numbers, are cut into blocks at approximate quantiles (by default
    four blocks for each shuffle partition).  The first row of every block is also sent to the
    block before it, so each row meets its successor after a single shuffle.  A NULL id comes
    before all others; rows with equal ids follow each other in no fixed order.
    """
    blocks = blocks or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = df.select(F.percentile_approx(id_col, [i / blocks for i in range(blocks)], 100 * blocks).alias("cuts")).first().cuts
    starts = sorted({int(c) for c in cuts or ()})
    bounds = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>") if starts else F.array().cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in range(len(starts).bit_length() - 1, -1, -1)]) if starts else F.array().cast("array<int>")
    # Binary search: how many blocks start at or before this id.
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= F.col(id_col), at + step).otherwise(at))
    own = F.greatest(found, F.lit(1))
    before = F.when(own == 1, F.lit(max(1, len(starts)))).otherwise(own - 1)
    first = F.get(bounds, own - 1) == F.col(id_col)
    if starts:  # NULL ids stand before the first block's start
        lowest = df.where(F.col(id_col).isNull()).isEmpty()
        first = first if lowest else (first & (own > 1)) | F.col(id_col).isNull()
    home = F.struct(own.alias("block"), F.lit(False).alias("guest"))
    places = F.when(first, F.array(home, F.struct(before.alias("block"), F.lit(True).alias("guest")))).otherwise(F.array(home)) \
        if starts else F.array(home, F.struct(F.lit(1).alias("block"), F.lit(True).alias("guest")))
    order = Window.partitionBy("_place.block").orderBy("_place.guest", id_col)
    return df.withColumn("_place", F.explode(places)) \
        .withColumns({name: F.lead(value).over(order) for name, value in values.items()}) \
        .where(~F.col("_place.guest")).drop("_place")
