"""Order-dependent operators that stay parallel when one group is huge.

A window partitioned by a hot key (one symbol, one file, or the whole log)
would put all its rows into a single task.  These helpers split each group
into ordered buckets: the bucket-local part runs as a window over
(group, bucket), and only one summary row per bucket crosses bucket
boundaries.  Buckets must follow the order: a row in an earlier bucket always
comes first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where NULL keys match each other (NULL is a group too)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def _dealt(df: DataFrame, group: list[str], bucket: Column) -> DataFrame:
    """The rows shuffled once by group and bucket, whole rows in ``_row``.

    The scan within buckets and the bucket summaries both use whole rows, so Spark plans
    one shuffle for the two of them.
    """
    return df.select(*group, bucket.alias("_bucket"), F.struct("*").alias("_row")).repartition(*group, "_bucket")


def _rows(scanned: DataFrame, *added: Column) -> DataFrame:
    """The original rows with new columns behind them.

    ``inline`` takes whole rows; picking single fields would let Spark cut the rows of the scan
    before the shuffle, which would then no longer be the one of the summaries.
    """
    own = scanned.schema["_row"].dataType.names
    inlined = scanned.select(F.inline(F.array("_row")), *added)
    return inlined.select(*own, *[c for c in inlined.columns if c not in own])


def _place(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(f"_row.{c}") for c in order])


def prefix_max_before(df: DataFrame, *, group: Sequence[str], order: Sequence[str], bucket: Column,
                      value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest non-NULL ``value`` among rows strictly before each row.

    Rows are ordered by ``order`` within ``group`` (an empty group scans the
    whole table); ``bucket`` is a coarse, order-preserving prefix of the order.
    """
    group = list(group)
    dealt, seen = _dealt(df, group, bucket), F.col(f"_row.{value}")
    before = Window.partitionBy(*group, "_bucket").orderBy(_place(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = dealt.select("*", F.max(seen).over(before).alias("_local"))
    summary = dealt.groupBy(*group, "_bucket").agg(F.max_by("_row", seen).alias("_row"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*group, "_bucket", F.max(seen).over(earlier).alias("_carried"))
    return _rows(_join_null_safe(local, carried, [*group, "_bucket"]), F.greatest("_local", "_carried").alias(out))


def with_previous(df: DataFrame, *, group: Sequence[str], order: Sequence[str], bucket: Column,
                  values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` for each value: that of the row just before, within the group.

    The first row of a group gets NULLs.  ``has_previous`` tells a missing
    predecessor from one whose values are NULL.
    """
    group = list(group)
    dealt = _dealt(df, group, bucket)
    local = dealt.select("*", F.lag("_row").over(Window.partitionBy(*group, "_bucket").orderBy(_place(order))).alias("_local"))
    last = dealt.groupBy(*group, "_bucket").agg(F.max_by("_row", _place(order)).alias("_last"))
    carried = last.select(*group, "_bucket", F.lag("_last").over(Window.partitionBy(*group).orderBy("_bucket")).alias("_carried"))
    joined = _join_null_safe(local, carried, [*group, "_bucket"]).select("_row", F.coalesce("_local", "_carried").alias("_before"))
    return _rows(joined, F.col("_before").isNotNull().alias("has_previous"), *[F.col(f"_before.{v}").alias(prefix + v) for v in values])


def with_last_known(df: DataFrame, *, group: Sequence[str], order: Sequence[str], bucket: Column,
                    value: str, out: str) -> DataFrame:
    """Add ``out``: the latest non-NULL ``value`` among the rows up to and including each row."""
    group = list(group)
    dealt, known = _dealt(df, group, bucket), F.col(f"_row.{value}")
    so_far = Window.partitionBy(*group, "_bucket").orderBy(_place(order)).rowsBetween(Window.unboundedPreceding, 0)
    local = dealt.select("*", F.last(known, ignorenulls=True).over(so_far).alias("_local"))
    summary = dealt.groupBy(*group, "_bucket").agg(F.max_by("_row", F.when(known.isNotNull(), _place(order))).alias("_row"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*group, "_bucket", F.last(known, ignorenulls=True).over(earlier).alias("_carried"))
    return _rows(_join_null_safe(local, carried, [*group, "_bucket"]), F.coalesce("_local", "_carried").alias(out))


def first_n(df: DataFrame, *, group: Sequence[str], order: Sequence[str], n: int | None,
            rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n.

    Filtering a row number by a constant lets Spark insert a partial group
    limit before the shuffle, so each task sends at most ``n`` rows per group.
    ``n=None`` keeps every row (numbered); ``n=0`` keeps none.
    """
    if n is not None and n <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    numbered = df.withColumn(rank_col, F.row_number().over(w))
    return numbered if n is None else numbered.where(F.col(rank_col) <= n)


def latest_by(df: DataFrame, *, group: Sequence[str], order: Sequence[str],
              values: Sequence[str]) -> DataFrame:
    """Per group, the values of the row with the greatest ``order`` (a partial aggregate)."""
    picked = df.groupBy(*group).agg(F.max_by(F.struct(*values), F.struct(*_cols(order))).alias("_row"))
    return picked.select(*group, *[F.col(f"_row.{v}").alias(v) for v in values])
