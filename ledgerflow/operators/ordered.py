"""Ordered scans within a key that stay parallel when one key is huge.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one task,
so a key holding a third of all rows becomes a third of the job in one task.
These helpers split each key into buckets (a monotone function of the order,
such as the hour of arrival), scan inside each (key, bucket) with a window, and
carry values across buckets through a small per-bucket summary: one row per
non-empty bucket, partially aggregated before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_lf_bucket"


def previous_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column,
    out: str = "prev",
    reverse: bool = False,
) -> DataFrame:
    """Add struct ``out`` holding ``values`` of the row before each row within ``keys``.

    Rows are ordered by ``order`` (ascending; ``reverse=True`` gives the next row
    instead). ``bucket`` must not decrease along ``order``. ``out`` is null for
    the first row of a key.
    """
    keys, order, values = list(keys), list(order), list(values)
    sort_cols = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    with_bucket = df.withColumn(_B, bucket)
    inner = Window.partitionBy(*keys, _B).orderBy(*sort_cols)
    payload = F.struct(*[F.col(v) for v in values])
    scanned = with_bucket.withColumn("_lf_in", F.lag(payload).over(inner))

    order_key = F.struct(*[F.col(c) for c in order])
    pick = F.min_by if reverse else F.max_by
    edge = with_bucket.groupBy(*keys, _B).agg(pick(payload, order_key).alias("_lf_edge"))
    outer = Window.partitionBy(*keys).orderBy(F.col(_B).desc() if reverse else F.col(_B).asc())
    carry = edge.withColumn("_lf_carry", F.lag("_lf_edge").over(outer)).select(*keys, _B, "_lf_carry")

    joined = scanned.join(carry, [*keys, _B], "left")
    return joined.withColumn(out, F.coalesce("_lf_in", "_lf_carry")).drop("_lf_in", "_lf_carry", _B)


def min_after_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    bucket_width: int,
    out: str = "min_after",
) -> DataFrame:
    """Add ``out``: the minimum of ``value_col`` over rows of the same key with a strictly larger ``order_col``.

    ``order_col`` is an integer; rows are bucketed by ``order_col // bucket_width``.
    """
    keys = list(keys)
    with_bucket = df.withColumn(_B, F.floor(F.col(order_col) / bucket_width))
    # from the largest down, so that every frame only grows and the minimum is kept in one pass
    inner = Window.partitionBy(*keys, _B).orderBy(F.col(order_col).desc()).rangeBetween(Window.unboundedPreceding, -1)
    scanned = with_bucket.withColumn("_lf_in", F.min(value_col).over(inner))
    edge = with_bucket.groupBy(*keys, _B).agg(F.min(value_col).alias("_lf_edge"))
    outer = Window.partitionBy(*keys).orderBy(F.col(_B).desc()).rangeBetween(Window.unboundedPreceding, -1)
    carry = edge.withColumn("_lf_carry", F.min("_lf_edge").over(outer)).select(*keys, _B, "_lf_carry")
    joined = scanned.join(carry, [*keys, _B], "left")
    return joined.withColumn(out, F.least("_lf_in", "_lf_carry")).drop("_lf_in", "_lf_carry", _B)
