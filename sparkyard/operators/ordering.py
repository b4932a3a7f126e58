"""Ordering operators that stay distributed.

A plain ``row_number()`` over a window without a partition key, or over a
key that holds a large share of the rows, runs in one task. The operators
here split the order into value buckets (any expression that never decreases
along the order, such as a time truncated to a second), number rows inside
each bucket in parallel, and add the row count of all earlier buckets. Only
the per-bucket counts, a small table, need a single ordered pass.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkyard.session import stored


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def bucketed_row_number(df: DataFrame, order: list[Column], bucket: Column,
                        name: str = "pos", partition_by: list[str] | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (per
    ``partition_by`` key, or over all rows), computed without a global sort
    task. ``bucket`` must be non-decreasing along ``order``.
    """
    keys = list(partition_by or [])
    data = df.withColumn("_bucket", bucket)
    counts = data.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    numbered = data.withColumn("_within", F.row_number().over(within))
    o = offsets.alias("_o")
    joined = numbered.join(o, null_safe_on(numbered, o, keys + ["_bucket"]))
    return joined.select(*[numbered[c] for c in df.columns],
                         (F.col("_o._offset") + F.col("_within")).cast("bigint").alias(name))


def ranked_rows(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` over all
    rows. Rows are dealt into sorted ranges of the whole order, so a value
    that many rows share is split by the columns after it. The ranges are
    stored once, which fixes them; each position is the place in its range
    plus the sizes of the ranges before."""
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranges = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_range", F.spark_partition_id()).withColumn("_place", place), "ranked_rows")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return ranges.join(offsets, "_range").select(
        *df.columns, (F.col("_offset") + F.col("_place") + 1).cast("bigint").alias(name))


def values_at_ranks(df: DataFrame, keys: list[str], value: str, bucket: Column,
                    ranks: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Per key, the exact values at some ranks of its non-null ``value``s in
    ascending order. ``ranks`` maps a result column to its 1-based rank, given
    the key's number of values. Equal values are counted before anything is
    sorted, so no key is held whole in one task."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    running = bucketed_running_sum(counts, [F.col(value)], bucket, F.col("_rows"), "_upto", keys)
    totals = counts.groupBy(*keys).agg(F.sum("_rows").alias("_total"))
    return running.join(totals, keys).groupBy(*keys).agg(*[
        F.min(F.when(F.col("_upto") >= rank(F.col("_total")), F.col(value))).alias(name) for name, rank in ranks.items()])


def bucketed_running_sum(df: DataFrame, order: list[Column], bucket: Column, value: Column,
                         name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Add ``name``: the running sum of ``value`` up to and including each
    row in ``order`` (per key), with the same bucketed scheme as
    :func:`bucketed_row_number`."""
    keys = list(partition_by or [])
    data = df.withColumn("_bucket", bucket).withColumn("_val", value)
    sums = data.groupBy(*keys, "_bucket").agg(F.sum("_val").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, "_bucket",
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = data.withColumn("_within", F.sum("_val").over(within))
    o = offsets.alias("_o")
    joined = summed.join(o, null_safe_on(summed, o, keys + ["_bucket"]))
    return joined.select(*[summed[c] for c in df.columns],
                         (F.col("_o._offset") + F.col("_within")).alias(name))


def bucketed_running_sums(df: DataFrame, order: list[Column], bucket: Column,
                          values: dict[str, Column], partition_by: list[str] | None = None,
                          inclusive: bool = True) -> DataFrame:
    """Several running sums at once (see :func:`bucketed_running_sum`). With
    ``inclusive=False`` each sum covers only the rows strictly before."""
    keys = list(partition_by or [])
    data = df.withColumn("_bucket", bucket)
    for name, v in values.items():
        data = data.withColumn("_v_" + name, v)
    sums = data.groupBy(*keys, "_bucket").agg(*[F.sum("_v_" + n).alias("_s_" + n) for n in values])
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, "_bucket", *[F.coalesce(F.sum("_s_" + n).over(earlier), F.lit(0))
                                              .alias("_o_" + n) for n in values])
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    for n in values:
        data = data.withColumn("_w_" + n, F.coalesce(F.sum("_v_" + n).over(within), F.lit(0)))
    o = offsets.alias("_o")
    joined = data.join(o, null_safe_on(data, o, keys + ["_bucket"]))
    return joined.select(*[data[c] for c in df.columns],
                         *[(F.col("_o._o_" + n) + F.col("_w_" + n)).alias(n) for n in values])


def bucketed_running_max(df: DataFrame, order: list[Column], bucket: Column, value: Column,
                         name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` (any orderable type, nulls
    skipped) among rows up to and including each row in ``order`` (per key).
    Buckets as in :func:`bucketed_row_number`."""
    keys = list(partition_by or [])
    data = df.withColumn("_bucket", bucket).withColumn("_val", value)
    maxes = data.groupBy(*keys, "_bucket").agg(F.max("_val").alias("_m"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = maxes.select(*keys, "_bucket", F.max("_m").over(earlier).alias("_before"))
    within = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ran = data.withColumn("_within", F.max("_val").over(within))
    o = offsets.alias("_o")
    joined = ran.join(o, null_safe_on(ran, o, keys + ["_bucket"]))
    return joined.select(*[ran[c] for c in df.columns],
                         F.greatest(F.col("_o._before"), F.col("_within")).alias(name))


def prior_max(df: DataFrame, order_col: str, value_col: str, bucket_width: int,
              name: str = "prior_max") -> DataFrame:
    """Add ``name``: the largest ``value_col`` among rows whose ``order_col``
    (a long) is strictly smaller; null when there is none.

    Rows sharing an order value are first folded to one row (so a burst of
    equal arrival times cannot overload a task); the running maximum is then
    taken per bucket of ``bucket_width`` order units and combined with the
    maximum of all earlier buckets.
    """
    per_value = df.groupBy(order_col).agg(F.max(value_col).alias("_vmax"))
    per_value = per_value.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    per_bucket = per_value.groupBy("_bucket").agg(F.max("_vmax").alias("_bmax"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select("_bucket", F.max("_bmax").over(before).alias("_before"))
    inside = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    per_value = per_value.withColumn("_inside", F.max("_vmax").over(inside))
    prefix = (per_value.join(per_bucket, "_bucket")
              .select(order_col, F.greatest("_before", "_inside").alias(name)))
    return df.join(prefix, order_col)


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``limit`` after ``orderBy`` plans as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so no full sort is needed.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
