"""Relational and set operators over DataFrames.

Set operators follow SQL set semantics (duplicates collapse); the bag
variants keep duplicates. All are shuffles on the full row or the key, with
map-side partial aggregation where Spark can apply it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_rows(df: DataFrame, predicate: Column | str, distinct: bool = True) -> DataFrame:
    """Relational selection; duplicates collapse unless ``distinct`` is False."""
    out = df.filter(predicate)
    return out.distinct() if distinct else out


def project_distinct(df: DataFrame, cols: list) -> DataFrame:
    """Relational projection: distinct tuples of ``cols``."""
    return df.select(*cols).distinct()


def project_columns(df: DataFrame, exprs: list) -> DataFrame:
    """Select, rename or compute columns, keeping every row."""
    return df.select(*exprs)


def drop_incomplete(df: DataFrame) -> DataFrame:
    return df.dropna()


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows (nulls equal nulls)."""
    return df.distinct()


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).distinct()


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def except_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.subtract(b)


def subtract_keep_duplicates(a: DataFrame, b: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Bag difference that removes every row of ``a`` matching any row of
    ``b`` (on ``on`` columns, null-safe) and keeps the other duplicates."""
    cols = on or a.columns
    right = b.select(*cols).distinct()
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(right[c]) for c in cols])
    return a.join(right, cond, "left_anti")


def natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Many-to-many inner join on all shared column names."""
    shared = [c for c in left.columns if c in right.columns]
    return left.join(right, shared)


def group_collect(df: DataFrame, key: str, value: str, order: list[str]) -> DataFrame:
    """Ordered list of ``value`` per ``key``: sort_array of structs led by the
    order columns, then projected to the values."""
    packed = F.sort_array(F.collect_list(F.struct(*order, F.col(value).alias("_v"))))
    return df.groupBy(key).agg(F.transform(packed, lambda s: s["_v"]).alias(value + "s"))
