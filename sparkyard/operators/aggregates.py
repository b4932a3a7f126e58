"""User-function operators: flat map, grouped reduce and a mergeable
aggregate with a map-side combiner.

They run pandas code inside Spark tasks through Arrow batches; Spark still
partitions and shuffles the work. Callers should shrink groups with a
built-in partial aggregate first when a key can be hot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from sparkyard.session import ship_package

TASK_GROUPS = 1000
HELD_STATES = 100_000


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of every partition; each call may
    return any number of rows."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if out is not None and len(out):
                yield out
    return df.mapInPandas(run, schema)


def reduce_groups(df: DataFrame, keys: list[str], fn: Callable, schema: str) -> DataFrame:
    """Hand each key's rows to ``fn(key, pdf)``, which returns any rows."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInPandas(fn, schema)


def with_null_columns(pdf: pd.DataFrame) -> pd.DataFrame:
    """Columns of nulls alone as objects. Grouping turns a null text key into a
    number, which can't be returned as text."""
    return pdf.astype({c: object for c in pdf.columns if pdf[c].isna().all()})


def aggregate_with_combiner(df: DataFrame, keys: list[str],
                            partial: Callable[[pd.DataFrame], pd.DataFrame],
                            merge: Callable[[pd.DataFrame], pd.DataFrame],
                            finish: Callable[[pd.DataFrame], pd.DataFrame],
                            state_schema: str, out_schema: str) -> DataFrame:
    """User-defined mergeable aggregate.

    ``partial`` folds an input batch to one state row per key, ``merge`` folds
    state rows to one per key, and ``finish`` turns merged states into results.

    States are merged in steps, so that a key in every task of a large job does
    not bring all its states to one place: first within each input task, then
    over groups of tasks, and last per key, from at most ``TASK_GROUPS`` groups.
    """
    def folded(step: Callable[[pd.DataFrame], pd.DataFrame]):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held = None
            for pdf in batches:
                if not len(pdf):
                    continue
                held = step(pdf) if held is None else merge(pd.concat([held, step(pdf)]))
                if len(held) > HELD_STATES:
                    yield with_null_columns(held)
                    held = None
            if held is not None:
                yield with_null_columns(held)
        return run

    def merge_and_finish(pdf: pd.DataFrame) -> pd.DataFrame:
        return with_null_columns(finish(merge(pdf)))

    ship_package(df.sparkSession)
    by_task = df.mapInPandas(folded(partial), state_schema).withColumn(
        "_task_group", F.spark_partition_id() % TASK_GROUPS)
    by_group = by_task.repartition(*keys, "_task_group").drop("_task_group").mapInPandas(folded(merge), state_schema)
    return by_group.groupBy(*keys).applyInPandas(merge_and_finish, out_schema)
