"""Stream jobs that carry tables from one micro-batch to the next.

A *fold* takes a micro-batch and the tables that the last one left behind, and
gives rows to write and the tables for the next one. Outputs and tables are
written under the number of the micro-batch, so one that is tried again replaces
its own files and changes nothing else. A stopped job goes on from its checkpoint.

:class:`OrderedJob` is the fold of jobs that need events in the order of their own
time. It drops repeated deliveries and holds events back until the watermark has
passed them. The work of a micro-batch grows with its events and with what is
still open, not with all that the job has ever read."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparkyard.operators.ordering import bucketed_row_number, null_safe_on, prior_max
from sparkyard.sources.rides import earliest_per_key
from sparkyard.streaming.runner import run_available_now

Tables = dict[str, DataFrame]
Fold = Callable[[DataFrame, Tables], tuple[Tables, Tables]]
Schema = StructType | str
SECOND = 1_000_000


def _files(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def last_batch(spark: SparkSession, base: str) -> int:
    """The number of the last micro-batch whose tables are whole, or -1."""
    fs, path = _files(spark, f"{base}/tables")
    if not fs.exists(path):
        return -1
    names = [f.getPath().getName() for f in fs.listStatus(path)]
    return max((int(n) for n in names if fs.exists(_files(spark, f"{base}/tables/{n}/whole")[1])), default=-1)


def carried_tables(spark: SparkSession, base: str, batch_id: int, schemas: dict[str, Schema]) -> Tables:
    """The tables that a micro-batch left behind; empty before the first."""
    if batch_id < 0:
        return {name: spark.createDataFrame([], schema) for name, schema in schemas.items()}
    return {name: spark.read.schema(schema).parquet(f"{base}/tables/{batch_id}/{name}") for name, schema in schemas.items()}


def fold_stream(stream: DataFrame, base: str, fold: Fold, schemas: dict[str, Schema]) -> None:
    """Run ``fold`` over the micro-batches of ``stream`` until its sources are
    drained. Outputs go to ``<base>/<name>/batch=<id>``, carried tables to
    ``<base>/tables/<id>/<name>``; of the tables written by this run only the
    last two versions stay."""
    written: list[str] = []

    def advance(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        outputs, tables = fold(batch, carried_tables(spark, base, batch_id - 1, schemas))
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(f"{base}/{name}/batch={batch_id}")
        for name in schemas:
            tables[name].write.mode("overwrite").parquet(f"{base}/tables/{batch_id}/{name}")
        fs, mark = _files(spark, f"{base}/tables/{batch_id}/whole")
        fs.create(mark, True).close()
        for df in (batch, *outputs.values()):
            df.unpersist()
        written.append(f"{base}/tables/{batch_id}")
        if len(written) > 2:
            fs.delete(_files(spark, written.pop(0))[1], True)

    run_available_now(stream, f"{base}/checkpoint", foreach_batch=advance)


def written_rows(spark: SparkSession, base: str, name: str, schema: Schema) -> DataFrame:
    """All that a job has written to one of its outputs."""
    fs, path = _files(spark, f"{base}/{name}")
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{base}/{name}").select(*empty.columns) if fs.exists(path) else empty


def behind_arrivals(events: DataFrame, position: str, arrival: str, delay: int, newest: int | None, width: int) -> DataFrame:
    """Add ``late``: whether an event lies more than ``delay`` behind one that
    arrived earlier, in these ``events`` or at most ``newest`` before them.
    Arrivals (whole numbers) are compared in groups of ``width``."""
    placed = events.withColumns({"_arrival": F.expr(arrival), "_position": F.expr(position)})
    ahead = F.greatest("_before", F.lit(newest).cast("bigint"))
    return (prior_max(placed, "_arrival", "_position", width, "_before")
            .withColumn("late", F.coalesce(F.col("_position") < ahead - delay, F.lit(False))).select(*events.columns, "late"))


@dataclass(frozen=True)
class OrderedJob:
    """A job over events in the order of ``position``, an SQL expression that
    gives a whole number such as a time in microseconds.

    ``step`` is given the events that nothing can precede any more, the carried
    tables (``carried``: name to schema) and the position up to which all is
    known (None at the end of the input). It returns its output and the new
    tables. An event is held back until every source (expression ``source``, with
    ``sources`` different values) has gone ``delay`` beyond it. Rows with the same
    ``keys`` are one event, the first by ``arrival``; they are recognised for
    ``remember`` after their release. Events behind the watermark go to the output
    ``late``, or with ``release_late`` to the next step. With ``late_after`` (an
    expression for the order of arrival, and a group width) each row is late or not
    by what arrived before it, however the stream was cut into micro-batches. Rows
    without a source don't move the watermark."""

    position: str
    delay: int
    step: Callable[[DataFrame, Tables, int | None], tuple[DataFrame, Tables]]
    carried: dict[str, Schema] = field(default_factory=dict)
    keys: tuple[str, ...] = ()
    arrival: str = "ingest_time"
    source: str = "'events'"
    sources: int = 1
    remember: int = 24 * 3600 * SECOND
    release_late: bool = False
    late_after: tuple[str, int] | None = None

    def schemas(self, events: StructType) -> dict[str, Schema]:
        seen = StructType([*(events[k] for k in self.keys), StructField("position", LongType())])
        return {"waiting": events, "seen": seen, "newest": "source string, position bigint", **self.carried}

    def watermark(self, newest: dict[str, int]) -> int | None:
        return min(newest.values()) - self.delay if len(newest) >= self.sources else None

    def fold(self, batch: DataFrame, tables: Tables) -> tuple[Tables, Tables]:
        spark = batch.sparkSession
        before = dict(map(tuple, tables["newest"].collect()))
        newest, position = dict(before), F.expr(self.position)
        for source, last in batch.groupBy(F.expr(self.source).alias("source")).agg(F.max(position)).collect():
            if last is not None and source is not None:
                newest[source] = max(last, newest.get(source, last))
        since, until = self.watermark(before), self.watermark(newest)
        fresh, behind = batch.filter(position.isNotNull()), F.lit(False) if since is None else position < since
        if self.late_after:
            arrival, width = self.late_after
            fresh = behind_arrivals(fresh, self.position, arrival, self.delay, max(before.values(), default=None), width)
            behind = F.col("late")
        if self.keys:
            # A day of keys: too many to pass through the driver in every micro-batch.
            fresh = fresh.join(tables["seen"].hint("merge"), null_safe_on(fresh, tables["seen"], list(self.keys)), "left_anti")
        known = tables["waiting"].unionByName((fresh if self.release_late else fresh.filter(~behind)).select(*batch.columns))
        if self.keys:
            known = earliest_per_key(known, list(self.keys), self.arrival)
        known = known.persist()
        passed = F.lit(False) if until is None else position < until
        ready = known.filter(passed)
        output, carried = self.step(ready, tables, until if until is not None else -(1 << 62))
        seen = tables["seen"].unionByName(ready.select(*self.keys, position.alias("position")) if self.keys else tables["seen"])
        if until is not None:
            seen = seen.filter(F.col("position") >= until - self.remember)
        return ({"out": output, **({} if self.release_late else {"late": fresh.filter(behind).select(*batch.columns)})},
                {"waiting": known.filter(~passed), "seen": seen,
                 "newest": spark.createDataFrame(list(newest.items()), "source string, position bigint"), **carried})

    def advance(self, stream: DataFrame, base: str) -> tuple[DataFrame, Tables]:
        """Read what has arrived since the last run. Returns the output and the
        tables that would follow if the input ended here. They are not written
        as the job's own: a later run goes on where this one has stopped."""
        schemas = self.schemas(stream.schema)
        fold_stream(stream, base, self.fold, schemas)
        tables = carried_tables(stream.sparkSession, base, last_batch(stream.sparkSession, base), schemas)
        return self.step(tables["waiting"], tables, None)

    def run(self, stream: DataFrame, base: str) -> DataFrame:
        """Go on with the job and return all its output up to the end of the
        input. ``<base>/out`` holds what is final; the rest, which later events
        may change, is stored under the number of the last micro-batch."""
        rest, _ = self.advance(stream, base)
        spark, path = stream.sparkSession, f"{base}/rest/{last_batch(stream.sparkSession, base)}"
        rest.write.mode("ignore").parquet(path)
        rest.unpersist()
        return written_rows(spark, base, "out", rest.schema).unionByName(spark.read.schema(rest.schema).parquet(path))


def numbering(order: list[str], bucket: str, name: str, keys: list[str], columns: list[str]):
    """A step that numbers released events in ``order``, per key if there are
    any, on from the numbers that are carried in the table ``counts``."""
    def step(ready: DataFrame, tables: Tables, until: int | None) -> tuple[DataFrame, Tables]:
        counts = tables["counts"]
        numbered = bucketed_row_number(ready, [F.expr(o) if isinstance(o, str) else o for o in order], F.expr(bucket), name, keys)
        before = numbered.join(counts, null_safe_on(numbered, counts, keys), "left") if keys else numbered.crossJoin(
            counts.agg(F.sum("n").alias("n")))
        added = ready.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        out = before.withColumn(name, F.col(name) + F.coalesce("n", F.lit(0))).select(
            *[numbered[c] if c != name else F.col(name) for c in columns])
        return out, {"counts": counts.unionByName(added).groupBy(*keys).agg(F.sum("n").alias("n"))}
    return step
