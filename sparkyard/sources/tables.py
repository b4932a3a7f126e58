"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """The jobs read, window and format instants in UTC (hour windows align
    to UTC hours, time text is UTC), so the session time zone is set to UTC
    before a table is read."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of ``<data_dir>/<name>.parquet`` (in a UTC session)."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def project_once(df: DataFrame, *cols: Column) -> DataFrame:
    """``df.select(*cols)`` evaluated exactly once per row.

    The columns come out of a one-row generator, so the optimizer can
    neither inline them into every later reference nor push filters on them
    down through the projection; either would repeat a costly parse (a
    split, a regex, an XML document) once per use.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def read_lines_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a raw text-line table that is parsed CPU-heavily next
    (XML, CSV, free text).

    A large input already comes in at least as many splits as the cluster
    has task slots and is returned as read. A small one (a single file or
    row group) would parse in one task while the others wait, so it is
    spread round-robin over the slots first; that shuffle only ever moves
    an input smaller than one split per slot.
    """
    df = read_table(spark, data_dir, name)
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        df = df.repartition(slots)
    return df


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the path's Hadoop file system
    (so local, HDFS and object-store paths all work)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the same table with its declared (file) schema.

    A table stored as a folder of part files is streamed from that folder.
    A file source needs a directory, so a table stored as one file is read
    from its data folder with a glob filter that selects just that file.
    """
    path = table_path(data_dir, name)
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return (reader.option("pathGlobFilter", f"{name}.parquet")
            .option("recursiveFileLookup", "false").parquet(data_dir))
