"""Validated ingest of bike-share trip and station CSV lines.

Input is a table of raw lines ``(line_id, line)``. Parsing is done with
built-in expressions only (split, regular expressions, ``try_*`` casts), so it
stays inside whole-stage code generation and runs where the lines are read.
Every parser returns all lines with an ``ok`` flag; valid rows, the quarantine
of rejected lines and the audit counts are projections of that one frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkyard.sources.tables import project_once

TRIP_COLUMNS = [
    "trip_id", "duration", "start_date", "start_station_name", "start_station_id",
    "end_date", "end_station_name", "end_station_id", "bike_id",
    "subscription_type", "zip_code",
]
STATION_COLUMNS = ["station_id", "name", "lat", "lon", "dock_count", "city",
                   "installation_date"]

INT_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_TIME_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
BLANK_PATTERN = r"^\s*$"


def drop_trailing_cr(line: Column) -> Column:
    """Remove exactly one carriage return at the end of a line."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def strict_int(text: Column, kind: str = "int") -> Column:
    """Integer of plain digits with an optional leading minus, else null."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast(kind))


def strict_decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def month_day_year_time(text: Column) -> Column:
    """``M/d/yyyy H:mm`` as a zoneless timestamp; null unless a real time."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, DATE_TIME_PATTERN, i).cast("int")
    return F.when(text.rlike(DATE_TIME_PATTERN), F.try_make_timestamp_ntz(
        part(3), part(1), part(2), part(4), part(5), F.lit(0)))


def month_day_year(text: Column) -> Column:
    """``M/d/yyyy`` as a date; null unless a real calendar date."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, DATE_PATTERN, i).cast("int")
    return F.when(text.rlike(DATE_PATTERN), F.try_make_timestamp_ntz(
        part(3), part(1), part(2), F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def _fields(lines: DataFrame) -> DataFrame:
    text = lines.select("line_id", drop_trailing_cr(F.col("line")).alias("text"))
    fields = project_once(text, F.col("line_id"), F.col("text"), F.split(F.col("text"), ",", -1).alias("f"))
    return fields.withColumn("n_fields", F.size("f"))


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """All trip lines with typed columns, ``ok`` and ``is_header`` flags.

    Validity: exactly 11 comma fields (empty ones kept), integer trip id,
    duration, station ids and bike id, and two real ``M/d/yyyy H:mm`` times.
    Names, subscription type and zip are kept exactly, blank as ''.
    """
    df = _fields(lines)
    f = F.col("f")
    typed = project_once(
        df, F.col("line_id"), F.col("text"), F.col("n_fields"),
        (F.get(f, 0) == "id").alias("is_header"),
        strict_int(F.get(f, 0), "bigint").alias("trip_id"),
        strict_int(F.get(f, 1)).alias("duration"),
        month_day_year_time(F.get(f, 2)).alias("start_date"),
        F.get(f, 3).alias("start_station_name"),
        strict_int(F.get(f, 4)).alias("start_station_id"),
        month_day_year_time(F.get(f, 5)).alias("end_date"),
        F.get(f, 6).alias("end_station_name"),
        strict_int(F.get(f, 7)).alias("end_station_id"),
        strict_int(F.get(f, 8), "bigint").alias("bike_id"),
        F.get(f, 9).alias("subscription_type"),
        F.get(f, 10).alias("zip_code"),
    )
    ok = (F.col("n_fields") == 11)
    for c in ["trip_id", "duration", "start_date", "start_station_id", "end_date",
              "end_station_id", "bike_id"]:
        ok = ok & F.col(c).isNotNull()
    return typed.withColumn("ok", F.coalesce(ok, F.lit(False)))


def trip_rows(lines: DataFrame, distinct_lines: bool = True) -> DataFrame:
    """Valid trips. With ``distinct_lines`` identical lines give one row."""
    parsed = parse_trip_lines(lines).filter("ok")
    if distinct_lines:
        # The first column is the text of the line, so identical lines collapse
        # in the partial (map-side) aggregate before any shuffle.
        parsed = parsed.dropDuplicates(["text"])
    return parsed.select(*TRIP_COLUMNS)


def trip_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected trip lines (header included) with their line_id."""
    return parse_trip_lines(lines).filter(~F.col("ok")).select("line_id", F.col("text").alias("line"))


def parse_station_lines(lines: DataFrame) -> DataFrame:
    """All station lines with typed columns, ``ok`` and ``is_header`` flags.

    Validity: exactly 7 fields, none blank, integer id and dock count, decimal
    latitude and longitude and a real ``M/d/yyyy`` date. Text is kept exactly.
    """
    df = _fields(lines)
    f = F.col("f")
    typed = project_once(
        df, F.col("line_id"), F.col("text"), F.col("n_fields"),
        (F.get(f, 0) == "id").alias("is_header"),
        F.exists(f, lambda x: x.rlike(BLANK_PATTERN)).alias("has_blank"),
        strict_int(F.get(f, 0)).alias("station_id"),
        F.get(f, 1).alias("name"),
        strict_decimal(F.get(f, 2)).alias("lat"),
        strict_decimal(F.get(f, 3)).alias("lon"),
        strict_int(F.get(f, 4)).alias("dock_count"),
        F.get(f, 5).alias("city"),
        month_day_year(F.get(f, 6)).alias("installation_date"),
    )
    ok = (F.col("n_fields") == 7) & ~F.col("has_blank")
    for c in ["station_id", "lat", "lon", "dock_count", "installation_date"]:
        ok = ok & F.col(c).isNotNull()
    return typed.withColumn("ok", F.coalesce(ok, F.lit(False)))


def station_rows(lines: DataFrame, distinct_lines: bool = True) -> DataFrame:
    parsed = parse_station_lines(lines).filter("ok")
    if distinct_lines:
        parsed = parsed.dropDuplicates(["text"])
    return parsed.select(*STATION_COLUMNS)


def station_quarantine(lines: DataFrame) -> DataFrame:
    return parse_station_lines(lines).filter(~F.col("ok")).select("line_id", F.col("text").alias("line"))


def current_stations(lines: DataFrame) -> DataFrame:
    """One station per id: the valid line with the latest installation date,
    ties to the smallest line_id."""
    parsed = parse_station_lines(lines).filter("ok")
    best = F.max_by(F.struct(*STATION_COLUMNS),
                    F.struct(F.col("installation_date"), -F.col("line_id")))
    return (parsed.groupBy("station_id").agg(best.alias("s")).select("s.*"))


def ingest_audit(trip_lines: DataFrame, station_lines: DataFrame) -> DataFrame:
    """Valid and skipped line counts per input; header lines count in neither.

    Each input is scanned once with a single aggregate of two conditional
    counts, so the audit costs one pass and no shuffle of rows.
    """
    def counts(parsed: DataFrame, name: str) -> DataFrame:
        return parsed.agg(
            F.count_if(F.col("ok")).alias("valid_lines"),
            F.count_if(~F.col("ok") & ~F.coalesce(F.col("is_header"), F.lit(False))).alias("skipped_lines"),
        ).select(F.lit(name).alias("input"), "valid_lines", "skipped_lines")
    return counts(parse_trip_lines(trip_lines), "trips").unionByName(
        counts(parse_station_lines(station_lines), "stations"))


def split_fields(lines: DataFrame) -> DataFrame:
    """Raw CSV fields of every line except the header (smallest line_id).

    One trailing CR is dropped; fields are split at every comma without quote
    handling, untrimmed, with empty ones (trailing included) kept.
    """
    first = lines.agg(F.min("line_id").alias("first_id"))
    body = lines.join(F.broadcast(first), F.col("line_id") != F.col("first_id"))
    return _fields(body).select("line_id", F.col("n_fields").cast("int").alias("n_fields"),
                                F.col("f").alias("fields"))



def drop_trailing_cr_text(text: str) -> str:
    """Python form of :func:`drop_trailing_cr` for a single control line."""
    return text[:-1] if text.endswith("\r") else text
