"""Parsing gateway CSV lines into typed telemetry, with a quarantine.

Lines arrive as text rows (file name, line number, line). Each line is split
and validated with built-in string and regular-expression functions, so the
parse runs inside generated code on the executors. A line is skipped
(neither loaded nor quarantined) when it is empty or equals the header;
otherwise it is well-formed or quarantined with the first failing rule:

* ``field_count``: not exactly seven comma-separated fields;
* ``bad_timestamp``: field 1 is not ``YYYY-MM-DD HH:MM:SS[.f]`` with up to
  six fraction digits, or is not a real instant;
* ``bad_number``: one of fields 3 to 7 is neither empty nor a decimal.

A field wrapped in one pair of double quotes is judged without them. Empty
fields are NULL; the turbine id is kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.tables import TELEMETRY_FIELDS

HEADER = "timestamp,turbine_id,wind_speed_ms,rpm,power_output_kw_,temperature_c,vibration_index"
FIELD_COUNT = 7
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
NUMBER_FIELDS = [name for name, _ in TELEMETRY_FIELDS[2:]]
LOADED_COLUMNS = ["file_name", "line_no"] + [name for name, _ in TELEMETRY_FIELDS]


def _field(i: int) -> Column:
    """Field ``i`` (0-based), NULL when the line has fewer fields."""
    return F.get(F.col("_fields"), i)


def parse_lines(lines: DataFrame, *kept: str) -> DataFrame:
    """Classify every line: adds ``_status`` (skip, ok, or a reason) and typed fields; columns named in ``kept`` stay."""
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    split = F.transform(F.split(F.col("_body"), ",", -1), lambda f: F.regexp_replace(f, r'\A"(.*)"\z', "$1"))
    staged = lines.withColumn("_body", body).withColumn("_fields", split)
    ts_text = _field(0)
    ts = F.when(ts_text.rlike(TIME_PATTERN), ts_text.try_cast("timestamp"))
    numbers_ok = F.lit(True)
    for i in range(2, FIELD_COUNT):
        f = _field(i)
        numbers_ok = numbers_ok & ((f == F.lit("")) | f.rlike(NUMBER_PATTERN))
    status = (F.when((F.col("_body") == F.lit("")) | (F.col("_body") == F.lit(HEADER)), F.lit("skip"))
              .when(F.size(F.col("_fields")) != F.lit(FIELD_COUNT), F.lit("field_count"))
              .when(ts.isNull(), F.lit("bad_timestamp"))
              .when(~numbers_ok, F.lit("bad_number"))
              .otherwise(F.lit("ok")))
    typed = [ts.alias("timestamp"), F.nullif(_field(1), F.lit("")).alias("turbine_id")]
    typed += [F.nullif(_field(i), F.lit("")).try_cast("double").alias(NUMBER_FIELDS[i - 2])
              for i in range(2, FIELD_COUNT)]
    return staged.select("file_name", "line_no", "line", status.alias("_status"), *typed, *kept)


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """Well-formed lines as typed raw telemetry, identified by file and line.

    Persist ``parsed`` first when both this and the quarantine are needed:
    the status filter is pushed below the parse and would repeat it.
    """
    return parsed.where(F.col("_status") == F.lit("ok")).select(*LOADED_COLUMNS)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Malformed lines, unchanged, with the first failing rule as the reason."""
    return parsed.where(~F.col("_status").isin("ok", "skip")).select(
        "file_name", "line_no", "line", F.col("_status").alias("reason"))


US_TIME_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"


def repaired_rows(quarantine: DataFrame) -> DataFrame:
    """Quarantined lines whose meaning is clear, as typed telemetry with the names of their repairs.

    In this order: ``extra_field`` drops an empty eighth field, ``time_format``
    rewrites a time given as month/day/year without seconds, and
    ``bad_number`` empties measurements that are no decimal numbers. The
    repaired line is parsed by the usual rules; one that is still malformed
    gives no row.
    """
    bare = lambda f: F.regexp_replace(f, r'\A"(.*)"\z', "$1")
    fields = F.split(F.regexp_replace("line", r"\r\z", ""), ",", -1)
    extra = (F.size("_f") == FIELD_COUNT + 1) & (bare(F.get("_f", F.lit(FIELD_COUNT))) == "")
    time = bare(F.get("_f", F.lit(0)))
    wrong = lambda f, i: (i >= 2) & (bare(f) != "") & ~bare(f).rlike(NUMBER_PATTERN)
    cut = quarantine.select("file_name", "line_no", fields.alias("_f")).withColumn("_extra", extra)
    cut = cut.withColumn("_f", F.when(F.col("_extra"), F.slice("_f", 1, FIELD_COUNT)).otherwise(F.col("_f")))
    mended = F.transform("_f", lambda f, i: F.when((i == 0) & time.rlike(US_TIME_PATTERN), F.regexp_replace(time, US_TIME_PATTERN, "$3-$1-$2 $4:00"))
                         .when(wrong(f, i), F.lit("")).otherwise(f))
    numbers = F.exists(F.transform("_f", wrong), lambda bad: bad)
    names = F.array_compact(F.array(F.when(numbers, F.lit("bad_number")), F.when(F.col("_extra"), F.lit("extra_field")),
                                    F.when(time.rlike(US_TIME_PATTERN), F.lit("time_format"))))
    lines = cut.select("file_name", "line_no", F.array_join(mended, ",").alias("line"), names.alias("repairs"))
    parsed = parse_lines(lines, "repairs")
    return parsed.where(F.col("_status") == F.lit("ok")).select(*LOADED_COLUMNS, "repairs")
