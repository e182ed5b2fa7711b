"""Calendar spine: one row per day with year, month, quarter and a month label."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default spine bounds of the metric layer; the end is exclusive.
SPINE_START = date(2020, 1, 1)
SPINE_END = date(2030, 12, 31)


def time_spine(spark: SparkSession, start: date = SPINE_START, end: date = SPINE_END,
               inclusive_end: bool = False) -> DataFrame:
    """Days from ``start`` to ``end`` (exclusive unless ``inclusive_end``).

    Generated with ``spark.range`` over the day count, so no data is read
    and the rows are spread over tasks.
    """
    days = (end - start).days + (1 if inclusive_end else 0)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(max(days, 0)).select(
        d.alias("date_day"),
        F.year(d).cast("long").alias("date_year"),
        F.month(d).cast("long").alias("date_month"),
        F.quarter(d).cast("long").alias("date_quarter"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    )
