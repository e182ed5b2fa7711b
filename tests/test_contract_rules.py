"""Hand-worked rows for rules that users rely on: text that survives CSV, line ends, ties, sketches."""

import gzip

from pyspark.sql import functions as F
from fleetlens.plans import fleet
from fleetlens.sources import landing


def test_only_one_carriage_return_is_removed(spark):
    # Made-up gateway lines; the second ends in two carriage returns.
    line = "2026-10-29 00:00:00,T-0000002,5.0,10.0,100.0,20.0,1.0"
    lines = spark.createDataFrame([("f", 2, line + "\r"), ("f", 3, line + "\r\r")], "file_name string, line_no long, line string")
    got = {r.line_no: r._status for r in landing.parse_lines(lines).select("line_no", "_status").collect()}
    assert got[2] == "ok" and got[3] != "ok"


def test_sketch_counts_small_and_middling_fleets_exactly(spark):
    ids = spark.range(5000).select(F.lit("many").alias("day"), F.concat(F.lit("T-"), "id").alias("turbine"))
    ids = ids.union(ids.limit(99).withColumn("day", F.lit("few"))).union(spark.sql("select 'few', string(null)"))
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg("turbine", fleet.SKETCH_ENTRIES_LOG2))
    assert {r[0]: r[1] for r in ids.groupBy("day").agg(sketch).collect()} == {"many": 5000, "few": 99}
