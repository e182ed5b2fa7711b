"""Predictive maintenance: training rows as they could have been known each day, and the risk learned from them."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import nan_to_null
from fleetlens.plans.common import Run
from fleetlens.plans.status import CLASSIFIED_CTE, classified_readings
from fleetlens.sources import store

FEATURES = ["readings_7d", "medium_7d", "critical_7d", "mean_vibration_7d"]
# Days of history behind a row's features, and days ahead that its label looks.
WINDOW_DAYS = 7
LAST_DAY = date(2026, 10, 29)
TRAINED_UNTIL = date(2026, 9, 30)

MAINTENANCE_FEATURES_SQL = f"""WITH {CLASSIFIED_CTE.replace("r.received_at,", "r.received_at, r.v,")},
m AS (SELECT turbine_id, CAST(measurement_at AS DATE) AS day, CAST(received_at AS DATE) AS known, v, severity
      FROM k WHERE turbine_id IS NOT NULL),
heard AS (SELECT DISTINCT turbine_id, day AS metric_date FROM m WHERE known <= day),
f AS (SELECT d.turbine_id, d.metric_date, count(*) AS readings_7d, count_if(severity = 'Medium') AS medium_7d,
             count_if(severity = 'Critical') AS critical_7d, avg(v) AS mean_vibration_7d
      FROM heard AS d JOIN m ON m.turbine_id = d.turbine_id AND m.day BETWEEN d.metric_date - 6 AND d.metric_date AND m.known <= d.metric_date
      GROUP BY 1, 2),
critical AS (SELECT DISTINCT turbine_id, day FROM m WHERE severity = 'Critical')
SELECT turbine_id, metric_date, CAST(readings_7d AS BIGINT), CAST(medium_7d AS BIGINT), CAST(critical_7d AS BIGINT), mean_vibration_7d,
       CASE WHEN metric_date + 7 <= DATE '2026-10-29' THEN EXISTS (
         SELECT 1 FROM critical AS n WHERE n.turbine_id = f.turbine_id AND n.day BETWEEN f.metric_date + 1 AND f.metric_date + 7) END AS critical_next_7d
FROM f"""


def _days(start: Column, end: Column) -> Column:
    """One row for each day from start to end; none if start is later."""
    return F.explode(F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>")))


def training_rows(classified: DataFrame, last_day: date = LAST_DAY) -> DataFrame:
    """One row per turbine and day that had been heard of by its end: the last week's features and next week's label.

    A reading counts from the day on which it was both measured and
    received, so messages that arrive later never change a day's features.
    Readings are first added up by day measured and day known. Only these
    sums are dealt to the days whose week they fall into.
    """
    vibration = nan_to_null("vibration_index")
    measured = F.to_date("measurement_at")
    sums = classified.where(F.col("turbine_id").isNotNull()).groupBy(
        "turbine_id", measured.alias("day"), F.greatest(measured, F.to_date("received_at")).alias("known")).agg(
        F.count("*").alias("readings"), F.count_if(F.col("severity") == "Medium").alias("medium"),
        F.count_if(F.col("severity") == "Critical").alias("critical"), F.sum(vibration).alias("vibration"), F.count(vibration).alias("vibrations"))
    week = sums.select("*", _days(F.col("known"), F.date_add("day", WINDOW_DAYS - 1)).alias("metric_date"))
    features = week.groupBy("turbine_id", "metric_date").agg(
        F.sum("readings").alias("readings_7d"), F.sum("medium").alias("medium_7d"), F.sum("critical").alias("critical_7d"),
        F.try_divide(F.sum("vibration"), F.sum("vibrations")).alias("mean_vibration_7d"),
        F.max(F.col("day") == F.col("metric_date")).alias("heard")).where("heard").drop("heard")
    ahead = sums.where("critical > 0").select("turbine_id", _days(F.date_sub("day", WINDOW_DAYS), F.date_sub("day", 1)).alias("metric_date"))
    labelled = features.join(ahead.distinct().withColumn("seen", F.lit(True)), ["turbine_id", "metric_date"], "left")
    complete = F.date_add("metric_date", WINDOW_DAYS) <= F.lit(last_day)
    return labelled.select("turbine_id", "metric_date", *FEATURES, F.when(complete, F.coalesce("seen", F.lit(False))).alias("critical_next_7d"))


def maintenance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table for predictive maintenance, stored and read back."""
    run = Run(spark, data_dir, "maintenance")
    path = run.path("marts/maintenance_features")
    store.replace_table(training_rows(classified_readings(run)), path)
    return spark.read.parquet(path)


def fit_risk(trained: DataFrame) -> PipelineModel:
    """Logistic regression of the label on the four features, without regularisation."""
    rows = trained.na.fill(0.0, FEATURES).select(*FEATURES, F.col("critical_next_7d").cast("double").alias("label"))
    fit = LogisticRegression(maxIter=200, tol=1e-9, regParam=0.0)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), fit]).fit(rows)


def score_risk(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``critical_risk``, the probability that the label is true."""
    known = F.struct(*rows.columns).alias("row")
    scored = model.transform(rows.select(known, *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES)))
    return scored.select("row.*", vector_to_array("probability")[1].alias("critical_risk"))


def maintenance_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk of a critical reading within a week, for every turbine-day, learned from the days up to 30 September.

    The fitted model is stored and loaded again to score.
    """
    run = Run(spark, data_dir, "maintenance-risk")
    rows = maintenance_features(spark, data_dir).withColumn("trained", F.col("metric_date") <= F.lit(TRAINED_UNTIL))
    columns = ["turbine_id", "metric_date", "trained", "critical_risk"]
    trained = rows.where("trained")
    if trained.isEmpty():
        return rows.withColumn("critical_risk", F.lit(None).cast("double")).select(columns)
    path = run.path("models/maintenance_risk")
    fit_risk(trained).save(path)
    return score_risk(PipelineModel.load(path), rows).select(columns)
