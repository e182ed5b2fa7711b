"""Published daily metrics that follow late and corrected readings, with a record of every restated figure.

The fact, its daily metrics and the restatements are stored tables. A merge
first notes the rows it is going to write. From these alone the fact is
merged, the sums are corrected by the differences and the restated days are
recorded, so no reading is read again. The new version of the metrics is
written last and ends the merge; a run that finds a noted but unfinished merge
finishes it first, which is safe to repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import nan_to_null
from fleetlens.operators import facts, incremental
from fleetlens.plans.common import AS_OF, BACKFILL_LOOKBACK_DAYS, INCREMENT_SPLIT, Run
from fleetlens.plans.incremental import received_before, received_from
from fleetlens.plans.sql_parts import cleaned_cte, fact_cte, nan_null
from fleetlens.sources import store
from fleetlens.streaming.pipeline import fact_batch

VALUE = "power_corrected_mw"
RESTATED = ("turbine_id string, metric_date date, late_keys bigint, corrected_keys bigint, published_count bigint, "
            "restated_count bigint, published_power_mw double, restated_power_mw double")


def _latest_sql(name: str, where: str = "") -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ("received_at", *incremental.TIE_ORDER))
    return f"""{cleaned_cte(f'c_{name}', days=92, where_extra=where)},
v_{name} AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY telemetry_key ORDER BY {order}) AS rn FROM c_{name}) WHERE rn = 1),
{fact_cte(name, f'v_{name}')}"""


RESTATE_DAILY_METRICS_SQL = f"""WITH
{_latest_sql('p', " AND received_at < TIMESTAMPTZ '2026-10-20 00:00:00+00'")},
{_latest_sql('q')},
b AS (SELECT q.turbine_id, CAST(q.measurement_at AS DATE) AS metric_date, p.telemetry_key IS NULL AS late,
             p.telemetry_key IS NOT NULL AND p.{VALUE} IS DISTINCT FROM q.{VALUE} AS corrected,
             {nan_null(f'p.{VALUE}')} AS old_mw, {nan_null(f'q.{VALUE}')} AS new_mw
      FROM q LEFT JOIN p USING (telemetry_key)),
g AS (SELECT turbine_id, metric_date, count_if(late) AS late_keys, count_if(corrected) AS corrected_keys,
             count_if(NOT late) AS published_count, count(*) AS restated_count,
             sum(old_mw) AS published_power_mw, sum(new_mw) AS restated_power_mw
      FROM b GROUP BY 1, 2)
SELECT turbine_id, metric_date, CAST(late_keys AS BIGINT), CAST(corrected_keys AS BIGINT), CAST(published_count AS BIGINT),
       CAST(restated_count AS BIGINT), published_power_mw, restated_power_mw
FROM g WHERE published_count > 0 AND late_keys + corrected_keys > 0"""


def _exact(value: str) -> Column:
    """Power as a decimal, so that sums corrected by differences equal sums taken anew."""
    return nan_to_null(value).try_cast("decimal(28,10)")


def daily_sums(fact: DataFrame) -> DataFrame:
    """Rows, rows with power and their power, for each turbine and UTC day."""
    return fact.groupBy("turbine_id", F.to_date("measurement_at").alias("metric_date")).agg(
        F.count("*").alias("rows"), F.count(_exact(VALUE)).alias("power_rows"), F.coalesce(F.sum(_exact(VALUE)), F.lit(0)).cast("decimal(38,10)").alias("power"))


def daily_changes(changes: DataFrame) -> DataFrame:
    """What noted rows change in each turbine and day: late and corrected keys, and differences of the sums."""
    new, old = _exact(VALUE), _exact("old_value")
    is_value = lambda v: v.isNotNull().cast("long")
    zero = F.lit(0).cast("decimal(28,10)")
    corrected = ~F.col("is_new") & ~F.col(VALUE).eqNullSafe(F.col("old_value"))
    return changes.groupBy("turbine_id", F.to_date("measurement_at").alias("metric_date")).agg(
        F.count_if("is_new").alias("late_keys"), F.count_if(corrected).alias("corrected_keys"),
        F.sum(is_value(new) - is_value(old)).alias("power_rows"),
        F.sum(F.coalesce(new, zero) - F.coalesce(old, zero)).cast("decimal(38,10)").alias("power"))


def restated_days(published: DataFrame, changed: DataFrame) -> DataFrame:
    """Published days with late or corrected keys, with their figures before and after."""
    p, c = published.alias("p"), changed.where("late_keys + corrected_keys > 0").alias("c")
    same_day = F.col("p.turbine_id").eqNullSafe(F.col("c.turbine_id")) & (F.col("p.metric_date") == F.col("c.metric_date"))
    power = lambda rows, total: F.when(rows > 0, total.cast("double"))
    return p.join(c, same_day).select(
        "p.turbine_id", "p.metric_date", "late_keys", "corrected_keys", F.col("rows").alias("published_count"),
        (F.col("rows") + F.col("late_keys")).alias("restated_count"),
        power(F.col("p.power_rows"), F.col("p.power")).alias("published_power_mw"),
        power(F.col("p.power_rows") + F.col("c.power_rows"), F.col("p.power") + F.col("c.power")).alias("restated_power_mw"))


class PublishedMetrics:
    """The stored fact, its daily metrics and their restatements under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.fact = f"{root}/fact"

    def _write(self, df: DataFrame, name: str, step: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={step}")

    def _read(self, name: str, step: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}/batch_id={step}")

    def steps(self) -> list[int]:
        """Numbers of the finished versions of the metrics."""
        return store.batches(self.spark, f"{self.root}/metrics")

    def metrics(self) -> DataFrame:
        return self._read("metrics", self.steps()[-1])

    def restatements(self) -> DataFrame:
        """Every restated turbine-day of all finished merges."""
        done = [self._read("restated", step) for step in self.steps()[1:]]
        out = self.spark.createDataFrame([], RESTATED)
        for df in done:
            out = out.unionByName(df)
        return out

    def merge(self, batch: DataFrame) -> int:
        """Merge fact rows, one for each key, and restate what they change; returns the newest version's number.

        A batch that changes nothing makes no new version.
        """
        if not self.steps():
            store.upsert_by_day(self.spark, self.fact, batch, settle=incremental.latest_of_day, derived=facts.derived_columns())
            self._write(daily_sums(store.read_partitioned(self.spark, self.fact)), "metrics", 0)
            return 0
        step = self.steps()[-1] + 1
        if step in store.batches(self.spark, f"{self.root}/changes") and not self._read("changes", step).isEmpty():
            self._finish(step)
            step += 1
        days = [r[0] for r in batch.select(F.to_date("measurement_at")).distinct().collect()]
        stored = store.read_days(self.spark, self.fact).where(F.col(store.DAY_COLUMN).isin(days))
        self._write(incremental.winning_rows(stored, batch, VALUE), "changes", step)
        if self._read("changes", step).isEmpty():
            return step - 1
        self._finish(step)
        return step

    def _finish(self, step: int) -> None:
        changes = self._read("changes", step)
        store.upsert_by_day(self.spark, self.fact, changes.drop("is_new", "old_value"), settle=incremental.latest_of_day, derived=facts.derived_columns())
        published, changed = self._read("metrics", step - 1), daily_changes(changes)
        self._write(restated_days(published, changed), "restated", step)
        differences = changed.select("turbine_id", "metric_date", F.col("late_keys").alias("rows"), "power_rows", "power")
        sums = published.unionByName(differences).groupBy("turbine_id", "metric_date").agg(
            *(F.sum(c).alias(c) for c in ("rows", "power_rows")), F.sum("power").cast("decimal(38,10)").alias("power"))
        self._write(sums, "metrics", step)


def restate_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbine-days whose published figures changed when readings received from 20 October on were merged.

    Days that no reading had reached before are new, not restated.
    """
    run = Run(spark, data_dir, "restate")
    raw = run.raw("turbine_readings")
    published = PublishedMetrics(spark, run.root)
    published.merge(fact_batch(received_before(raw, INCREMENT_SPLIT), AS_OF, BACKFILL_LOOKBACK_DAYS))
    published.merge(fact_batch(received_from(raw, INCREMENT_SPLIT), AS_OF, BACKFILL_LOOKBACK_DAYS))
    return published.restatements()
