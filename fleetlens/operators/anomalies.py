"""Z-score outliers against each group's all-history statistics.

Statistics come from a grouped aggregate (count, mean and sample standard
deviation have partial forms), then join back to the rows. A window
partitioned by turbine would send every row of a busy turbine to one task;
the aggregate-and-join plan keeps a hot group to one partial row per task and
lets adaptive execution broadcast the small statistics side or split a
skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import nan_to_null

Z_THRESHOLD = 3.0


def group_stats(df: DataFrame, by: str, value: str, mean_name: str = "avg_power",
                std_name: str = "std_power") -> DataFrame:
    """Per group: mean and sample standard deviation over non-NULL, non-NaN values."""
    v = nan_to_null(value)
    return df.groupBy(by).agg(F.avg(v).alias(mean_name), F.stddev_samp(v).alias(std_name))


def with_group_stats(df: DataFrame, by: str, value: str, mean_name: str = "avg_power",
                     std_name: str = "std_power") -> DataFrame:
    """Attach each group's statistics to its rows; a NULL key is its own group."""
    stats = group_stats(df, by, value, mean_name, std_name).withColumnRenamed(by, "_group_key")
    joined = df.join(stats, df[by].eqNullSafe(stats["_group_key"]), "left")
    return joined.select(*[df[c] for c in df.columns], stats[mean_name], stats[std_name])


def zscore_outliers(df: DataFrame, by: str = "turbine_id", value: str = "power_output_mw",
                    threshold: float = Z_THRESHOLD, mean_name: str = "avg_power",
                    std_name: str = "std_power", score_name: str = "z_score") -> DataFrame:
    """Rows whose value lies more than ``threshold`` sample deviations from the group mean.

    NULL and NaN readings, one-row groups (NULL deviation) and constant
    groups (deviation 0) never produce an outlier.
    """
    v = nan_to_null(value)
    scored = (with_group_stats(df, by, value, mean_name, std_name)
              .withColumn(score_name, F.try_divide(v - F.col(mean_name), F.nullif(F.col(std_name), F.lit(0.0)))))
    return scored.where(F.abs(F.col(score_name)) > F.lit(threshold))
