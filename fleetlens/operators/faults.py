"""Fault injection for testing pipelines on real tables.

Rows are chosen by a seeded 64-bit hash of their values, so the choice does
not depend on partitioning or file order and repeats for the same seed.

Picking exactly ``n`` rows must cope with exact copies, which share a hash.
The ``n`` smallest rows by (hash, values) are a top-``n`` (each task keeps
its own ``n``, then they merge; the table is never sorted or shuffled),
which says how many copies of each picked value to change. The few picked
values are broadcast back, and within a picked value the copies to change
are ranked first per input partition and then across the few survivors.
Which copies of one value change cannot matter, since they are identical;
no task ever holds all copies of a value at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDINAL = "_pick"
DEFAULT_SEED = 42


def row_hash(columns: Sequence[str], seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])


def pick_rows(df: DataFrame, n: int, seed: int = DEFAULT_SEED, ordinal: str = ORDINAL) -> DataFrame:
    """All rows of ``df`` plus ``ordinal``: 1..n on exactly ``min(n, rows)`` picked rows, NULL elsewhere."""
    cols = df.columns
    hashed = df.withColumn("_h", row_hash(cols, seed))
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in cols]
    smallest = hashed.orderBy(*order).limit(n)
    groups = smallest.groupBy("_h", *cols).agg(F.count(F.lit(1)).alias("_take"))
    before = F.coalesce(F.sum("_take").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    top = groups.withColumn("_before", before)
    picked = top.select(F.col("_h").alias("_ph"), *[F.col(c).alias(f"_p_{c}") for c in cols], "_before", "_take")
    cond = F.col("_h") == F.col("_ph")
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    joined = hashed.join(F.broadcast(picked), cond, "left").select(*cols, "_h", "_before", "_take")

    untouched = joined.where(F.col("_take").isNull()).select(*cols, F.lit(None).cast("long").alias(ordinal))
    hits = (joined.where(F.col("_take").isNotNull())
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_id", F.monotonically_increasing_id()))
    local_rank = F.row_number().over(Window.partitionBy("_pid", "_h").orderBy("_id"))
    ranked = hits.withColumn("_r1", local_rank)
    spare = ranked.where(F.col("_r1") > F.col("_take")).select(*cols, F.lit(None).cast("long").alias(ordinal))
    global_rank = F.row_number().over(Window.partitionBy("_h").orderBy("_id"))
    finals = ranked.where(F.col("_r1") <= F.col("_take")).withColumn("_r2", global_rank)
    chosen = finals.select(*cols, F.when(F.col("_r2") <= F.col("_take"), F.col("_before") + F.col("_r2"))
                           .cast("long").alias(ordinal))
    return untouched.unionByName(spare).unionByName(chosen)


def inject_nulls(df: DataFrame, n: int = 18, seed: int = DEFAULT_SEED,
                 columns: Sequence[str] = ("temperature_c", "vibration_index")) -> DataFrame:
    """Blank ``columns`` together on exactly ``n`` seeded rows; the row count stays."""
    p = pick_rows(df, n, seed)
    hit = F.col(ORDINAL).isNotNull()
    return p.select(*[F.when(hit, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                      if c in columns else F.col(c) for c in df.columns])


def inject_outliers(df: DataFrame, outliers: dict[str, tuple[float, int]] | None = None,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Set each column to its value on its own count of seeded rows; the row sets are disjoint."""
    outliers = outliers or {"temperature_c": (550.0, 5), "rpm": (-999.0, 5)}
    total = sum(count for _, count in outliers.values())
    p = pick_rows(df, total, seed)
    ranges, start = {}, 0
    for c, (value, count) in outliers.items():
        ranges[c] = (value, start + 1, start + count)
        start += count
    out = []
    for c in df.columns:
        if c in ranges:
            value, lo, hi = ranges[c]
            hit = F.col(ORDINAL).between(F.lit(lo), F.lit(hi))
            out.append(F.when(hit, F.lit(value).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return p.select(*out)


def inject_duplicates(df: DataFrame, n: int = 15, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every input row plus one exact copy of each of ``n`` seeded rows."""
    copies = pick_rows(df, n, seed).where(F.col(ORDINAL).isNotNull()).select(*df.columns)
    return df.unionByName(copies)


def shuffle_rows(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The same rows ordered by a seeded hash of their values (a range-partitioned sort)."""
    cols = df.columns
    return df.orderBy(row_hash(cols, seed), *[F.col(c).asc_nulls_first() for c in cols])
