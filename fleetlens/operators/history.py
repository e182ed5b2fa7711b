"""Asset history: latest row per key, type-2 versions and as-of attribution.

The latest row per key is a grouped ``max`` over a struct whose field order
is the sort order. Spark orders NULL below any value, so the struct's max is
"greatest first, NULL lowest" on every field, and the aggregate runs
partially in each task (a key with many rows never lands whole in one task).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import surrogate_key, trim_ws, utc_key_text

ASSET_COLUMNS = ["turbine_id", "model", "location", "installation_date", "capacity_kw"]
TRACKED_COLUMNS = ["capacity_kw", "location", "model"]
# Newest installation first, then ties broken by capacity, location, model.
PICK_ORDER = ["installation_date", "capacity_kw", "location", "model"]
VERSION_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the greatest by ``order`` (each descending, NULLs last).

    Rows still tied on every ``order`` column and equal in ``columns`` are
    interchangeable, so the result is fixed.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = list(columns or df.columns)
    carried = [c for c in columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carried])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in columns])


def latest_asset_per_turbine(raw_assets: DataFrame) -> DataFrame:
    """One register row per raw id (untrimmed, case kept), newest installation first."""
    return latest_per_key(raw_assets, "turbine_id", PICK_ORDER, ASSET_COLUMNS)


def _same(a: str, b: str, cols: Sequence[str]) -> Column:
    """Null-safe equality of ``cols`` between two aliased sides."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def version_id(key: str | Column, valid_from: str | Column) -> Column:
    return surrogate_key(key, utc_key_text(valid_from))


def new_versions(current: DataFrame, as_of: Column) -> DataFrame:
    return current.select(
        *ASSET_COLUMNS,
        version_id(F.col("turbine_id"), as_of).alias("scd_id"),
        as_of.alias("updated_at"), as_of.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )


def scd2_apply(history: DataFrame | None, current: DataFrame, as_of: datetime,
               key: str = "turbine_id", tracked: Sequence[str] = TRACKED_COLUMNS) -> DataFrame:
    """Apply one register extract (one row per key) to a type-2 history.

    A key whose tracked columns differ null-safely from its open version
    closes that version at ``as_of`` and opens a new one; a new key opens a
    version; a key missing from the extract stays open; a change in an
    untracked column does nothing. Applying the same extract again changes
    nothing.

    The plan reads ``history`` three times, so store the result (or
    checkpoint it) before applying the next extract; chaining applications
    lazily would grow the plan with every run.
    """
    ts = F.lit(as_of).cast("timestamp")
    if history is None:
        return new_versions(current, ts)
    open_ = history.where(F.col("valid_to").isNull())
    closed = history.where(F.col("valid_to").isNotNull())
    o, c = open_.alias("o"), current.alias("c")
    joined = o.join(c, F.col(f"o.{key}") == F.col(f"c.{key}"), "full_outer")
    has_open = F.col(f"o.{key}").isNotNull()
    has_cur = F.col(f"c.{key}").isNotNull()
    changed = has_open & has_cur & ~_same("o", "c", tracked)
    # Open versions: closed at as_of when changed, otherwise kept as they are.
    still = joined.where(has_open).select(
        *[F.col(f"o.{x}") for x in ASSET_COLUMNS], F.col("o.scd_id"), F.col("o.updated_at"),
        F.col("o.valid_from"),
        F.when(changed, ts).otherwise(F.col("o.valid_to")).alias("valid_to"),
    )
    inserted = new_versions(joined.where((~has_open & has_cur) | changed)
                            .select(*[F.col(f"c.{x}") for x in ASSET_COLUMNS]), ts)
    return closed.unionByName(still).unionByName(inserted)


def version_changes(open_versions: DataFrame, current: DataFrame, key: str = "turbine_id",
                    tracked: Sequence[str] = TRACKED_COLUMNS) -> DataFrame:
    """One row of counts: what ``scd2_apply`` does to the open versions for an extract with one row per key.

    ``new_ids``, ``changed_ids`` and ``unchanged_ids`` are in the extract,
    ``absent_ids`` only have an open version; ``open_versions`` is their sum.
    """
    joined = open_versions.alias("o").join(current.alias("c"), F.col(f"o.{key}") == F.col(f"c.{key}"), "full_outer")
    stored, here, same = F.col(f"o.{key}").isNotNull(), F.col(f"c.{key}").isNotNull(), _same("o", "c", tracked)
    return joined.agg(F.count_if(~stored).alias("new_ids"), F.count_if(stored & here & ~same).alias("changed_ids"),
                      F.count_if(stored & here & same).alias("unchanged_ids"), F.count_if(~here).alias("absent_ids"),
                      F.count(F.lit(1)).alias("open_versions"))


def history_from_extracts(extracts: DataFrame, ts: str = "extracted_at", key: str = "turbine_id",
                          tracked: Sequence[str] = TRACKED_COLUMNS) -> DataFrame:
    """The same versions as applying every extract in order, in one pass.

    A key's open version always carries the tracked values of its previous
    present pick, so a version starts where a pick differs from the previous
    pick of that key; it ends where the next version of the key starts.
    Windows partition by key and hold at most one row per extract.
    """
    picks = latest_per_key(extracts, [ts, key], PICK_ORDER, [ts] + ASSET_COLUMNS)
    w = Window.partitionBy(key).orderBy(ts)
    prev = picks.select("*", *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked],
                        F.lag(ts).over(w).alias("_prev_ts"))
    differs = F.col("_prev_ts").isNull()
    for c in tracked:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    starts = prev.where(differs)
    return starts.select(
        *ASSET_COLUMNS,
        version_id(F.col(key), F.col(ts)).alias("scd_id"),
        F.col(ts).alias("updated_at"), F.col(ts).alias("valid_from"),
        F.lead(ts).over(w).alias("valid_to"),
    )


def register_changes(history: DataFrame, key: str = "turbine_id",
                     tracked: Sequence[str] = TRACKED_COLUMNS) -> DataFrame:
    """One row per version after a key's first: old and new tracked values."""
    w = Window.partitionBy(key).orderBy("valid_from")
    prev = history.select(key, "valid_from", *tracked, *[F.lag(c).over(w).alias(f"old_{c}") for c in tracked],
                          F.row_number().over(w).alias("_n"))
    cols = [F.col(key), F.col("valid_from").alias("changed_at")]
    for c in tracked:
        cols += [F.col(f"old_{c}"), F.col(c).alias(f"new_{c}")]
    return prev.where(F.col("_n") > 1).select(*cols)


def join_as_of(facts: DataFrame, history: DataFrame, key: str = "turbine_id", ts: str = "measurement_at",
               attributes: Sequence[str] = ("model", "location", "capacity_kw"),
               valid_from_name: str = "version_valid_from") -> DataFrame:
    """Attach the version valid at each row's instant: ``valid_from <= ts < valid_to``.

    History ids are trimmed first. A NULL ``valid_to`` is open. A row with no
    valid version (unknown id, NULL id, or older than the first version)
    appears once with NULL attributes; a row matching two versions appears
    once per version.
    """
    h = history.select(trim_ws(key).alias("_h_key"), *attributes,
                       F.col("valid_from").alias(valid_from_name), F.col("valid_to").alias("_h_to"))
    cond = ((facts[key] == h["_h_key"]) & (h[valid_from_name] <= facts[ts])
            & (h["_h_to"].isNull() | (facts[ts] < h["_h_to"])))
    joined = facts.join(h, cond, "left")
    return joined.select(*[facts[c] for c in facts.columns], *[h[a] for a in attributes], h[valid_from_name])


def sites_over_time(history: DataFrame, key: str = "turbine_id", attribute: str = "location") -> DataFrame:
    """Stretches of time in which a turbine's valid versions stay the same, with their distinct sites.

    Ids are trimmed, which can make versions overlap; stretches never do, so
    a reading falls into one at most. Returns id, valid_from, valid_to (NULL:
    open) and ``sites``, an array that may hold NULL.
    """
    h = history.select(trim_ws(key).alias(key), F.struct(F.col(attribute).alias("site")).alias("_site"), "valid_from", "valid_to").where(F.col(key).isNotNull())
    bounds = h.select(key, F.explode(F.array("valid_from", "valid_to")).alias("at")).where("at is not null").distinct()
    ends = bounds.withColumn("until", F.lead("at").over(Window.partitionBy(key).orderBy("at")))
    inside = (F.col("valid_from") <= F.col("at")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    return ends.join(h, key).where(inside).groupBy(key, F.col("at").alias("valid_from"), F.col("until").alias("valid_to")).agg(
        F.array_sort(F.collect_set("_site"))["site"].alias("sites"))


def with_assets(readings: DataFrame, assets: DataFrame, on: str = "turbine_id",
                attributes: Sequence[str] = ("model", "location", "installation_date", "capacity_kw")) -> DataFrame:
    """Left join every matching register row: unregistered readings keep NULL attributes,
    and a turbine registered twice fans out once per register row."""
    right = assets.select(on, *attributes)
    return readings.join(right, on, "left").select(*readings.columns, *attributes)
