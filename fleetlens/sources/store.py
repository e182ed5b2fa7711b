"""Stored tables: whole-table replacement, day-partitioned facts and upserts.

Plain Parquet has no ``MERGE``, so an upsert reads only the day partitions an
increment touches, removes the rows whose key the increment carries, adds the
increment and rewrites those days with dynamic partition overwrite. Other
days keep their files. A first build counts once it is complete; one that died
is built anew.

Merged days are first written to a staging folder. A small file in the table
then names that folder and its days, which commits the merge: from then on
readers take these days from staging, until they are all copied into the
table. Columns that follow from others are not staged but computed anew. A run that dies before leaves the table as it was; one that dies after
is finished by the next merge. A stream of merges may leave days in staging
until a merge no longer touches them, so they are not copied each time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.facts import ContractError, derived_columns, enforce_contract

DAY_COLUMN = "metric_day"
MERGE_FILE = "_merge.json"
MERGE_COPY = "_merge_copy.json"


def _file(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it wants it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> int:
    """Replace a stored table whole and report how many rows were written.

    The count is gathered by an observation during the write, so the input
    is computed once.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get.get("rows", 0))


def layout_by_day(df: DataFrame, ts: str = "measurement_at", cluster_by: str = "turbine_id",
                  partitions: int | None = None, settle: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add the UTC day column, range-partition and sort for clustered day files.

    Ranges run over (day, id, time), so one busy turbine's day can span
    several tasks instead of one, and each file holds a narrow id range
    for min/max skipping. ``settle`` may then choose between rows that agree
    in day, id and time: they share a range, so a grouping by these three
    needs no shuffle of its own.
    """
    out = df.withColumn(DAY_COLUMN, F.to_date(F.col(ts)))
    cols = [F.col(DAY_COLUMN), F.col(cluster_by), F.col(ts)]
    out = out.repartitionByRange(partitions, *cols) if partitions else out.repartitionByRange(*cols)
    out = settle(out) if settle else out
    return out.sortWithinPartitions(DAY_COLUMN, cluster_by, ts)


def _laid_out(df: DataFrame, ts: str, cluster_by: str, partitions: int | None,
              settle: Callable[[DataFrame], DataFrame] | None, derived: dict[str, Column] | None) -> DataFrame:
    """``layout_by_day`` with the derived columns of ``df`` left out of the shuffle and computed behind it.

    Columns that ``settle`` drops stay dropped.
    """
    later = {c: value for c, value in (derived or {}).items() if c in df.columns}
    laid = layout_by_day(df.drop(*later), ts, cluster_by, partitions, settle)
    if not later:
        return laid
    return laid.withColumns(later).select(*[c for c in df.columns if c in later or c in laid.columns], DAY_COLUMN)


# Upper bound on rows per written file, so one busy day never becomes one
# huge file.
MAX_RECORDS_PER_FILE = 5_000_000
# Rows of a range that a task can compare and sort in memory.
ROWS_PER_RANGE = 1_000_000
# Key texts are hexadecimal, which this codec halves and Spark's default leaves as long as they are.
COMPRESSION = "zstd"


def _ranges(df: DataFrame) -> int | None:
    """How many ranges hold at most ``ROWS_PER_RANGE`` rows each; None for a table that needs only one."""
    needed = -(-df.count() // ROWS_PER_RANGE)
    return max(needed, df.sparkSession.sparkContext.defaultParallelism) if needed > 1 else None


def write_partitioned(df: DataFrame, path: str, ts: str = "measurement_at", cluster_by: str = "turbine_id",
                      mode: str = "overwrite", partitions: int | None = None,
                      settle: Callable[[DataFrame], DataFrame] | None = None, derived: dict[str, Column] | None = None) -> int:
    """Write in daily partitions of ``ts``, clustered by ``cluster_by``; return rows written.

    ``settle`` chooses between rows that agree in id and time (see
    ``layout_by_day``). It holds the rows of a range in memory, so the number
    of ranges then grows with the table and nothing is spilled to disk.
    ``derived`` says how columns follow from others; those are computed after
    the shuffle.
    """
    if settle and not partitions:
        partitions = _ranges(df)
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    laid = _laid_out(df, ts, cluster_by, partitions, settle, derived).observe(obs, F.count(F.lit(1)).alias("rows"))
    (laid.write.mode(mode).option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(DAY_COLUMN).parquet(path))
    return int(obs.get.get("rows", 0))


def _in_days(days: list[str]) -> F.Column:
    """Rows of the named day partitions; "" is the one of rows without a time."""
    return F.coalesce(F.col(DAY_COLUMN).cast("string"), F.lit("")).isin(days)


def read_days(spark: SparkSession, path: str, days: list[str] | None = None) -> DataFrame:
    """A day-partitioned table with its day column; days of an unfinished merge come from its staging folder.

    With ``days`` only these are read, and the table's folders are not even
    listed if all of them are in staging.
    """
    merge = unfinished_merge(spark, path)
    staged = _staged_days(spark, merge) if merge else None
    if merge and days is not None and set(days) <= set(merge["days"]):
        df = staged
    else:
        df = _current(spark.read.parquet(path), merge, staged)
    return df if days is None else df.where(_in_days(days))


def _current(table: DataFrame, merge: dict | None, staged: DataFrame | None) -> DataFrame:
    """The table's folders with the days of an unfinished merge replaced by the staged ones."""
    return table.where(~_in_days(merge["days"])).unionByName(staged) if merge else table


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a day-partitioned table back, without its partition column."""
    df = read_days(spark, path)
    return df.select(*schema.fieldNames()) if schema is not None else df.drop(DAY_COLUMN)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end; what a first build that died left behind does not count."""
    fs, hpath = _file(spark, f"{path}/_SUCCESS")
    return fs.exists(hpath)


def has_data(spark: SparkSession, path: str) -> bool:
    """True when a stored table holds files or partitions (an empty write leaves only markers)."""
    if not table_exists(spark, path):
        return False
    fs, hpath = _file(spark, path)
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(hpath))


def stored_schema(table: DataFrame) -> T.StructType:
    """The columns of a day-partitioned table without its day."""
    return T.StructType([f for f in table.schema.fields if f.name != DAY_COLUMN])


def check_same_schema(delta: DataFrame, stored: T.StructType) -> None:
    """Refuse an increment whose columns or types differ from the stored table."""
    try:
        enforce_contract(delta, stored, ignore=(DAY_COLUMN,))
    except ContractError as err:
        raise ContractError(f"increment schema differs from the stored table: {err}") from err


def high_water_mark(df: DataFrame, ts: str = "measurement_at"):
    """Table-wide greatest timestamp (one value; NULL for an empty table)."""
    return df.agg(F.max(ts).alias("mark")).first()["mark"]


def stored_days(spark: SparkSession, path: str) -> list[str]:
    """Day partitions of a stored table, from the folder listing (no data read)."""
    fs, hpath = _file(spark, path)
    prefix = f"{DAY_COLUMN}="
    days = {day for day in (unfinished_merge(spark, path) or {"days": []})["days"] if day}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):][:1].isdigit():
            days.add(name[len(prefix):])
    return sorted(days)


def batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the completely written ``batch_id=N`` folders under a path, in order."""
    fs, hpath = _file(spark, path)
    if not fs.exists(hpath):
        return []
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(int(n.removeprefix("batch_id=")) for n in names
                  if n.startswith("batch_id=") and fs.exists(done(f"{path}/{n}/_SUCCESS")))


def stored_high_water_mark(spark: SparkSession, path: str, ts: str = "measurement_at"):
    """Greatest ``ts`` of a day-partitioned table, reading only its newest day.

    The day column is the UTC date of ``ts``, so the maximum lies in the
    newest day partition; one partition is scanned instead of the table. A
    table whose rows all lack ``ts`` has no mark.
    """
    days = stored_days(spark, path)
    if not days:
        return None
    newest = read_days(spark, path).where(F.col(DAY_COLUMN) == F.lit(days[-1]).cast("date"))
    return high_water_mark(newest, ts)


def unfinished_merge(spark: SparkSession, path: str) -> dict | None:
    """The staging folder and days of a committed merge that is not copied into the table yet."""
    for name in (MERGE_FILE, MERGE_COPY):
        fs, hpath = _file(spark, f"{path}/{name}")
        if not fs.exists(hpath):
            return None
        stream = fs.open(hpath)
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        try:
            return json.loads(text) or None
        except ValueError:
            continue  # cut off while being written, after the copy was complete
    return None


def _note_merge(spark: SparkSession, path: str, merge: dict) -> None:
    """Name the merge whose days are read from staging; one of the two files is whole at any time."""
    for name in (MERGE_COPY, MERGE_FILE):
        fs, hpath = _file(spark, f"{path}/{name}")
        stream = fs.create(hpath, True)
        try:
            stream.writeBytes(json.dumps(merge))
        finally:
            stream.close()


def _staged_days(spark: SparkSession, merge: dict) -> DataFrame:
    """The merged days in staging, with the columns that were left out because they follow from others."""
    staged = spark.read.parquet(merge["staging"])
    return staged.withColumns({c: value for c, value in derived_columns().items() if c in merge.get("left_out", [])})


def _copy_days(staged: DataFrame, path: str, ts: str, cluster_by: str) -> None:
    """Replace days of the table by those that a merge staged."""
    (staged.sortWithinPartitions(DAY_COLUMN, cluster_by, ts)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(DAY_COLUMN).parquet(path))


def finish_merge(spark: SparkSession, path: str, ts: str = "measurement_at", cluster_by: str = "turbine_id") -> None:
    """Copy the days of a committed merge into the table; copying them again changes nothing."""
    merge = unfinished_merge(spark, path)
    if merge:
        _copy_days(_staged_days(spark, merge), path, ts, cluster_by)
        _note_merge(spark, path, {})


def upsert_by_day(spark: SparkSession, path: str, delta: DataFrame, key: str = "telemetry_key",
                  ts: str = "measurement_at", cluster_by: str = "turbine_id",
                  staging_path: str | None = None,
                  merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
                  unique_key: bool = False, settle: Callable[[DataFrame], DataFrame] | None = None,
                  settle_by: Sequence[str] = (), derived: dict[str, Column] | None = None,
                  copy_later: bool = False) -> dict:
    """Merge ``delta`` into a day-partitioned table on ``key``.

    Stored rows whose key occurs in the delta are replaced, other delta rows
    are inserted, nothing is deleted. The key must determine the day (it
    contains the timestamp), so only the delta's days are rewritten. The
    schema is checked before anything is written. ``merge`` replaces the
    default rule (stored rows of the touched days, increment) with another,
    such as "latest arrival wins"; a rule that only compares rows of one id and
    time can be given as ``settle`` instead, which saves a shuffle (see
    ``write_partitioned``, also for ``derived``). ``settle_by`` names columns of the
    increment that only ``settle`` reads and drops; stored rows have NULL there. With ``unique_key`` an increment holding
    one key twice is refused before any write, for callers that give no
    order to choose between them. Returns the touched days and row counts.
    A merge that an earlier run committed but did not finish is finished first.

    With ``copy_later`` the merged days stay in staging, where readers find
    them, until a merge leaves them alone or ``finish_merge`` is called. So a
    day that one merge after another touches is copied once. The result names
    the ``staging`` folder, which is free once the next merge is committed.
    """
    if unique_key:
        repeated = delta.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
        if repeated:
            raise ValueError(f"increment holds a {key} more than once and gives no order to choose")
    if not has_data(spark, path):
        # A missing table, or one whose every write was empty: the merge of
        # the increment into nothing is the increment.
        rows = write_partitioned(delta, path, ts, cluster_by, settle=settle, derived=derived)
        return {"days": None, "inserted": rows}
    if not copy_later:
        finish_merge(spark, path, ts, cluster_by)
    table = spark.read.parquet(path)
    check_same_schema(delta.drop(*settle_by), stored_schema(table))
    earlier = unfinished_merge(spark, path)
    in_staging = _staged_days(spark, earlier) if earlier else None
    # A merge on the key needs it; a rule for rows of one id and time does not.
    left_out = [c for c in derived or {} if settle and c in delta.columns and c in derived_columns()]
    delta = delta.drop(*left_out)
    columns = [c for c in delta.columns if c not in settle_by]
    # The increment feeds the day list, the range sample and the merge, so
    # it is computed once and kept (spilling to disk if needed).
    delta = delta.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The day list is one small value per touched day, the only thing
        # the driver holds.
        days = [r[0] for r in delta.select(F.to_date(F.col(ts)).alias("d")).distinct().collect()]
        if not days:
            return {"days": [], "inserted": 0}
        names = ["" if day is None else str(day) for day in days]
        stored = _current(table, earlier, in_staging).where(_in_days(names)).select(*columns)
        if settle:
            merged = stored.unionByName(delta, allowMissingColumns=True)
        else:
            merged = merge(stored, delta.select(*columns)) if merge else upsert(stored, delta, key)
        staging = staging_path or f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
        rows = write_partitioned(merged, staging, ts, cluster_by, settle=settle, derived=derived)
    finally:
        delta.unpersist()
    if earlier and not set(earlier["days"]) <= set(names):
        _copy_days(in_staging.where(~_in_days(names)), path, ts, cluster_by)
    _note_merge(spark, path, {"staging": staging, "days": names, "left_out": left_out})
    if copy_later:
        return {"days": days, "rows_in_touched_days": rows, "staging": staging}
    finish_merge(spark, path, ts, cluster_by)
    remove_staging(spark, staging)
    return {"days": days, "rows_in_touched_days": rows}


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module wrote in the same call, once its data is committed."""
    fs, hpath = _file(spark, path)
    fs.delete(hpath, True)


def upsert(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Lazy merge on a key: target rows without a delta match, plus the delta."""
    return target.join(delta.select(key).distinct(), key, "left_anti").unionByName(delta.select(*target.columns))


def publish(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish a result under ``name``: a lazy view, or a table rebuilt at ``path``.

    A table is written whole, then the name points at the stored files, so
    readers never recompute the plan that built it.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        if path is None:
            raise ValueError("a published table needs a path")
        replace_table(df, path)
        df.sparkSession.read.parquet(path).createOrReplaceTempView(name)
    else:
        raise ValueError(f"unknown kind {kind!r}")
    return df.sparkSession.table(name)
