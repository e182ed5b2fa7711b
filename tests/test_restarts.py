"""Runs that die half-way: the next run must end with the same table as an undisturbed one."""

from datetime import datetime, timezone

import pytest

from fleetlens import streaming
from fleetlens.operators.cleaning import with_key
from fleetlens.sources import store

SCHEMA = "telemetry_key string, turbine_id string, measurement_at timestamp, power double"


def reading(day, turbine, power):
    return f"{turbine}-{day}", turbine, datetime(2026, 10, day, 12, tzinfo=timezone.utc), power


FIRST = [reading(1, "A", 1.0), reading(1, "B", 1.0), reading(2, "A", 1.0)]
LATER = [reading(1, "B", 2.0), reading(2, "B", 2.0), reading(3, "C", 2.0), reading(4, "A", 2.0)]
MERGED = sorted([FIRST[0], FIRST[2], *LATER])


def rows(df):
    return sorted((r.telemetry_key, r.turbine_id, r.measurement_at.astimezone(timezone.utc), r.power) for r in df.collect())


def test_a_merge_that_dies_before_its_commit_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "fact")
    store.upsert_by_day(spark, path, spark.createDataFrame(FIRST, SCHEMA))

    def dies(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patched:
        patched.setattr(store, "_note_merge", dies)
        with pytest.raises(OSError):
            store.upsert_by_day(spark, path, spark.createDataFrame(LATER, SCHEMA))
    assert rows(store.read_partitioned(spark, path)) == sorted(FIRST)
    store.upsert_by_day(spark, path, spark.createDataFrame(LATER, SCHEMA))
    assert rows(store.read_partitioned(spark, path)) == MERGED


def test_a_day_is_copied_once_merges_leave_it_alone(spark, tmp_path, monkeypatch):
    path, copied, copy = str(tmp_path / "fact"), [], store._copy_days
    monkeypatch.setattr(store, "_copy_days", lambda staged, *to: (copied.append([r[0] and r[0].day for r in staged.select(store.DAY_COLUMN).distinct().collect()]), copy(staged, *to)))
    merge = lambda *found: store.upsert_by_day(spark, path, spark.createDataFrame(list(found), SCHEMA), copy_later=True)
    store.upsert_by_day(spark, path, spark.createDataFrame(FIRST, SCHEMA))
    merge(reading(1, "B", 2.0), reading(2, "B", 2.0))
    merge(reading(2, "B", 3.0), reading(3, "C", 2.0))
    merge(reading(2, "C", 4.0))
    assert copied == [[1], [3]]
    want = sorted([reading(1, "A", 1.0), reading(1, "B", 2.0), reading(2, "A", 1.0), reading(2, "B", 3.0), reading(2, "C", 4.0), reading(3, "C", 2.0)])
    assert rows(store.read_partitioned(spark, path)) == want
    assert rows(store.read_days(spark, path, ["2026-10-02", "2026-10-03"])) == [r for r in want if r[2].day > 1]
    assert rows(store.read_days(spark, path, ["2026-10-02"])) == [r for r in want if r[2].day == 2]
    merge(("none", "A", None, 1.0), reading(5, "A", 1.0))  # a row without a time has a day of its own
    assert copied == [[1], [3], [2]] and store.read_partitioned(spark, path).count() == len(want) + 2
    # A merge that copies at once finishes the open one first.
    store.upsert_by_day(spark, path, spark.createDataFrame([reading(4, "A", 1.0)], SCHEMA))
    assert store.unfinished_merge(spark, path) is None
    stored = spark.read.parquet(path)
    assert rows(stored.where("measurement_at is not null")) == sorted([*want, reading(4, "A", 1.0), reading(5, "A", 1.0)])
    assert stored.where("measurement_at is null").count() == 1


@pytest.mark.parametrize("dies_in", ["_copy_days", "_note_merge", "write_partitioned", "half a note"])
def test_a_merge_that_dies_keeps_the_days_still_in_staging(spark, tmp_path, monkeypatch, dies_in):
    path = str(tmp_path / "fact")
    merge = lambda found: store.upsert_by_day(spark, path, spark.createDataFrame(found, SCHEMA), copy_later=True)
    store.upsert_by_day(spark, path, spark.createDataFrame(FIRST, SCHEMA))
    merge(LATER)

    def dies(*_, **__):
        raise OSError("made-up failure")

    again = [reading(1, "B", 5.0), reading(5, "B", 5.0)]
    merged = sorted([*(r for r in MERGED if r[0] != "B-1"), *again])
    if dies_in == "half a note":
        merge(again)
        for name in (store.MERGE_FILE, f".{store.MERGE_FILE}.crc"):
            (tmp_path / "fact" / name).unlink()
        (tmp_path / "fact" / store.MERGE_FILE).write_text('{"staging": "')  # made up: as if its writer had died
        assert rows(store.read_partitioned(spark, path)) == merged
    else:
        with monkeypatch.context() as patched:
            patched.setattr(store, dies_in, dies)
            with pytest.raises(OSError):
                merge(again)
        assert rows(store.read_partitioned(spark, path)) == MERGED
    merge(again)
    assert rows(store.read_partitioned(spark, path)) == merged
    store.finish_merge(spark, path)
    assert rows(spark.read.parquet(path)) == merged


def test_a_merge_lists_the_folders_of_the_table_once(spark, tmp_path, monkeypatch):
    path, opened, reader = str(tmp_path / "fact"), [], type(spark.read)
    store.upsert_by_day(spark, path, spark.createDataFrame(FIRST, SCHEMA))
    parquet = reader.parquet
    monkeypatch.setattr(reader, "parquet", lambda self, *paths: (opened.append(paths[0]), parquet(self, *paths))[1])
    store.upsert_by_day(spark, path, spark.createDataFrame(LATER, SCHEMA))
    assert opened.count(path) == 1
    assert rows(store.read_partitioned(spark, path)) == MERGED


def test_a_replayed_batch_keeps_the_rows_of_earlier_ones(spark, tmp_path):
    path = str(tmp_path / "seen")
    sink = streaming.replace_rows_sink(spark, path, "id")
    batches = [spark.createDataFrame([row], "id string, n int") for row in [("a", 1), ("b", 1), ("a", 2), ("c", 1)]]
    for i, batch in enumerate(batches[:3]):
        sink(batch, i)
    (tmp_path / "seen" / "batch_id=2" / "_SUCCESS").unlink()  # as if batch 2 had died while writing
    assert sorted(map(tuple, streaming.newest_version(spark, path).collect())) == [("a", 1), ("b", 1)]
    sink(batches[2], 2)
    sink(batches[3], 3)
    for restarted in (sink, streaming.replace_rows_sink(spark, path, "id")):
        restarted(batches[3], 3)  # a restart repeats the last batch if its commit was not recorded
        assert sorted(map(tuple, streaming.newest_version(spark, path).collect())) == [("a", 2), ("b", 1), ("c", 1)]
