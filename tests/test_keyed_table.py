"""Tables of a snapshot and changes: interrupted updates and compactions have no effect, and replays change nothing."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from cardpulse.sources import keyed_table


def read(spark, path, columns):
    return sorted(tuple(r) for r in keyed_table.read_keyed(spark, path, columns).collect())


def interrupted(monkeypatch, update):
    """Run an update that stops after its rows are written, before they are published."""

    def stop(self, number):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(DataFrame, "coalesce", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            update()


def test_additive_merge_survives_interruptions_and_compactions(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "sums")

    def add(batch):
        rows = spark.createDataFrame([(k, 1) for k in range(batch * 5, batch * 5 + 30)], "k int, n bigint")
        keyed_table.merge_additive(spark, path, rows, ["k"], ["n"], batch)

    add(0)
    before = read(spark, path, ["k", "n"])
    interrupted(monkeypatch, lambda: add(1))
    interrupted(monkeypatch, lambda: keyed_table.compact(spark, path))
    assert read(spark, path, ["k", "n"]) == before
    for batch in (1, 1, 0, 2):
        add(batch)
        keyed_table.compact(spark, path)
        keyed_table.compact(spark, path)
    assert read(spark, path, ["k", "n"]) == [(k, sum(b * 5 <= k < b * 5 + 30 for b in range(3))) for k in range(40)]
    assert read(spark, path, ["k", "n"]) == sorted(tuple(r) for r in keyed_table.read_snapshot(spark, path).collect())


def test_latest_merge_survives_interruptions_and_compactions(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "latest")

    def upsert(rows):
        keyed_table.merge_latest(spark, path, spark.createDataFrame(rows, "k int, seq int, v string"), ["k"], "seq")

    upsert([])
    assert read(spark, path, ["k"]) == []
    upsert([(k, 1, "a") for k in range(10)] + [(None, 1, "a")])
    keyed_table.compact(spark, path)
    interrupted(monkeypatch, lambda: upsert([(3, 2, "b")]))
    upsert([(3, 2, "b"), (4, 0, "old"), (11, 1, "new"), (None, 2, "b")])
    expected = {k: "a" for k in range(10)} | {3: "b", 11: "new", None: "b"}
    assert {r.k: r.v for r in keyed_table.read_keyed(spark, path).collect()} == expected
    keyed_table.compact(spark, path)
    assert {r.k: r.v for r in keyed_table.read_snapshot(spark, path).collect()} == expected


def test_batch_written_during_a_compaction_counts(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "rows")

    def append(batch):
        keyed_table.append(spark, path, spark.createDataFrame([(batch,)], "k int"), batch)

    append(0)
    write = DataFrameWriter.parquet

    def fold_first(self, target, *args, **kwargs):
        if "/changes/" in target:  # the new rows are written, their record is not
            monkeypatch.undo()
            keyed_table.compact(spark, path)
        write(self, target, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", fold_first)
    append(1)
    append(2)
    assert read(spark, path, ["k"]) == [(0,), (1,), (2,)]
    keyed_table.compact(spark, path)
    append(1)
    assert read(spark, path, ["k"]) == [(0,), (1,), (2,)]
    assert [r.k for r in keyed_table.read_batch(spark, path, 1).collect()] == [1]
    assert keyed_table.read_batch(spark, path, 3) is None


def test_many_changes_are_folded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MOST_CHANGES", 2)
    path = str(tmp_path / "rows")
    for batch in range(8):
        keyed_table.append(spark, path, spark.createDataFrame([(batch,)], "k int"), batch)
        assert len(keyed_table.current_state(spark, path).changes) <= 2
    assert read(spark, path, ["k"]) == [(k,) for k in range(8)]


def test_update_reads_nothing_but_its_own_rows(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "latest")
    rows = spark.createDataFrame([(k, 1) for k in range(100)], "k int, seq int")
    keyed_table.merge_latest(spark, path, rows, ["k"], "seq")
    keyed_table.compact(spark, path)
    monkeypatch.setattr(keyed_table, "_read", lambda *args: pytest.fail("reads stored rows"))
    keyed_table.merge_latest(spark, path, rows.limit(1), ["k"], "seq")
