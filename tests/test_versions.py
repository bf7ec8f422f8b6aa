"""Tables in versions: merges that stop, rebuilds, batches that come again, and old versions."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from fundlens.plans import curation
from fundlens.runtime import shared_dir
from fundlens.sources import versions
from fundlens.sources.tables import read_price_bars
from fundlens.sources.versions import KeyedTable

SCHEMA = "key long, version long, value string, day date"
DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]


@pytest.fixture()
def root(spark):
    return f"{shared_dir(spark)}/table-{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def table(spark):
    return KeyedTable(spark.createDataFrame([], SCHEMA).schema, ("key", "day"), ("version",), "day")


def rows(spark, version, value, keys):
    return spark.createDataFrame([(k, version, value, DAYS[k % 3]) for k in keys], SCHEMA)


def content(spark, root, table, version=None):
    return {r.key: r.value for r in versions.read_version(spark, root, table, version).collect()}


def stop(*args):
    raise RuntimeError("stopped")


def test_stopped_merge_leaves_the_version_before(spark, root, table, monkeypatch):
    versions.merge(rows(spark, 1, "old", range(30)), root, table)
    batch = rows(spark, 2, "new", range(0, 30, 10))
    monkeypatch.setattr(versions, "_publish", stop)
    with pytest.raises(RuntimeError):
        versions.merge(batch, root, table)
    monkeypatch.undo()
    assert content(spark, root, table) == dict.fromkeys(range(30), "old")
    versions.merge(batch, root, table)
    assert content(spark, root, table) == {k: "old" if k % 10 else "new" for k in range(30)}
    assert content(spark, root, table, 1) == dict.fromkeys(range(30), "old")


def test_stopped_merge_never_alters_a_rebuilt_table(spark, root, table, monkeypatch):
    versions.merge(rows(spark, 1, "old", range(6)), root, table)
    monkeypatch.setattr(versions, "_publish", stop)
    with pytest.raises(RuntimeError):
        versions.merge(rows(spark, 2, "stopped", range(3)), root, table)
    monkeypatch.undo()
    versions.rebuild(rows(spark, 1, "rebuilt", range(9)), root, table)
    versions.merge(rows(spark, 3, "later", [0]), root, table)
    assert content(spark, root, table) == {0: "later", **dict.fromkeys(range(1, 9), "rebuilt")}


def test_batches_are_merged_once_and_in_order(spark, root, table):
    batches = rows(spark, 1, "one", [0, 1]).withColumn("b", F.lit("b1")).unionByName(rows(spark, 2, "two", [1, 2]).withColumn("b", F.lit("b2")))
    for _ in range(2):
        versions.merge(batches, root, table, F.col("b"))
        assert versions.last_version(spark, root) == 2
    assert content(spark, root, table, 1) == {0: "one", 1: "one"}
    assert content(spark, root, table) == {0: "one", 1: "two", 2: "two"}
    # A rebuilt table may lack what was merged before, so the same batch counts again.
    versions.rebuild(rows(spark, 0, "rebuilt", [1]), root, table)
    versions.merge(batches.where("b = 'b1'"), root, table, F.col("b"))
    assert content(spark, root, table) == {0: "one", 1: "one"}


def test_only_touched_partitions_are_rewritten(spark, root, table):
    versions.merge(rows(spark, 1, "old", range(9)), root, table)
    versions.merge(rows(spark, 2, "new", [0]), root, table)
    first, second = (set(versions.read_list(spark, root, n).parts) for n in (1, 2))
    assert {part.rpartition("=")[2] for part in second - first} == {"2024-01-01"}


def test_two_writers_do_not_overwrite_each_other(spark, root, table):
    versions.merge(rows(spark, 1, "old", [0]), root, table)
    with pytest.raises(RuntimeError, match="another writer"):
        versions._publish(spark, root, 1, versions.Version([], []))


def test_empty_table_and_empty_batch(spark, root, table):
    assert versions.read_version(spark, root, table).isEmpty()
    versions.merge(rows(spark, 1, "old", range(3)).where("false"), root, table)
    assert versions.last_version(spark, root) == 0
    versions.rebuild(rows(spark, 1, "old", range(3)).where("false"), root, table)
    assert versions.read_version(spark, root, table).isEmpty()


def changes_by_day(deliveries):
    """Changes per delivery day, applying one delivery after the other."""
    newest, valid, found = {}, {}, []
    for day in sorted({d.ingested_at.date() for d in deliveries}):
        before, own = dict(valid), [d for d in deliveries if d.ingested_at.date() == day]
        for d in own:
            pair = d.symbol, d.trade_date
            if pair not in newest or (d.ingested_at, d.bar_id) > newest[pair]:
                newest[pair] = d.ingested_at, d.bar_id
                valid.pop(pair, None)
                if d.close is not None and d.close > 0:
                    valid[pair] = d.bar_id
        replaced = sum(before[pair] != valid[pair] for pair in before.keys() & valid.keys())
        found.append((day, len(own), len(valid.keys() - before.keys()), replaced, len(before.keys() - valid.keys()), len(valid)))
    return found


def test_daily_versions_of_the_bars(spark, sf_small, root):
    found = curation.bars_versions(spark, sf_small, root).orderBy("version_date")
    assert [tuple(row) for row in found.collect()] == changes_by_day(read_price_bars(spark, sf_small).collect())
    whole = curation.bars_curate(spark, sf_small)
    merged = curation.read_curated(spark, root)
    assert merged.count() == whole.count() and merged.exceptAll(whole).isEmpty()


def test_removed_and_returning_bars(spark, tmp_path):
    """Made-up deliveries: an invalid one removes its pair, a later one brings it back."""
    closes = [(1, 10.0), (2, float("nan")), (3, None), (4, 9.0), (5, 9.0)]
    bars = [
        (i, "A.SA", DAYS[0], 1.0, 1.0, 1.0, close, 5, dt.datetime(2024, 2, i, 12)) for i, close in closes
    ]
    names = "bar_id long, symbol string, trade_date date, open double, high double, low double, close double, volume long, ingested_at timestamp_ntz"
    folder = os.path.join(tmp_path, "price_bars.parquet")
    spark.createDataFrame(bars, names).write.parquet(folder)
    found = curation.bars_versions(spark, str(tmp_path)).orderBy("version_date").collect()
    assert [tuple(row)[1:] for row in found] == [(1, 1, 0, 0, 1), (1, 0, 0, 1, 0), (1, 0, 0, 0, 0), (1, 1, 0, 0, 1), (1, 0, 1, 0, 1)]
