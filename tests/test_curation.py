"""Keyed merges into the curated tables: idempotent, newest wins, invalid winners remove a pair."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from fundlens.plans import curation
from fundlens.runtime import shared_dir

COLS = "bar_id long, symbol string, trade_date date, open double, high double, low double, close double, volume long, ingested_at timestamp_ntz"
D1, D2 = dt.date(2024, 12, 2), dt.date(2024, 12, 3)
T = dt.datetime(2024, 12, 4)


def _bars(spark, rows):
    return spark.createDataFrame(rows, COLS)


def _bar(bar_id, sym, day, close, hours):
    return (bar_id, sym, day, 1.0, 1.0, 1.0, close, 10, T + dt.timedelta(hours=hours))


@pytest.fixture()
def root(spark):
    return os.path.join(shared_dir(spark), f"ledger-{uuid.uuid4().hex}")


def _curated(spark, root):
    return {(r["symbol"], r["trade_date"]): (r["bar_id"], r["close"]) for r in curation.read_curated(spark, root).collect()}


def test_newer_delivery_replaces_and_merge_is_idempotent(spark, root):
    first = _bars(spark, [_bar(1, "A.SA", D1, 10.0, 0), _bar(2, "A.SA", D2, 11.0, 0)])
    curation.write_bar_ledger(curation.curate_bars(first), root)
    batch = _bars(spark, [_bar(3, "A.SA", D1, 12.0, 1), _bar(4, "B.SA", D1, 5.0, 1)])
    curation.merge_bar_deliveries(spark, batch, root)
    once = _curated(spark, root)
    curation.merge_bar_deliveries(spark, batch, root)
    assert _curated(spark, root) == once == {
        ("A.SA", D1): (3, 12.0),
        ("A.SA", D2): (2, 11.0),
        ("B.SA", D1): (4, 5.0),
    }


def test_invalid_winner_removes_pair_and_blocks_older_valid(spark, root):
    curation.merge_bar_deliveries(spark, _bars(spark, [_bar(1, "A.SA", D1, 10.0, 0)]), root)
    curation.merge_bar_deliveries(spark, _bars(spark, [_bar(2, "A.SA", D1, float("nan"), 2)]), root)
    assert _curated(spark, root) == {}
    curation.merge_bar_deliveries(spark, _bars(spark, [_bar(3, "A.SA", D1, 9.0, 1)]), root)
    assert _curated(spark, root) == {}
    reasons = [r["quarantine_reason"] for r in curation.read_quarantine(spark, root).collect()]
    assert reasons == ["missing_close"]


def test_equal_ingest_time_breaks_on_bar_id(spark, root):
    curation.merge_bar_deliveries(spark, _bars(spark, [_bar(7, "A.SA", D1, 1.0, 0), _bar(9, "A.SA", D1, 2.0, 0)]), root)
    assert _curated(spark, root) == {("A.SA", D1): (9, 2.0)}


def test_typed_snapshot_merge_keeps_larger_snapshot(spark, data_dir):
    from fundlens.sources.tables import read_fund_snapshots

    tables = os.path.join(data_dir, "sf0.01")
    root = os.path.join(shared_dir(spark), f"typed-{uuid.uuid4().hex}")
    raw = read_fund_snapshots(spark, tables)
    curation.merge_typed_snapshots(spark, raw.where("run_date < date'2024-07-01'"), root)
    curation.merge_typed_snapshots(spark, raw.where("run_date >= date'2024-07-01'"), root)
    curation.merge_typed_snapshots(spark, raw.where("run_date >= date'2024-07-01'"), root)
    merged = curation.read_typed_snapshots(spark, root)
    whole = curation.snapshots_typed_table(spark, tables)
    assert merged.count() == whole.count()
    assert merged.exceptAll(whole).count() == 0
