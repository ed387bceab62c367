"""The delivery feed stream on made-up deliveries: first landings, replays, lateness,
and identical results however the stream is split into runs or interrupted."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from pyspark.sql import functions as F

from giftledger.streaming import feed
from giftledger.schemas import DELIVERIES
from tests.helpers import as_bag

UTC = dt.timezone.utc


def _rows():
    """Four landing batches.  Batch 3 replays file f1 of batch 1; batch 4 brings a line
    two days older than the watermark, and an exact repeat of a line inside one file."""
    t = dt.datetime(2021, 3, 1, 10, 0)
    rows = []
    did = 0

    def add(batch, file, line, inv, code, qty, ts, price, cust):
        nonlocal did
        did += 1
        landed = dt.datetime(2021, 3, batch + 1, 12, 0, tzinfo=UTC)
        rows.append((did, batch, landed, file, line, inv, code, "Mug ", qty, ts, price, cust, "UK"))

    add(1, "f1", 1, "100", "A", 2, t, 1.5, 1.0)
    add(1, "f1", 2, "100", "B", 1, t, 2.0, 1.0)
    add(1, "f2", 1, "101", "A", 1, t + dt.timedelta(hours=1), 1.5, 2.0)
    add(2, "f3", 1, "C102", "A", -1, t + dt.timedelta(days=1), 1.5, 1.0)
    add(2, "f3", 2, "103", "C", 4, t + dt.timedelta(days=2), 0.0, 3.0)
    add(3, "f1", 1, "100", "A", 2, t, 1.5, 1.0)
    add(3, "f1", 2, "100", "B", 1, t, 2.0, 1.0)
    add(3, "f4", 1, "104", "B", 3, t + dt.timedelta(days=3), 2.0, 2.0)
    add(4, "f5", 1, "105", "A", 1, t - dt.timedelta(days=1), 1.5, 4.0)
    add(4, "f6", 1, "106", "B", 1, t + dt.timedelta(days=4), 2.0, 1.0)
    add(4, "f6", 2, "106", "B", 1, t + dt.timedelta(days=4), 2.0, 1.0)
    return rows


def _sparse_rows():
    """Made-up batches around a night when clocks change: nothing kept, a refund, a replay
    only, a small sale, and a line a day older than the limit allows."""
    t = dt.datetime(2021, 3, 28, 1, 30)
    old = t - dt.timedelta(hours=72)
    lines = [
        (1, "g1", 1, "200", 2, t, 2.0, None),
        (2, "g2", 1, "C201", -3, t, 2.0, 1.0),
        (3, "g2", 1, "C201", -3, t, 2.0, 1.0),
        (4, "g3", 1, "202", 1, t + dt.timedelta(hours=24), 3.0, 1.0),
        (5, "g4", 1, "203", 1, old, 1.0, 2.0),
    ]
    return [
        (i, batch, dt.datetime(2021, 4, batch, tzinfo=UTC), file, line, inv, "A", "Mug", qty, ts, price, cust, "UK")
        for i, (batch, file, line, inv, qty, ts, price, cust) in enumerate(lines)
    ]


def _recount(rows):
    """The headline figures after every batch, counted from all rows up to it."""
    first = {}
    for r in rows:
        first.setdefault((r[3], r[4]), r)
    history = []
    for batch, landed in sorted({(r[1], r[2]) for r in rows}):
        kept = [r for r in first.values() if r[1] <= batch and r[11] is not None and r[10] > 0]
        revenue = sum(r[8] * r[10] for r in kept) if kept else None
        orders = len({r[5] for r in kept})
        mean = math.copysign(math.floor(abs(revenue) * 100 / orders + 0.5) / 100, revenue) if orders else None
        history.append((batch, landed.timestamp(), revenue, orders, len({r[11] for r in kept}), mean))
    return history


def _history(spark, root):
    rows = feed.kpi_history(spark, root).withColumn("landed_at", F.unix_timestamp("landed_at").cast("double"))
    return sorted(tuple(r) for r in rows.collect())


def _land(spark, folder, part, stamp):
    """Write the given rows as one file in the landing folder."""
    tmp = f"{folder}_staging_{stamp}"
    spark.createDataFrame(part, DELIVERIES).coalesce(1).write.parquet(tmp)
    name = next(f for f in os.listdir(tmp) if f.startswith("part-"))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"batch-{stamp:04d}.parquet")
    os.link(os.path.join(tmp, name), target)
    os.utime(target, (1_600_000_000 + stamp, 1_600_000_000 + stamp))


def _results(spark, root):
    return {
        "landed": as_bag(feed.landed_lines(spark, root).collect()),
        "silver": as_bag(feed.feed_silver(spark, root).collect()),
        "kpis": [tuple(r) for r in feed.feed_sales_kpis(spark, root).collect()],
        "hourly": as_bag(feed.hourly_revenue(spark, root).collect()),
        "late": as_bag(feed.late_lines(spark, root).collect()),
        "customers": as_bag(feed.customer_dimension(spark, root).collect()),
        "daily": as_bag(feed.daily_active_customers(spark, root).collect()),
        "audit": as_bag(feed.batch_audit(spark, root).collect()),
        "history": as_bag(_history(spark, root)),
        "top": [tuple(r) for r in feed.top_products(spark, root).collect()],
    }


def _of_batches(groups):
    return [[r for r in _rows() if r[1] in group] for group in groups]


def _run(spark, scratch, name, files, files_per_trigger=1, at_once=False):
    """Land the files and process them, each on its own or all ``at_once``."""
    landing = f"{scratch}/{name}/landing"
    for i, rows in enumerate(files):
        _land(spark, landing, rows, i)
        if at_once and i + 1 < len(files):
            continue
        feed.run_feed(spark, landing, f"{scratch}/{name}/store", f"{scratch}/{name}/ck", files_per_trigger).awaitTermination()
    return _results(spark, f"{scratch}/{name}/store")


@pytest.fixture(scope="module")
def one_run(spark, tmp_path_factory):
    scratch = str(tmp_path_factory.mktemp("feed"))
    return _run(spark, scratch, "all", [_rows()])


def test_first_landings_and_replays(one_run):
    landed = one_run["landed"]
    assert len(landed) == 9  # 11 rows, 2 replays of f1
    assert {(r[0], r[1], r[2]) for r in landed if r[0] == "f1"} == {("f1", 1, 1), ("f1", 2, 1)}
    assert sum(1 for r in landed if r[0] == "f6") == 2  # a repeated line inside one file stays
    audit = {r[0]: r[2:] for r in one_run["audit"]}
    assert audit[3] == (3, 2, 1, 1, 0)
    assert audit[2] == (2, 0, 2, 1, 0)


def test_watermark_and_late_lines(one_run):
    late = one_run["late"]
    assert [(r[0], r[1], r[2]) for r in late] == [("f5", 1, 4)]
    watermark = late[0][6]
    assert watermark == dt.datetime(2021, 3, 4, 10, 0) - dt.timedelta(hours=48)
    assert late[0][7] == 2 * 24 * 60
    hours = {r[0] for r in one_run["hourly"]}
    assert dt.datetime(2021, 2, 28, 10, 0) not in hours
    days = {r[0] for r in one_run["daily"]}
    assert dt.date(2021, 2, 28) in days


def test_kpis_and_top_products(one_run):
    revenue, orders, customers, aov = one_run["kpis"][0]
    assert (orders, customers) == (6, 3)  # invoice 103 has price 0 and is not kept
    assert revenue == pytest.approx(3.0 + 2.0 + 1.5 - 1.5 + 6.0 + 1.5 + 4.0)
    assert one_run["top"][0][0] == "B"


def test_split_runs_give_the_same_tables(spark, tmp_path, one_run):
    split = _run(spark, str(tmp_path), "split", _of_batches([[1], [2, 3], [4]]))
    assert split == one_run


def test_several_files_per_micro_batch(spark, tmp_path, one_run):
    together = _run(spark, str(tmp_path), "wide", _of_batches([[1], [2], [3], [4]]), 10, at_once=True)
    assert together == one_run


def test_a_batch_may_span_micro_batches(spark, tmp_path, one_run):
    rows = _rows()
    assert rows[5][1] == rows[6][1] == 3
    assert _run(spark, str(tmp_path), "span", [rows[:6], rows[6:]]) == one_run


def test_history_has_the_figures_after_every_batch(one_run):
    assert one_run["history"] == as_bag(_recount(_rows()))


def test_batches_that_keep_nothing_and_falling_totals(spark, tmp_path):
    rows = _sparse_rows()
    one_by_one = _run(spark, str(tmp_path), "steps", [[r] for r in rows])
    assert one_by_one["history"] == as_bag(_recount(rows))
    assert one_by_one["kpis"] == [(-2.0, 3, 2, -0.67)]
    assert {r[0]: r[7] for r in one_by_one["late"]} == {"g4": 48 * 60}
    assert min(r[0] for r in one_by_one["hourly"]) == dt.datetime(2021, 3, 28, 1)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        assert _run(spark, str(tmp_path), "london", [rows]) == one_by_one
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_interrupted_epoch_resumes_without_duplicates(spark, tmp_path, one_run, monkeypatch):
    scratch = str(tmp_path)
    landing = f"{scratch}/crash/landing"
    for i, rows in enumerate(_of_batches([[1, 2], [3, 4]])):
        _land(spark, landing, rows, i)
    real = feed.publish
    calls = {"n": 0}

    def crash_once(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("executor lost before commit")
        return real(*args, **kwargs)

    monkeypatch.setattr(feed, "publish", crash_once)
    query = feed.run_feed(spark, landing, f"{scratch}/crash/store", f"{scratch}/crash/ck")
    with pytest.raises(Exception):
        query.awaitTermination()
    monkeypatch.setattr(feed, "publish", real)
    feed.run_feed(spark, landing, f"{scratch}/crash/store", f"{scratch}/crash/ck").awaitTermination()
    assert _results(spark, f"{scratch}/crash/store") == one_run


def test_compaction_keeps_results_and_later_epochs(spark, tmp_path, one_run):
    scratch = str(tmp_path)
    landing = f"{scratch}/compact/landing"
    store, ck = f"{scratch}/compact/store", f"{scratch}/compact/ck"
    for i, rows in enumerate(_of_batches([[1], [2]])):
        _land(spark, landing, rows, i)
        feed.run_feed(spark, landing, store, ck).awaitTermination()
    assert "feed_landed" in feed.compact_feed(spark, store)
    for i, rows in enumerate(_of_batches([[3], [4]]), start=2):
        _land(spark, landing, rows, i)
        feed.run_feed(spark, landing, store, ck).awaitTermination()
    feed.compact_feed(spark, store)
    assert _results(spark, store) == one_run


def test_small_files_share_a_micro_batch_and_each_folder_has_one_writer(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/store"
    rows = _rows()
    for batch in (1, 2, 3, 4):
        _land(spark, landing, [r for r in rows if r[1] == batch], batch)
    feed.run_feed(spark, landing, root, f"{scratch}/ck", bytes_per_trigger=2**20).awaitTermination()
    assert _history(spark, root) == _recount(rows)
    assert len(os.listdir(f"{root}/feed_batches")) == 1
    folders = [files for _, _, files in os.walk(f"{root}/feed_invoice_parts") if any(f.endswith(".parquet") for f in files)]
    assert len(folders) > 2 and all(sum(f.endswith(".parquet") for f in files) == 1 for files in folders)


def test_many_dates_share_folders(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/store"
    row = _rows()[0]
    rows = [(i, *row[1:4], i, *row[5:9], row[9] + dt.timedelta(days=i), *row[10:]) for i in range(100)]
    _land(spark, landing, rows, 1)
    feed.run_feed(spark, landing, root, f"{scratch}/ck").awaitTermination()
    folders = [folder for folder, _, files in os.walk(f"{root}/feed_invoice_parts") if any(f.endswith(".parquet") for f in files)]
    assert len(folders) == feed.DATE_BUCKETS < 100
    assert feed.daily_active_customers(spark, root).count() == 100


def test_only_the_first_landing_of_a_line_is_new(spark):
    rows = [r for r in _rows() if r[1] > 1]
    # Another landing of the same line in a later batch, given before the first one.
    rows.insert(0, (99, 9, *rows[0][2:]))
    landed = spark.createDataFrame([("f1", 0, [1]), ("f4", 1, [1])], feed.LANDED_BLOCKS)
    marked = feed.mark_replays(spark.createDataFrame(rows, DELIVERIES), landed)
    replays = {(r.batch_id, r.source_file, r.line_no) for r in marked.where("is_replay").collect()}
    assert replays == {(3, "f1", 1), (9, "f3", 1)}
    assert marked.count() == len(rows)


def _plans_of_a_new_feed(spark, scratch, monkeypatch):
    """The optimized plan of every table that a first micro-batch writes."""
    plans, real = {}, feed.write_version

    def noted(df, root, name, *rest):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return real(df, root, name, *rest)

    monkeypatch.setattr(feed, "write_version", noted)
    _land(spark, f"{scratch}/landing", _rows(), 1)
    feed.run_feed(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ck").awaitTermination()
    assert len(plans) == 13
    return plans


def test_only_the_first_tables_mark_replays(spark, scratch, monkeypatch):
    """The others are built on what is stored by then."""
    plans = _plans_of_a_new_feed(spark, scratch, monkeypatch)
    assert {name for name, plan in plans.items() if "InMemoryRelation" in plan} == {"feed_landed", "feed_watermarks"}


def test_a_new_feed_reads_no_tables_without_rows(spark, scratch, monkeypatch):
    """Only the two tables built on the micro-batch itself read rows that are not stored."""
    plans = _plans_of_a_new_feed(spark, scratch, monkeypatch)
    assert {name for name, plan in plans.items() if "RDD" in plan} == {"feed_landed", "feed_watermarks"}
    assert "Union" not in plans["feed_code_totals"] and "LeftAnti" not in plans["feed_kpis"]


def test_few_rows_are_not_spread_over_all_shuffle_partitions(spark, scratch):
    _land(spark, f"{scratch}/landing", _rows(), 1)
    feed.run_feed(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ck").awaitTermination()
    for table in ("feed_landed", "feed_watermarks"):
        files = [f for _, _, found in os.walk(f"{scratch}/store/{table}") for f in found if f.endswith(".parquet")]
        assert len(files) == 1, table
