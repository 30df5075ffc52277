"""CSV round trips, the quality gate, the refresh plan, exports and the
incremental KPI merge, over the made-up shop in ``shop_fixture``."""

from __future__ import annotations

import os
import tempfile

import pytest

from roastlab import jobs
from roastlab.operators import quality
from roastlab.plans import incremental, refresh
from roastlab.plans.models import ShopModels
from roastlab.schemas import raw_schema
from roastlab.sources.csv import read_raw_csv, write_csv
from roastlab.sources.raw import read_raw_tables
from roastlab.sources.store import Warehouse
from tests.shop_fixture import TABLES, write_shop

CLEAN_DROP = {
    "shop_customers": lambda r: False,
    "shop_orders": lambda r: r[1] == "C9",
    "order_lines": lambda r: r[1] in ("O99", "O4") or r[2] == "P99",
    "stock_snapshots": lambda r: r[2] == "P9",
    "marketing_spend": lambda r: r[2] == "direct",
    "web_events": lambda r: r[4] == "scroll_depth",
}


def clean_tables() -> dict:
    out = {}
    for name, rows in TABLES.items():
        drop = CLEAN_DROP.get(name, lambda r: False)
        kept, seen = [], set()
        for r in rows:
            if drop(r) or r in seen:
                continue
            seen.add(r)
            kept.append(r)
        out[name] = kept
    return out


@pytest.fixture(scope="module")
def shop(spark):
    return write_shop(spark)


@pytest.fixture(scope="module")
def clean_shop(spark):
    return write_shop(spark, clean_tables())


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up event rows with awkward text: commas, quotes, line breaks,
    # surrounding spaces, non-ASCII letters, empty strings and NULLs.
    rows = [
        ("E1", "2025-01-01 00:00:00", None, "S,1", 'say "hi"', "multi\nline", "", " padded "),
        ("E2", "2025-01-01 00:00:01", "", "S_2", "Çafé", "email", None, "\"\""),
        ("E2", "2025-01-01 00:00:01", "", "S_2", "Çafé", "email", None, "\"\""),
    ]
    df = spark.createDataFrame(rows, raw_schema("web_events"))
    path = os.path.join(tempfile.mkdtemp(prefix="roastlab-csv-"), "web_events.csv")
    write_csv(df, path)
    back = read_raw_csv(spark, path, "web_events")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_csv_reader_fails_on_missing_file_and_short_row(spark):
    folder = tempfile.mkdtemp(prefix="roastlab-csv-")
    with pytest.raises(Exception):
        read_raw_csv(spark, os.path.join(folder, "absent.csv"), "web_events").collect()
    bad = os.path.join(folder, "short.csv")
    with open(bad, "w") as f:
        f.write("event_id,event_ts,customer_id,session_id,event_type,channel,product_id,order_id\n")
        f.write("E1,2025-01-01 00:00:00,C1,S1,page_view,email,,\n")
        f.write("E2,2025-01-01 00:00:00,C1,S1\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, bad, "web_events").collect()


def test_checks_find_planted_faults(spark, shop):
    m = ShopModels(read_raw_tables(spark, shop))
    uq = {(r.model, r.key_value, r.occurrences) for r in quality.check_unique(m).collect()}
    assert uq == {("stage_customers", "C1", 2), ("stage_orders", "O1", 2),
                  ("stage_order_items", "L01", 2), ("stage_web_events", "E3", 2)}
    av = {(r.model, r.column_name, r.value, r.rows) for r in quality.check_accepted_values(m).collect()}
    assert av == {("stage_marketing_spend", "channel", "direct", 1), ("marketing_roi", "channel", "direct", 1),
                  ("stage_web_events", "event_type", "scroll_depth", 1)}
    rel = {(r.model, r.column_name, r.orphan_value) for r in quality.check_relationships(m).collect()}
    assert rel == {("stage_orders", "customer_id", "C9"), ("stage_order_items", "order_id", "O99"),
                   ("stage_order_items", "product_id", "P99"), ("stage_inventory_snapshots", "product_id", "P9")}
    report = quality.quality_report_for(m).collect()
    assert len(report) == 54
    assert sum(1 for r in report if not r.passed) == 11


def test_refresh_gates_downstream_of_failed_checks(spark, shop):
    result = refresh.refresh_warehouse(spark, shop, tempfile.mkdtemp(prefix="roastlab-wh-"))
    status = {r[1]: r[2] for r in result.statuses}
    assert not result.ok
    assert status["stage_orders"] == "built" and status["order_line_items"] == "skipped"
    assert status["dim_products"] == "built" and status["daily_kpis"] == "skipped"
    with pytest.raises(quality.QualityGateError):
        result.raise_if_failed()


def test_build_on_clean_data_builds_and_stores_everything(spark, clean_shop):
    wh = tempfile.mkdtemp(prefix="roastlab-wh-")
    result = refresh.build_and_test_models(spark, clean_shop, wh)
    assert result.ok, result.failed_checks
    assert [s[2] for s in result.statuses] == ["built"] * 18
    stored = Warehouse(spark, wh).read("marts", "daily_kpis")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, jobs.daily_kpis(spark, clean_shop).collect()))
    again = refresh.build_and_test_models(spark, clean_shop, wh)
    assert again.statuses == result.statuses


def test_a_source_without_a_column_fails_before_anything_is_written(spark, shop):
    source, wh = tempfile.mkdtemp(prefix="roastlab-src-"), tempfile.mkdtemp(prefix="roastlab-wh-")
    for t, df in read_raw_tables(spark, shop).items():
        (df.drop("voucher_amount") if t == "shop_orders" else df).write.parquet(f"{source}/{t}.parquet")
    with pytest.raises(ValueError, match="voucher_amount"):
        refresh.load_raw_sources(spark, source, Warehouse(spark, wh))
    assert os.listdir(wh) == []


def test_csv_keeps_a_text_of_one_nul_character(spark):
    row = tuple("\0" if i == 1 else f"v{i}" for i in range(len(raw_schema("shop_products"))))
    path = f"{tempfile.mkdtemp(prefix='roastlab-csv-')}/products.csv"
    write_csv(spark.createDataFrame([row], raw_schema("shop_products")), path)
    assert tuple(read_raw_csv(spark, path, "shop_products").first()) == row


@pytest.mark.parametrize("empty", ["early", "late"])
def test_incremental_merge_accepts_an_empty_part(spark, shop, empty):
    raw = {t: df for t, df in read_raw_tables(spark, shop).items() if t in incremental.KPI_TABLES}
    none = {t: df.limit(0) for t, df in raw.items()}
    store = tempfile.mkdtemp(prefix="roastlab-kpi-")
    incremental.initial_load(spark, none if empty == "early" else raw, store)
    got = incremental.apply_delivery(spark, raw if empty == "early" else none, store)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, jobs.daily_kpis(spark, shop).collect()))


def test_incremental_merge_equals_full_rebuild(spark, shop):
    raw = read_raw_tables(spark, shop)
    half = {t: dict(TABLES)[t] for t in incremental.KPI_TABLES}
    early = {t: spark.createDataFrame(rows[: len(rows) // 2], raw_schema(t)) for t, rows in half.items()}
    late = {t: spark.createDataFrame(rows[len(rows) // 2:], raw_schema(t)) for t, rows in half.items()}
    store = tempfile.mkdtemp(prefix="roastlab-kpi-")
    incremental.initial_load(spark, early, store)
    incremental.apply_delivery(spark, late, store)
    again = incremental.apply_delivery(spark, late, store)
    want = jobs.daily_kpis(spark, shop)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))
    assert raw["web_events"].count() == len(TABLES["web_events"])
