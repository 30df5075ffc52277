"""Cleaning of raw tables, changes between builds, and what is done with marts already stored."""

from __future__ import annotations

import glob
import os

from roastlab import jobs
from roastlab.__main__ import main
from roastlab.operators import quality
from roastlab.plans import clean, dashboard
from roastlab.plans.changes import changed_rows
from roastlab.plans.models import ShopModels
from roastlab.sources.raw import read_raw_tables
from tests.shop_fixture import TABLES, write_shop
from tests.test_io_and_plans import clean_tables

# Made-up rows, each with one fault.
FAULTS = {
    "shop_customers": [("C5", "2025-13-01 00:00:00", "x", "y", "email", None), ("C6", "2025-01-01 00:00:00", "x", "y", "fax", None)],
    "order_lines": [("L20", "O1", "P1", "-1", "10", "0"), ("L21", "O1", "P1", "one", "10", "0"), ("L22", "O10", "P1", "1", "10", "0"),
                    ("L23", "O11", "P1", "1", "5", "0")],
    "shop_orders": [("O10", "C6", "2025-03-01 09:00:00", "completed", "cod", "a", "b", "0", "0"),
                    ("O11", "C1", "2025-03-01 09:00:00", "completed", "cod", "a", "b", "6", "0")],
    "marketing_spend": [("M9", "2025-03-01", "email", "x", "-0.50", "1", "1")],
}


def test_cleaning_gives_every_row_one_outcome(spark, scratch_dir):
    tables = {name: rows + FAULTS.get(name, []) for name, rows in TABLES.items()}
    raw = read_raw_tables(spark, write_shop(spark, tables))
    counts = clean.clean_raw_sources(raw, scratch_dir, f"{scratch_dir}/work").collect()
    found = {}
    for r in counts:
        found.setdefault(r.table_name, {})[r.outcome] = r.rows
    assert {t: sum(c.values()) for t, c in found.items()} == {t: len(rows) for t, rows in tables.items()}
    assert found["shop_customers"] == {"kept": 4, "repeat": 1, "bad_type": 1, "bad_label": 1}
    # O4 and O10 have no customer that is kept; O11's voucher exceeds its gross revenue
    assert found["shop_orders"] == {"kept": 7, "repeat": 1, "unknown_parent": 2, "impossible_revenue": 1}
    assert found["order_lines"] == {"kept": 8, "repeat": 1, "bad_type": 1, "negative_value": 1, "unknown_parent": 5}
    assert found["marketing_spend"] == {"kept": 3, "bad_label": 1, "negative_value": 1}
    aside = spark.read.parquet(f"{scratch_dir}/set_aside/order_lines")
    assert {(r.order_item_id, r.outcome) for r in aside.collect()} >= {("L01", "repeat"), ("L21", "bad_type"), ("L23", "unknown_parent")}


def test_rows_judged_by_their_own_values_are_stored_once_on_the_way(spark, scratch_dir):
    clean.clean_raw_sources(read_raw_tables(spark, write_shop(spark)), scratch_dir, f"{scratch_dir}/work")
    for table in ("shop_customers", "shop_products", "marketing_spend", "web_events"):
        assert len(glob.glob(f"{scratch_dir}/work/*/{table}")) == 1


def test_cleaned_sources_pass_every_check(spark, sf0001, scratch_dir):
    raw = read_raw_tables(spark, sf0001)
    clean.clean_raw_sources(raw, scratch_dir, f"{scratch_dir}/work")
    assert quality.failed_checks(jobs.quality_report(spark, f"{scratch_dir}/kept")).collect() == []
    for table, rows in read_raw_tables(spark, f"{scratch_dir}/kept").items():
        assert rows.exceptAll(raw[table]).isEmpty()  # text unchanged


def test_changes_between_versions(spark):
    schema = "k string, day date, n int"
    earlier = spark.createDataFrame([("a", None, 1), ("b", None, None), ("c", None, 3), (None, None, 4)], schema)
    later = spark.createDataFrame([("a", None, 2), ("b", None, None), ("d", None, 3), (None, None, 4)], schema)
    got = sorted((r.change, r.k, r.n) for r in changed_rows(earlier, later, ["k", "day"]).collect())
    assert got == [("added", "d", 3), ("changed", "a", 2), ("removed", "c", None)]


def test_cards_hold_their_reports_in_order(spark, sf0001, scratch_dir):
    warehouse = jobs.store_marts(spark, sf0001, scratch_dir)
    first = sorted(map(tuple, dashboard.publish_dashboard(warehouse).collect()), key=str)
    assert first == sorted(map(tuple, dashboard.publish_dashboard(warehouse).collect()), key=str)
    models = ShopModels.from_dir(spark, sf0001)
    for card in dashboard.CARDS:
        assert dashboard.read_card(warehouse, card.title).collect() == card.report(models[card.mart]).collect()
    assert spark.table("marts.daily_kpis").count() == models.daily_kpis.count()


def test_stored_marts_are_checked_as_they_are(spark, capsys, scratch_dir):
    warehouse = jobs.store_marts(spark, write_shop(spark, clean_tables()), scratch_dir)
    assert main(["check", "--warehouse", scratch_dir]) == 0
    assert main(["dashboard", "--warehouse", scratch_dir]) == 0
    warehouse.read("marts", "fct_orders").limit(1).write.mode("append").parquet(warehouse.path("marts", "fct_orders"))
    assert main(["check", "--warehouse", scratch_dir]) == 1
    assert "fct_orders.order_id:unique=1" in capsys.readouterr().err
