"""Served tables survive bad builds, failed loads and runs that stop early."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roastlab import jobs
from roastlab.operators import quality
from roastlab.plans import refresh
from roastlab.plans.models import MART_NAMES, ShopModels
from roastlab.sources.raw import read_raw_tables
from roastlab.sources.store import Warehouse
from tests.shop_fixture import write_shop
from tests.test_io_and_plans import clean_tables


def served(warehouse: Warehouse) -> dict[str, list]:
    return {name: sorted(warehouse.read("marts", name).collect(), key=repr) for name in MART_NAMES}


@pytest.fixture()
def bad_night(spark) -> ShopModels:
    """Made-up delivery: one more good order, and a voucher above what its order cost."""
    tables = clean_tables()
    order = ("O70", "C1", "2025-03-09 10:00:00", "completed", "card", "Aldmoor", "Dovecote", "999", "0")
    tables["shop_orders"] = [*tables["shop_orders"], order]
    tables["order_lines"] = [*tables["order_lines"], ("L70", "O70", "P1", "1", "10", "0")]
    tables["shop_products"] = [*tables["shop_products"], ("P8", "N-8", "New", "beans", "x", "light", "1", "1")]
    return ShopModels(read_raw_tables(spark, write_shop(spark, tables)))


def test_each_mart_is_stored_once(spark, scratch_dir, monkeypatch):
    materialize, apart = ShopModels.materialize, []
    monkeypatch.setattr(ShopModels, "materialize", lambda self, names, folder: apart.extend(names) or materialize(self, names, folder))
    jobs.store_marts(spark, write_shop(spark, clean_tables()), scratch_dir)
    assert apart and not set(apart) & set(MART_NAMES)


def test_a_failed_refresh_keeps_the_marts(spark, scratch_dir, bad_night):
    good = refresh.build_and_test_models(spark, write_shop(spark, clean_tables()), scratch_dir)
    before = served(Warehouse(spark, scratch_dir))
    bad = refresh.build_and_test(spark, bad_night.raw, Warehouse(spark, scratch_dir))
    after = served(Warehouse(spark, scratch_dir))
    assert good.ok and not bad.ok
    assert after["fct_orders"] == before["fct_orders"] and after["daily_kpis"] == before["daily_kpis"]
    assert len(after["dim_products"]) == len(before["dim_products"]) + 1


def test_a_build_that_fails_half_way_is_never_served(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir)
    warehouse.write(spark.range(5), "raw", "numbers")
    with pytest.raises(Exception, match="(?i)divide"):
        warehouse.write(spark.range(5, numPartitions=5).selectExpr("id + 1 DIV (id - 4) AS id"), "raw", "numbers")
    assert warehouse.read("raw", "numbers").count() == spark.table("raw.numbers").count() == 5
    warehouse.write(spark.range(3).selectExpr("id", "id AS again"), "raw", "numbers")
    assert spark.table("raw.numbers").columns == ["id", "again"]


def test_checks_seen_while_writing_equal_the_report(spark, scratch_dir, bad_night):
    checks = [c for c in quality.declared_checks() if c.check_name == "not_null" or c.column_name is None]
    fact = bad_night.fct_orders.withColumn("customer_id", F.expr("nullif(customer_id, 'C4')"))
    stored, seen = Warehouse(spark, scratch_dir).build_watched(fact, "marts", "fct_orders", quality.watched("fct_orders"))
    own = [c for c in checks if c.model == "fct_orders"]
    failures, left = quality.seen_failures("fct_orders", seen, checks)
    expected = quality.failed_checks(quality.quality_report_for({"fct_orders": stored}, own)).collect()
    assert sorted(failures, key=str) == sorted(map(tuple, expected), key=str) and len(failures) == 2
    assert len(left) == len(checks) - len(own) and seen["rows"] == stored.count()
