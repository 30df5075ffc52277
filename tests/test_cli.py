"""The command line exits 1 when a data check fails and 0 on clean data."""

from __future__ import annotations

import tempfile

from roastlab.__main__ import main
from tests.shop_fixture import write_shop
from tests.test_io_and_plans import clean_tables


def test_refresh_exit_codes(spark, capsys):
    dirty = write_shop(spark)
    assert main(["refresh", "--source", dirty, "--warehouse", tempfile.mkdtemp(prefix="roastlab-wh-")]) == 1
    assert "FAILED" in capsys.readouterr().err
    clean = write_shop(spark, clean_tables())
    assert main(["build", "--raw", clean, "--warehouse", tempfile.mkdtemp(prefix="roastlab-wh-")]) == 0


def test_gate_exit_codes(spark, capsys):
    assert main(["gate", "--source", write_shop(spark)]) == 1
    assert "data check(s) failed" in capsys.readouterr().err
    assert main(["gate", "--source", write_shop(spark, clean_tables())]) == 0


def test_run_writes_a_job_result(spark):
    shop = write_shop(spark)
    out = tempfile.mkdtemp(prefix="roastlab-out-") + "/kpis"
    assert main(["run", "daily_kpis", "--source", shop, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
