"""The command line runs jobs by name in the active session."""

import pytest

from lakeshore.__main__ import main
from lakeshore.plans import reports
from tests.conftest import data_dir


def test_job_by_name_prints_its_result(spark, capsys, workdir):
    assert main(["job", "payments_by_type", "--sources", data_dir("sf0.001"), "--date", "2026-03-02"]) == 0
    assert "credit_card" in capsys.readouterr().out
    assert main(["job", "sales_per_state", "--sources", data_dir("sf0.001"), "--lake", workdir, "--rows", "3"]) == 0


def test_output_holds_the_whole_result(spark, workdir):
    out = f"{workdir}/out"
    assert main(["job", "order_totals", "--sources", data_dir("sf0.001"), "--output", out, "--rows", "1"]) == 0
    assert spark.read.parquet(out).count() == reports.order_totals(spark, data_dir("sf0.001")).count() > 1


def test_unknown_job_is_refused(spark):
    with pytest.raises(SystemExit):
        main(["job", "no_such_job", "--sources", data_dir("sf0.001")])
