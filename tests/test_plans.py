"""Physical plans: pruned scans, pushed filters, partition pruning, no Python in the hot path."""

import os

import pytest

from lakeshore.functions.dates import snapshot
from lakeshore.operators import sales
from lakeshore.plans import history, landing, raw, reports, steps, taxonomy
from lakeshore.sources.lake import Lake
from lakeshore.sources.tables import RAW_SCHEMAS, Sources
from tests.conftest import data_dir

D = "2026-03-02"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


BATCH_JOBS = [
    reports.sales_per_category,
    reports.sales_per_state_by_month,
    reports.buyer_revenue,
    reports.product_price_tiers_exact,
    reports.category_price_tiers,
    reports.order_totals,
    reports.duplicate_keys_report,
    reports.unknown_reference_keys,
    history.snapshot_row_counts,
    history.order_status_history_all_dates,
    taxonomy.taxonomy_current,
    taxonomy.taxonomy_ancestors,
    reports.delivery_performance_by_state,
    reports.seller_shipping_sla,
    reports.payment_reconciliation_gaps,
    steps.join_product_lookup,
    steps.bucket_by_cuts,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_in_plans(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001"), *([] if job.__module__.endswith(("history", "taxonomy")) else [D])))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scans_read_only_needed_columns_and_push_the_status_filter(spark):
    src = Sources(spark, data_dir("sf0.001"))
    df = sales.sales_per_state(snapshot(src.orders, D), snapshot(src.lines, D), snapshot(src.buyers, D))
    text = _formatted(df)
    assert "ReadSchema: struct<order_id:string,price:string,YEAR:string,MONTH:string,DAY:string>" in text
    assert "EqualTo(order_status,delivered)" in text
    assert "freight_value" not in text and "seller_id" not in text


def test_lake_reads_prune_to_the_date_partition(spark, workdir):
    lake = Lake(spark, os.path.join(workdir, "lake"))
    landing.land_tables(spark, data_dir("sf0.001"), D, lake.root)
    raw.convert_tables(spark, lake, D)
    typed = snapshot(lake.read_parquet("order_lines", RAW_SCHEMAS["order_lines"]), D)
    text = _formatted(typed)
    assert "PartitionFilters: [isnotnull(YEAR" in text and "try_cast(YEAR" in text
    assert typed.count() == snapshot(Sources(spark, data_dir("sf0.001")).lines, D).count()


def test_anti_join_meets_deduplicated_line_keys(spark):
    df = reports.unsold_products(spark, data_dir("sf0.001"), D)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("LeftAnti")
    assert "Aggregate [product_id" in plan[join_at:], "sold product ids are deduplicated before the anti-join"
