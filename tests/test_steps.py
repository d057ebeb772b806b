"""Standalone pipeline steps that have no reference SQL."""

from lakeshore.plans import raw, steps
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_inference_turns_postcodes_into_numbers(spark, workdir):
    df = steps.scan_csv_inferred(spark, data_dir("sf0.001"), lake_root=workdir)
    assert dict(df.dtypes)["customer_zip_code_prefix"] == "int"
    assert dict(df.dtypes)["YEAR"] == "int"
    typed = raw.raw_buyers_typed(spark, data_dir("sf0.001"))
    assert df.count() == typed.count()
    assert any(z.startswith("0") for z in (r.customer_zip_code_prefix for r in typed.collect()))


def test_partitioned_parquet_scan_equals_the_typed_snapshot(spark, workdir):
    scanned = steps.scan_parquet_partitioned(spark, data_dir("odd"), lake_root=workdir)
    assert _rows(scanned) == _rows(raw.raw_order_lines_typed(spark, data_dir("odd")))


def test_ingested_payloads_flatten_one_to_one(spark):
    nested = steps.ingest_json_payloads(spark, data_dir("odd"))
    flat = steps.flatten_hierarchy(spark, data_dir("odd"))
    assert nested.count() == flat.count() > 0
    assert nested.select("request_id").distinct().count() > 1
