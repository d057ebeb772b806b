"""CSV exports as sources of the lake."""

import pytest

from lakeshore.functions.dates import DATE_COLUMNS
from lakeshore.plans.landing import land_tables
from lakeshore.sources.csv_files import import_csv, read_csv_export
from lakeshore.sources.tables import BUYERS, LANDING_SCHEMAS, SOURCE_TABLES, read_source


def test_exports_with_any_separator_can_be_landed(spark, tmp_path):
    city = 'São "Novo";\nnorth, 2'
    (tmp_path / "csv").mkdir()
    for table in SOURCE_TABLES:
        names = [f.name for f in LANDING_SCHEMAS[table].fields if f.name not in DATE_COLUMNS]
        values = {n: "1" for n in names} | {"customer_city": '"' + city.replace('"', '""') + '"', "customer_zip_code_prefix": "01037"}
        # columns in another order than the tables have them
        (tmp_path / "csv" / f"{table}.csv").write_text("\n".join(";".join(r) for r in (names[::-1], [values[n] for n in names[::-1]])) + "\n")
    args = (spark, str(tmp_path / "csv"), str(tmp_path / "extracts"))
    assert import_csv(*args, "2024-05-06", ";") == list(SOURCE_TABLES)
    assert import_csv(*args, "2024-05-06", ";") == []
    row = read_source(spark, args[2], BUYERS).first()
    assert (row.customer_city, row.customer_zip_code_prefix, row.MONTH) == (city, "01037", "05")
    landed = land_tables(spark, args[2], "2024-05-06", str(tmp_path / "lake")).collect()
    assert len(landed) == len(SOURCE_TABLES)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_tasks_share_a_large_export_unless_values_hold_line_breaks(spark, tmp_path, end):
    def parts(city: str, last: str) -> int:
        rows = [f'c{i},u,01037,"{city}",SP' for i in range(500)] + [f'c500,u,01037,"{last}",SP']
        path = tmp_path / f"{len(list(tmp_path.iterdir()))}.csv"
        path.write_bytes(end.join(["customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state", *rows, ""]).encode())
        read = read_csv_export(spark, str(path), BUYERS)
        cities = {r.customer_id: r.customer_city for r in read.collect()}
        text = lambda value: value.replace('""', '"')
        assert cities == {f"c{i}": text(city) for i in range(500)} | {"c500": text(last)}
        return read.rdd.getNumPartitions()

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert parts('a ""b"", c', "") > 1
        assert parts("a", 'two\nlines, ""one"" value') == 1
        assert parts("a", "carriage\rreturn") == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
