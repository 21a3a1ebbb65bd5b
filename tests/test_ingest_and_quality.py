"""Loading extracts: declared schemas, defaults, date parsing and the ingest round trip."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fixtures import EDGE, write_tables
from marketlens.functions.columns import day_first_date
from marketlens.plans import quality
from marketlens.sources.ingest import (
    CSV_FORMAT,
    SchemaMismatch,
    customer_loads,
    load_csv_extracts,
    raw_table_ingest,
    read_extract,
)
from marketlens.sources.schemas import TABLES
from marketlens.sources.tables import read_table


def test_raw_ingest_round_trip(spark, data_root, scratch):
    out = raw_table_ingest(spark, f"{data_root}/sf0.001", output=f"{scratch}/typed").collect()
    assert len(out) == 10
    assert all(r.rows_read == r.rows_written and r.rows_read > 0 for r in out)


def test_raw_ingest_rejects_a_mismatched_file_and_writes_nothing(spark, scratch):
    folder = write_tables(f"{scratch}/src", EDGE)
    # Made-up broken extract: quantity stored as text.
    pq.write_table(
        pa.table({"order_item_id": [1], "order_id": [1], "product_id": [1], "quantity": ["3"], "price_per_unit": [1.5]}),
        f"{folder}/order_items.parquet",
    )
    with pytest.raises(SchemaMismatch):
        raw_table_ingest(spark, folder, output=f"{scratch}/typed")
    assert not os.path.exists(f"{scratch}/typed")


def test_omitted_address_gets_default_and_null_stays(spark, scratch):
    folder = write_tables(f"{scratch}/src", EDGE)
    csv_path = f"{scratch}/customers.csv"
    with open(csv_path, "w") as fh:
        fh.write("customer_id,first_name,last_name,state\n7,Di,Ng,East\n8,Ed,,West\n")
    omitted = read_extract(spark, csv_path, "customers", fmt="csv")
    rows = customer_loads(spark, omitted, read_table(spark, folder, "customers")).collect()
    omitted_rows = [r for r in rows if r.load == "omitted"]
    present = {r.customer_id: r.address for r in rows if r.load == "present"}
    assert {r.address for r in omitted_rows} == {"xxxx"}
    assert present[4] is None and present[1] == "xxxx"


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("06/01/22", "2022-01-06"),
        ("29/02/24", "2024-02-29"),
        ("31/02/24", None),
        ("00/13/23", None),
        ("2024-01-05", None),
        ("6/1/22", None),
        (" 06/01/22", None),
        ("06/01/22\n", None),
        ("n/a", None),
        ("", None),
        (None, None),
    ],
)
def test_day_first_dates(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "s STRING").select(day_first_date(F.col("s")).cast("string")).first()[0]
    assert got == expected


def test_snapshot_writes_clean_and_quarantine_tables(spark, data_root, scratch):
    out = f"{scratch}/snap"
    summary = {r.table_name: r for r in quality.validated_table_snapshot(spark, f"{data_root}/sf0.001", output=out).collect()}
    for name, row in summary.items():
        assert spark.read.parquet(f"{out}/clean/{name}").count() == row.rows_clean
        bad = spark.read.parquet(f"{out}/quarantine/{name}")
        assert bad.count() == row.distinct_rows - row.rows_clean
        assert bad.where(F.size("rules") == 0).count() == 0


def test_csv_extracts_keep_every_value_and_refuse_undeclared_columns(spark, scratch):
    # Made-up customers whose values are hard to carry in CSV.
    rows = [
        (1, "", None, " padded ", 'say "hi"'),
        (2, "a,b", "line\nbreak", "back\\slash", None),
        (3, "Zoë", '"', "#hash", "\\\""),
        (4, None, "cr\r\nlf", "tab\t", "NULL"),
    ]
    df = spark.createDataFrame(rows, TABLES["customers"].schema)
    df.select(*reversed(df.columns)).write.options(**CSV_FORMAT).csv(f"{scratch}/reordered")
    df.withColumn("nickname", F.lit("x")).write.options(**CSV_FORMAT).csv(f"{scratch}/extra")
    extracts = {"reordered": f"{scratch}/reordered", "extra": f"{scratch}/extra"}
    loaded = load_csv_extracts(spark, extracts, "customers", f"{scratch}/out")
    assert sorted(map(tuple, loaded.drop("extract").collect())) == rows
    refused = spark.read.parquet(f"{scratch}/out/refused").collect()
    assert [tuple(r) for r in refused] == [("extra", "nickname")]
