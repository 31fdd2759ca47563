"""Stored tables stay whole when writes stop, exports follow each other and rows change partition."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from loadstar.plans import logistics
from loadstar.plans.warehouse_load import (
    OtherExportLoaded, load_warehouse, merge_versions, strict_load_logistics_warehouse, table_schema)
from loadstar.plans.warehouse_specs import WAREHOUSE_SPECS
from loadstar.sources.export import EXPORT_NAMES, read_export, type_problems
from loadstar.sources.tables import read_by_year, read_table, upsert_year_partitions, write_by_year, write_once
from tests.builders import export_frame


def test_leftover_task_output_is_not_counted(spark, out_dir):
    dead = f"{out_dir}/t/_temporary/0/task_202501010000000000000_0000_m_000000"
    spark.range(3).coalesce(1).write.parquet(dead)
    assert write_once(spark.range(4), f"{out_dir}/t")
    assert sorted(r[0] for r in spark.read.parquet(f"{out_dir}/t").collect()) == [0, 1, 2, 3]
    assert not write_once(spark.range(9), f"{out_dir}/t")


def test_another_export_is_refused_by_a_loaded_target(spark, data_dir, out_dir):
    load_warehouse(spark, f"{data_dir}/export_updates.parquet", out_dir)
    with pytest.raises(OtherExportLoaded):
        load_warehouse(spark, f"{data_dir}/export_lines.parquet", out_dir)


def test_refused_strict_load_writes_nothing(spark, data_dir, out_dir):
    target = f"{out_dir}/strict"
    report = strict_load_logistics_warehouse(spark, data_dir, target).collect()
    assert not any(row["written"] for row in report)
    assert not os.path.exists(target)


def test_a_row_that_leaves_its_partition_empty_appears_once(spark, out_dir):
    schema, path = table_schema("orders"), f"{out_dir}/orders"
    undated = spark.createDataFrame([(1, 1, 1, None, "Processing")], schema)
    write_by_year(undated, path, "order_date")
    dated = undated.withColumn("order_date", F.lit(datetime.date(2025, 3, 1)))
    for _ in range(2):
        upsert_year_partitions(spark, path, schema, dated, ["order_id"], "order_date")
    assert [r["order_date"] for r in read_by_year(spark, path, schema).collect()] == [datetime.date(2025, 3, 1)]


def test_each_update_takes_effect_once(spark, out_dir):
    base, rows = f"{out_dir}/base", "id long, n long"
    write_once(spark.createDataFrame([(1, 1), (2, 2)], rows), base)
    schema = read_table(spark, base).schema
    for n, versions in ((77, 1), (88, 2), (88, 2)):
        path = merge_versions(spark, f"{out_dir}/merged", base, spark.createDataFrame([(2, n)], rows), schema, ["id"])
        assert sorted(map(tuple, read_table(spark, path).collect())) == [(1, 1), (2, n)]
        assert len(os.listdir(f"{out_dir}/merged")) == versions


def test_quarantine_and_valid_rows_make_up_each_table(spark, data_dir, out_dir):
    rejected = {r[0]: r[1] for r in logistics.quarantine_export(spark, data_dir, f"{out_dir}/q").groupBy(
        "table_name").count().collect()}
    tables = logistics.split_tables(spark, data_dir)
    for name in WAREHOUSE_SPECS:
        valid = spark.read.parquet(f"{out_dir}/q/{name}").count()
        assert valid + rejected.get(name, 0) == tables[name].count()


def test_cells_that_end_in_a_newline_do_not_parse(spark):
    raw = export_frame(spark, [{"order_id": "123\n", "order_date": "2025-01-05\n", "quantity": "2\n"}])
    found = {(r["column_name"], r["problem"]) for r in type_problems(raw).collect()}
    assert {("order_id", "unparsable"), ("order_date", "unparsable"), ("quantity", "unparsable")} <= found


def test_csv_columns_are_found_by_name(spark, out_dir):
    raw = export_frame(spark, [{"order_item_id": str(k), "quantity": str(k + 1)} for k in range(5)]).toPandas()
    raw[list(reversed(EXPORT_NAMES))].to_csv(f"{out_dir}/turned.csv", index=False)
    got = read_export(spark, f"{out_dir}/turned.csv", fmt="csv").select("order_item_id", "quantity").collect()
    assert sorted(map(tuple, got)) == [(k, k + 1) for k in range(5)]
