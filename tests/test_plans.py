"""Plan shapes: pruned partition reads, no nested-loop joins, no Python in the hot path."""

import datetime
import re

import pytest

from loadstar.plans import campaign, history, logistics, warehouse_load
from loadstar.plans.warehouse_load import table_schema
from loadstar.sources.export import read_export_raw, type_export, type_problems
from loadstar.sources.tables import read_date_range, write_by_year


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_read_prunes_partitions(spark, data_dir, out_dir):
    path = f"{out_dir}/orders"
    write_by_year(logistics.split_tables(spark, data_dir)["orders"], path, "order_date")
    df = read_date_range(spark, path, table_schema("orders"), "order_date",
                         datetime.date(2025, 1, 1), datetime.date(2026, 1, 1))
    assert re.search(r"PartitionFilters: \[[^\]]*\(year_partition#\d+ = 2025\)", physical(df))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(order_date,2025-01-01\)", physical(df))
    wide = read_date_range(spark, path, table_schema("orders"), "order_date",
                           datetime.date(2023, 6, 1), datetime.date(2024, 2, 1))
    assert re.search(r"year_partition#\d+ IN \(2024,default\)", physical(wide))


@pytest.mark.parametrize("job", [campaign.informational_influence, campaign.influence_window_pairs,
                                 campaign.influence_by_age_group])
def test_window_joins_are_equi_joins(spark, data_dir, job):
    plan = physical(job(spark, data_dir))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [campaign.offer_summary, logistics.clean_export, logistics.cascade_quarantine,
                                 logistics.type_violations, campaign.member_activity_summary])
def test_no_python_evaluation(spark, data_dir, job):
    plan = physical(job(spark, data_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = physical(campaign.event_type_counts(spark, data_dir))
    assert "ReadSchema: struct<event_id:bigint,event_type:string>" in plan


def test_small_catalog_is_broadcast_without_a_hint(spark, data_dir):
    plan = physical(campaign.informational_influence(spark, data_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_first_row_per_key_trims_before_the_shuffle(spark, data_dir):
    plan = physical(logistics.extract_customers(spark, data_dir))
    assert re.search(r"WindowGroupLimit \[customer_id#\d+L\], \[source_row#\d+L ASC NULLS FIRST\], "
                     r"row_number\(\), 1, Partial", plan)
    assert re.search(r"WindowGroupLimit \[customer_id#\d+L\].*Final", plan)


def test_copy_removal_combines_map_side(spark, data_dir):
    plan = physical(logistics.drop_duplicate_export_rows(spark, data_dir))
    assert plan.count("HashAggregate") >= 2


def test_typing_compiles_to_methods_that_the_jvm_optimises(spark, data_dir):
    raw = read_export_raw(spark, f"{data_dir}/export_lines.parquet")
    for df in (type_export(raw), type_problems(raw)):
        code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(df._jdf.queryExecution().executedPlan())
        assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


@pytest.mark.parametrize("job", [logistics.count_duplicate_rows, warehouse_load.export_profile])
def test_whole_rows_are_grouped_by_digest(spark, data_dir, job):
    groups = re.findall(r"hashpartitioning\((\w+)#", physical(job(spark, data_dir)))
    assert set(groups) == {"digest"}


def test_cities_are_counted_without_moving_whole_rows(spark, data_dir):
    plan = physical(history.city_counts(logistics.typed_export(spark, data_dir)))
    assert "hashpartitioning(digest#" in plan and "hashpartitioning(order_item_id#" not in plan


def test_event_reports_use_hash_aggregates_only(spark, data_dir):
    for report in (campaign.offer_summary, campaign.event_type_counts, campaign.member_activity_summary):
        assert "SortAggregate" not in physical(report(spark, data_dir))


def test_only_the_lines_that_a_split_keeps_are_cleaned(spark, data_dir):
    plan = logistics.split_tables(spark, data_dir)["customers"]._jdf.queryExecution().optimizedPlan().toString()
    cleaning, picking = plan.index("trim("), plan.index("Window ")
    assert cleaning < picking and "trim(" not in plan[picking:]  # a plan lists its last step first
