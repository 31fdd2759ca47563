"""Jobs without an exact statement: sketches against exact answers, ids, strict loads."""

import os

from pyspark.sql import functions as F

from loadstar.plans import campaign, campaign_jobs, logistics
from loadstar.plans.warehouse_load import LoadRefused, load_warehouse, strict_load_logistics_warehouse
from tests.builders import export_frame


def test_approx_distinct_viewers_within_five_percent(spark, data_dir):
    approx = {r[0]: r[1] for r in campaign.approx_distinct_viewers_per_offer(spark, data_dir).collect()}
    exact = {r[0]: r[1] for r in spark.read.parquet(f"{data_dir}/offer_events.parquet")
             .filter((F.col("event_type") == "offer viewed") & F.col("offer_id").isNotNull())
             .groupBy("offer_id").agg(F.count_distinct("customer_id")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_customers_per_warehouse_month(spark, data_dir):
    rows = logistics.approx_distinct_customers_per_warehouse_month(spark, data_dir).collect()
    orders = logistics.split_tables(spark, data_dir)["orders"]
    exact = {(r[0], r[1]): (r[2], r[3]) for r in orders.groupBy(
        "warehouse_id", F.trunc("order_date", "month")).agg(F.count(F.lit(1)), F.count_distinct("customer_id")).collect()}
    assert len(rows) == len(exact)
    for r in rows:
        n, d = exact[(r["warehouse_id"], r["order_month"])]
        assert r["orders"] == n and abs(r["approx_customers"] - d) <= 0.05 * d


def test_delay_quantiles_are_present_values_at_the_right_rank(spark, data_dir):
    rows = logistics.approx_delivery_delay_quantiles(spark, data_dir).collect()
    shipments = logistics.split_tables(spark, data_dir)["shipments"].filter(
        F.col("actual_delivery_date").isNotNull() & F.col("expected_delivery_date").isNotNull())
    delays = {}
    for r in shipments.select("carrier_id", F.datediff("actual_delivery_date", "expected_delivery_date")).collect():
        delays.setdefault(r[0], []).append(r[1])
    for r in rows:
        values = sorted(delays[r["carrier_id"]])
        n = len(values)
        assert r["arrived"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(rank - q * n) <= slack + 1 for rank in ranks)


def test_event_ids_cover_distinct_events(spark, data_dir):
    numbered = campaign_jobs.assign_event_ids(spark, data_dir)
    ids = sorted(r[0] for r in numbered.select("surrogate_id").collect())
    distinct = spark.read.parquet(f"{data_dir}/offer_events.parquet").distinct().count()
    assert ids == list(range(1, distinct + 1))


def test_strict_load_refuses_dirty_export(spark, data_dir, out_dir):
    rows = strict_load_logistics_warehouse(spark, data_dir, f"{out_dir}/w").collect()
    assert not any(r["written"] for r in rows) and sum(r["violations"] for r in rows) > 0
    assert not os.path.exists(f"{out_dir}/w/orders")


def test_strict_load_writes_clean_export(spark, out_dir):
    export = export_frame(spark, [{"order_item_id": "1"}, {"order_item_id": "2", "quantity": "2",
                                                           "line_total": "20.00"}])
    path = f"{out_dir}/export.parquet"
    export.write.parquet(path)
    report = {r["table_name"]: r for r in load_warehouse(spark, path, f"{out_dir}/w", strict=True).collect()}
    assert report["order_items"]["loaded_rows"] == 2 and report["orders"]["loaded_rows"] == 1
    dirty = export_frame(spark, [{"order_item_id": "1", "quantity": "0"}])
    dirty.write.parquet(f"{out_dir}/dirty.parquet")
    try:
        load_warehouse(spark, f"{out_dir}/dirty.parquet", f"{out_dir}/w2", strict=True)
        raise AssertionError("expected a refused load")
    except LoadRefused as refused:
        assert refused.violations["order_items"] == 1
    assert not os.path.exists(f"{out_dir}/w2/orders")


def test_export_profile_agrees_with_the_single_reports(spark, data_dir):
    from loadstar.plans.warehouse_load import export_profile
    figures = dict(tuple(r) for r in export_profile(spark, data_dir).collect())
    assert figures["rows"] == str(logistics.export_shape(spark, data_dir).first()["row_count"])
    assert figures["duplicate_rows"] == str(logistics.count_duplicate_rows(spark, data_dir).first()[0])
    share = logistics.missing_percentage(spark, data_dir).first()
    assert figures["missing_cells"] == str(share["missing_cells"])
    assert figures["missing_pct"] == str(share["missing_pct"])
    nulls = {r[0]: r[1] for r in logistics.export_null_counts(spark, data_dir).collect()}
    assert {k[len("nulls:"):]: int(v) for k, v in figures.items() if k.startswith("nulls:")} == nulls
