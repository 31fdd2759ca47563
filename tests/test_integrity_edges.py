"""Planted faults: each is found by its rule and nothing else is reported."""

from pyspark.sql import functions as F

from loadstar.operators import integrity
from loadstar.operators.integrity import restrict_delete
from loadstar.plans.campaign import orphan_events_of
from loadstar.plans.logistics import clean, split
from loadstar.plans.warehouse_specs import WAREHOUSE_SPECS
from loadstar.sources.export import type_export, type_problems
from tests.builders import MEMBER_SCHEMA, OFFER_SCHEMA, event_frame, export_frame

FAULTS = [
    {"order_item_id": "1"},
    {"order_item_id": "2", "order_id": "11", "customer_id": "8", "customer_country": None},
    {"order_item_id": "3", "order_id": "12", "carrier_id": "4", "shipment_id": "102"},
    {"order_item_id": "4", "order_id": "13", "quantity": "0", "order_status": "completed",
     "shipment_id": "103", "shipping_cost": "-0.01"},
    {"order_item_id": "5", "order_id": "14", "product_id": "6", "unit_price": "-1.00", "shipment_id": "104"},
    {"order_item_id": "6", "order_id": "10", "order_date": "2025-01-06"},
    {"order_item_id": "7", "order_id": "15", "warehouse_id": "2", "warehouse_name": "W" * 151,
     "shipment_id": "105"},
]


def tables_of(spark, lines):
    return split(clean(type_export(export_frame(spark, lines))))


def test_not_null_finds_country_without_default(spark):
    tables = tables_of(spark, FAULTS)
    found = [tuple(r) for n, s in WAREHOUSE_SPECS.items()
             for r in integrity.not_null_violations(tables[n], s).collect()]
    assert found == [("customers", "8", "customer_country")]


def test_unique_carrier_name(spark):
    tables = tables_of(spark, FAULTS)
    found = [tuple(r) for n, s in WAREHOUSE_SPECS.items()
             for r in integrity.duplicate_keys(tables[n], s).collect()]
    assert found == [("carriers", "carrier_name", "Swift Haulage", 2)]


def test_value_rules(spark):
    tables = tables_of(spark, FAULTS)
    found = sorted(tuple(r) for n, s in WAREHOUSE_SPECS.items()
                   for r in integrity.rule_violations(tables[n], s).collect())
    assert found == [("order_items", "quantity_positive", "4", "0"),
                     ("orders", "order_status_allowed", "13|2025-01-05", "completed"),
                     ("products", "unit_price_non_negative", "6", "-1.00"),
                     ("shipments", "shipping_cost_non_negative", "103|2025-01-06", "-0.01")]


def test_orphans_on_composite_key_and_warning(spark):
    lines = FAULTS + [{"order_item_id": "8", "order_id": "16", "shipment_id": "106"}]
    tables = tables_of(spark, lines)
    # A shipment for an order that is not in the orders table.
    tables["orders"] = tables["orders"].filter(F.col("order_id") != 16)
    found = sorted(tuple(r) for n, s in WAREHOUSE_SPECS.items()
                   for r in integrity.orphan_rows(tables[n], s, tables).collect())
    assert found == [("order_items", "order_id,order_date", "6", "error"),
                     ("order_items", "order_id,order_date", "8", "error"),
                     ("shipments", "order_id", "106|2025-01-06", "warning")]


def test_type_problems(spark):
    raw = export_frame(spark, [{"warehouse_name": "W" * 151, "unit_price": "100000000.00",
                                "order_date": "2024-02-30", "quantity": "abc", "email": "N/A"}])
    found = sorted((r["column_name"], r["problem"]) for r in type_problems(raw).collect())
    assert found == [("order_date", "unparsable"), ("quantity", "unparsable"),
                     ("unit_price", "out_of_range"), ("warehouse_name", "too_long")]


def test_cascade_rejects_children_of_rejected_parents(spark):
    tables = tables_of(spark, FAULTS)
    judged = integrity.cascade(tables, WAREHOUSE_SPECS)
    rejected = {(r["table_name"], r["key_value"]): r["reasons"]
                for r in integrity.rejected_rows(judged, WAREHOUSE_SPECS).collect()}
    assert rejected[("customers", "8")] == ["not_null:customer_country"]
    assert rejected[("orders", "11|2025-01-05")] == ["fk:customer_id"]
    assert rejected[("order_items", "2")] == ["fk:order_id,order_date"]
    assert rejected[("warehouses", "2")] == ["too_long:warehouse_name"]
    assert rejected[("orders", "15|2025-01-05")] == ["fk:warehouse_id"]
    assert rejected[("carriers", "4")] == ["unique:carrier_name"]
    assert ("shipments", "102|2025-01-06") in rejected
    # Valid plus rejected rows equal each table's rows.
    for name, df in judged.items():
        assert df.count() == tables[name].count()
    quarantined = integrity.rejected_rows(integrity.quarantine(tables, WAREHOUSE_SPECS), WAREHOUSE_SPECS)
    assert ("orders", "11|2025-01-05") not in {(r[0], r[1]) for r in quarantined.collect()}


def test_orphan_events_and_null_offer(spark):
    events = event_frame(spark, [("offer received", 1, 99, 0), ("transaction", 1, None, 3),
                                 ("transaction", 5, None, 4)])
    members = spark.createDataFrame([(1, 30, 50000)], MEMBER_SCHEMA)
    offers = spark.createDataFrame([(1, "bogo", 5, 5, 48)], OFFER_SCHEMA)
    found = sorted(tuple(r) for r in orphan_events_of(events, members, offers).collect())
    assert found == [(1, "offer", 99), (3, "customer", 5)]


def test_restricted_delete_is_all_or_nothing(spark):
    members = spark.createDataFrame([(1, 118, None), (2, 118, None), (3, 40, 50000)], MEMBER_SCHEMA)
    with_events = event_frame(spark, [("transaction", 2, None, 1)])
    status = dict(tuple(r) for r in restrict_delete(members, "customer_id", F.col("age") == 118,
                                                    [(with_events, "customer_id")])
                  .select("customer_id", "status").collect())
    assert status == {1: "kept", 2: "blocked", 3: "kept"}
    no_events = event_frame(spark, [("transaction", 3, None, 1)])
    status = dict(tuple(r) for r in restrict_delete(members, "customer_id", F.col("age") == 118,
                                                    [(no_events, "customer_id")])
                  .select("customer_id", "status").collect())
    assert status == {1: "deleted", 2: "deleted", 3: "kept"}
