"""Later exports join a loaded warehouse; rejected rows can be repaired. All lines are made up."""

from loadstar.plans.campaign import offer_response_latency
from loadstar.plans.repair import quarantine_row_content
from loadstar.plans.warehouse_append import append_export, append_later_export, warehouse_table
from tests.builders import event_frame, export_frame

NEW_LINE = {"order_item_id": "2", "order_id": "11", "shipment_id": "101"}
TAKEN_NAME = {"order_item_id": "3", "order_id": "12", "shipment_id": "102", "carrier_id": "4"}


def test_new_rows_are_added_and_stored_keys_are_set_aside(spark, out_dir):
    export_frame(spark, [{}]).write.parquet(f"{out_dir}/export_lines.parquet")
    export_frame(spark, [{"quantity": "9"}, NEW_LINE, TAKEN_NAME]).write.parquet(f"{out_dir}/export_updates.parquet")
    target = f"{out_dir}/warehouse"
    report = append_later_export(spark, out_dir, target)
    expected = {  # extracted, conflicting, rejected, loaded, stored afterwards
        "warehouses": (1, 1, 0, 0, 1), "products": (1, 1, 0, 0, 1), "customers": (1, 1, 0, 0, 1),
        "carriers": (2, 1, 1, 0, 1), "orders": (3, 1, 0, 2, 3), "order_items": (3, 1, 0, 2, 3),
        "shipments": (3, 1, 1, 1, 2)}
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == expected
    again = append_export(spark, f"{out_dir}/export_updates.parquet", target)
    assert {r[0]: tuple(r)[1:] for r in again.collect()} == expected
    lines = warehouse_table(spark, target, "order_items").select("order_item_id", "quantity").collect()
    assert sorted(map(tuple, lines)) == [(1, 1), (2, 1), (3, 1)]


def test_rejected_rows_show_the_cells_they_came_from(spark, out_dir):
    export_frame(spark, [{}, NEW_LINE | {"order_date": "2025-02-30"}]).write.parquet(f"{out_dir}/export_lines.parquet")
    rows = quarantine_row_content(spark, out_dir).collect()
    assert {(r["table_name"], r["key_value"]) for r in rows} == {("orders", "11|"), ("order_items", "2")}
    dates = [(r["source_row"], r["column_value"], r["raw_value"]) for r in rows if r["column_name"] == "order_date"]
    assert dates == [(2, None, "2025-02-30")] * 2
    price = next(r for r in rows if r["column_name"] == "unit_price")
    assert (price["column_value"], price["raw_value"]) == ("10.00", "10.00")


def test_views_without_a_receipt_count_but_have_no_delay(spark, out_dir):
    events = [("offer received", 1, 5, 0), ("offer viewed", 1, 5, 6), ("offer viewed", 2, 5, 3)]
    event_frame(spark, events).write.parquet(f"{out_dir}/offer_events.parquet")
    row = offer_response_latency(spark, out_dir).first()
    assert (row["viewed_pairs"], row["avg_hours_to_view"], row["completed_pairs"]) == (2, 6.0, 0)
