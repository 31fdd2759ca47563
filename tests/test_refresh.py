"""A warehouse brought up to later exports. All lines are made up, but for the last test."""

import os

import pytest
from pyspark.sql import functions as F

from loadstar.operators.integrity import row_reasons
from loadstar.plans.logistics import split_tables
from loadstar.plans.warehouse_append import warehouse_table
from loadstar.plans.warehouse_refresh import current_version, refresh, refresh_warehouse
from loadstar.plans.warehouse_specs import WAREHOUSE_SPECS
from loadstar.sources.tables import committed_folders
from loadstar.specs import load_order
from tests.builders import export_frame

WAITING = {"order_item_id": "2", "order_id": "11", "shipment_id": "101", "customer_id": "8", "customer_name": None}


def changes(frame):
    return {(r["table_name"], r["id"]): (r["action"], r["changed_columns"]) for r in frame.collect()}


def test_good_rows_outlive_bad_updates_and_waiting_rows_enter(spark, out_dir):
    export_frame(spark, [{}, WAITING]).write.parquet(f"{out_dir}/export_lines.parquet")
    named = WAITING | {"order_item_id": "3", "order_id": "12", "shipment_id": "102", "customer_name": "Kojo Addo"}
    export_frame(spark, [{"quantity": "0", "unit_price": "12.00"}, named | {"unit_price": "12.00"}]).write.parquet(
        f"{out_dir}/export_updates.parquet")
    target = f"{out_dir}/warehouse"
    expected = {("products", 5): ("changed", ["unit_price"])} | {key: ("added", []) for key in (
        ("customers", 8), ("orders", 11), ("orders", 12), ("order_items", 2), ("order_items", 3), ("shipments", 102))}
    assert changes(refresh_warehouse(spark, out_dir, target)) == expected
    assert changes(refresh(spark, target, f"{out_dir}/export_updates.parquet")) == expected
    assert len(committed_folders(spark, f"{target}/_changes")) == 1

    export_frame(spark, [{"quantity": "4", "order_date": "2024-12-30", "unit_price": "12.00"}]).write.parquet(f"{out_dir}/third.parquet")
    assert changes(refresh(spark, target, f"{out_dir}/third.parquet")) == {
        ("orders", 10): ("changed", ["order_date"]), ("order_items", 1): ("changed", ["order_date", "quantity", "unit_price"])}
    lines = warehouse_table(spark, current_version(spark, target), "order_items").select("order_item_id", "quantity").collect()
    assert sorted(map(tuple, lines)) == [(1, 4), (2, 1), (3, 1)]


def plain_refresh(versions, keep_old):
    """The warehouse from versions per table, newest first; ``keep_old``: from the oldest alone."""
    settled = {}
    for name in load_order(WAREHOUSE_SPECS):
        spec, rows = WAREHOUSE_SPECS[name], {}
        parents = [(fk.columns, {tuple(p[c] for c in fk.parent_columns) for p in settled[fk.parent].values()})
                   for fk in spec.foreign_keys if fk.severity == "error"]
        for version in versions[name][-1:] if keep_old else versions[name]:
            for row in version:
                found = all(None in (key := tuple(row[c] for c in columns)) or key in known for columns, known in parents)
                if row["valid"] and found:
                    rows.setdefault(row[spec.entity_key[0]], row)
        for unique in spec.unique:
            first = {}
            for number in sorted(rows):
                first.setdefault(tuple(rows[number][c] for c in unique), number)
            rows = {k: row for k, row in rows.items() if first[tuple(row[c] for c in unique)] == k}
        settled[name] = rows
    return settled


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_equals_a_plain_refresh(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    exports = [split_tables(spark, folder, table) for table in ("export_updates", "export_lines")]
    versions = {name: [[row.asDict() for row in export[name].withColumn("valid", F.size(F.array_compact(
        row_reasons(export[name], spec))) == 0).collect()] for export in exports] for name, spec in WAREHOUSE_SPECS.items()}
    old, new = plain_refresh(versions, True), plain_refresh(versions, False)
    expected = {}
    for name, spec in WAREHOUSE_SPECS.items():
        for key in old[name].keys() | new[name].keys():
            was, now = old[name].get(key), new[name].get(key)
            differing = sorted(c for c in spec.columns if was and now and was[c] != now[c])
            if differing or not (was and now):
                expected[name, key] = ("changed" if was and now else "removed" if was else "added", differing)
    assert expected and changes(refresh_warehouse(spark, folder)) == expected
