"""Price periods, misspelt cities, released and repaired rows. All lines are made up."""

import datetime
import random

import pytest
from pyspark.sql import DataFrameReader

from loadstar.operators.spelling import corrected
from loadstar.plans import history, warehouse_release
from loadstar.plans.logistics import split_tables
from loadstar.plans.warehouse_append import append_export, warehouse_table
from loadstar.plans.warehouse_load import load_warehouse
from tests.builders import export_frame


def test_prices_are_found_for_any_day(spark):
    draw, start = random.Random(1), datetime.date(2025, 1, 1)
    lines = [(draw.randint(1, 3), start + datetime.timedelta(draw.randint(0, 40)), draw.choice([1.0, 2.0, 3.0])) for _ in range(150)]
    frame = spark.createDataFrame(lines + [(None, start, 1.0), (1, None, 1.0), (1, start, None), (1, start, -1.0)],
                                  "product_id long, order_date date, unit_price double")
    periods = history.price_periods(frame)
    assert sum(r["order_lines"] for r in periods.collect()) == len(lines)
    days = [(p, start + datetime.timedelta(k)) for p in (1, 2, 3, 4) for k in range(-3, 50)]
    asked = spark.createDataFrame([*days, (1, None), (None, start)], "product_id long, day date")
    got = {(r["product_id"], r["day"]): r["listed_price"] for r in history.price_on(periods, asked, "day").collect()}

    def price(product, day):
        own = [line for line in lines if line[0] == product]
        if not own:
            return None
        at = max([d for _, d, _ in own if d <= day], default=min(d for _, d, _ in own))
        prices = [p for _, d, p in own if d == at]
        return min(prices, key=lambda p: (-prices.count(p), p))

    assert got == {(p, d): price(p, d) for p, d in days} | {(1, None): None, (None, start): None}


def test_misspellings_are_followed_to_the_city_meant(spark):
    counts = {"Kumasi": 9000, "Kumsai": 400, "Kumsay": 20, "Kumasii": 1, "Accra": 50, "Acra": 1, "Tema": 800, "Tame": 1,
              "Tamale": 8000, "Tamalé": 400, "": 9, "Ho": 900, "Hoe": 1}
    frame = spark.createDataFrame(list(counts.items()), "city string, n long")
    got = {r["city"]: r["corrected"] for r in corrected(frame, "city", "n").collect()}
    meant = {"Kumsai": "Kumasi", "Kumsay": "Kumasi", "Kumasii": "Kumasi", "Tamalé": "Tamale"}
    assert got == {city: meant.get(city, city) for city in counts}


def test_rows_are_released_once_their_parents_come(spark, out_dir):
    # Order 11 lacks its customer at first, so its line and that line's reason cascade; order 12 has a bad status as well.
    lost = {"order_item_id": "2", "order_id": "11", "customer_id": "8", "customer_name": None, "shipment_id": "101"}
    bad = {"order_item_id": "3", "order_id": "12", "customer_id": "8", "customer_name": None, "shipment_id": "102", "order_status": "Lost"}
    export_frame(spark, [{}, lost, bad]).write.parquet(f"{out_dir}/first.parquet")
    come = {"order_item_id": "4", "order_id": "13", "shipment_id": "103", "customer_id": "8"}
    export_frame(spark, [come]).write.parquet(f"{out_dir}/later.parquet")
    target = f"{out_dir}/warehouse"
    load_warehouse(spark, f"{out_dir}/first.parquet", target)
    assert warehouse_release.release_rows(spark, target).count() == 0
    append_export(spark, f"{out_dir}/later.parquet", target)
    released = warehouse_release.release_rows(spark, target).select("table_name", "key_value", "reasons").collect()
    assert sorted(map(tuple, released)) == [("order_items", "2", ["fk:order_id,order_date"]), ("orders", "11|2025-01-05", ["fk:customer_id"])]
    stored = {name: sorted(r[0] for r in warehouse_table(spark, target, name).select(key).collect())
              for name, key in (("orders", "order_id"), ("order_items", "order_item_id"), ("customers", "customer_id"))}
    assert stored == {"orders": [10, 11, 13], "order_items": [1, 2, 4], "customers": [7, 8]}
    left = {(r["table_name"], r["key_value"]) for r in warehouse_release.set_aside_rows(spark, target).collect()}
    assert ("orders", "11|2025-01-05") not in left and ("orders", "12|2025-01-05") in left
    assert warehouse_release.release_rows(spark, target).count() == 0


def test_repaired_lines_are_added_once(spark, out_dir):
    day = {"order_id": "10", "shipment_id": "100"}
    export_frame(spark, [day, day | {"order_item_id": "2", "unit_price": "n/a"}, day | {
        "order_item_id": "3", "unit_price": None, "quantity": "0"}]).write.parquet(f"{out_dir}/export_lines.parquet")
    for _ in range(2):
        rows = warehouse_release.repair_missing_prices(spark, out_dir, f"{out_dir}/w").collect()
        assert sorted((r["order_item_id"], float(r["unit_price"]), r["loadable"]) for r in rows) == [(2, 10.0, True), (3, 10.0, False)]
        stored = warehouse_table(spark, f"{out_dir}/w", "order_items").select("order_item_id").collect()
        assert sorted(r[0] for r in stored) == [1, 2]


def test_prices_are_repaired_without_reading_the_export_again(spark, data_dir, out_dir, monkeypatch):
    read, read_paths = DataFrameReader.parquet, []

    def parquet(reader, *paths, **options):
        read_paths.extend(paths)
        return read(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet)
    warehouse_release.repair_missing_prices(spark, data_dir, f"{out_dir}/w")
    assert [path.rpartition("/")[2] for path in read_paths].count("export_lines.parquet") == 1
    lines = warehouse_release.extracted_rows(spark, f"{out_dir}/w", "order_items")
    expected = split_tables(spark, data_dir, names=["order_items"])["order_items"]
    assert lines.exceptAll(expected).count() == expected.exceptAll(lines).count() == 0 < lines.count()
