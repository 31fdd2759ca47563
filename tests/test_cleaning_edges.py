"""Cleaning and splitting on hand-built export rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from loadstar.functions.keys import row_digest
from loadstar.operators.profiling import count_duplicates, missing_share
from loadstar.plans.logistics import clean, split
from loadstar.plans.warehouse_load import export_identity, export_totals, profile_figures
from loadstar.sources.export import EXPORT_NAMES, type_export
from tests.builders import export_frame

LINES = [
    {"order_item_id": "1", "customer_city": " ACCRA ", "email": None, "unit_price": "10.00"},
    {"order_item_id": "1", "customer_city": " ACCRA ", "email": None, "unit_price": "10.00"},
    {"order_item_id": "1", "customer_city": "ACCRA", "email": None, "unit_price": "10.00"},
    {"order_item_id": "2", "customer_city": "accra", "email": "a@example.com", "unit_price": "12.00",
     "line_total": "12.00"},
    {"order_item_id": "3", "customer_id": "8", "customer_city": "sekondi-TAKORADI", "email": " ",
     "product_id": "6", "unit_price": "1.005", "line_total": "1.01"},
]


def test_copies_missing_share_and_split(spark):
    typed = type_export(export_frame(spark, LINES))
    assert count_duplicates(typed, EXPORT_NAMES).first()["duplicate_rows"] == 1
    share = missing_share(typed, EXPORT_NAMES).first()
    assert share["missing_cells"] == 3
    assert share["missing_pct"] == Decimal("60.00")
    cleaned = clean(typed)
    assert cleaned.count() == 4
    tables = split(cleaned)
    customers = {r["customer_id"]: (r["customer_city"], r["email"]) for r in tables["customers"].collect()}
    assert customers == {7: ("Accra", "Not Given"), 8: ("Sekondi-Takoradi", "")}
    products = {r["product_id"]: r["unit_price"] for r in tables["products"].collect()}
    assert products == {5: Decimal("10.00"), 6: Decimal("1.01")}
    lines = {r["order_item_id"]: r["unit_price"] for r in tables["order_items"].collect()}
    assert lines == {1: Decimal("10.00"), 2: Decimal("12.00"), 3: Decimal("1.01")}


def test_null_tokens_and_unparsable_cells(spark):
    typed = type_export(export_frame(spark, [
        {"email": "N/A", "customer_region": "NA", "quantity": "2.0", "order_date": "2025-02-30",
         "ship_date": "06/01/2025", "unit_price": "1,250.00", "shipping_cost": "100000000.00",
         "order_id": "12345678901234"},
        {"email": "", "quantity": "2.5", "unit_price": "-3.10", "actual_delivery_date": "NA"},
    ])).orderBy("source_row").collect()
    first, second = typed
    assert first["email"] is None and first["customer_region"] is None
    assert first["quantity"] == 2 and first["order_id"] == 12345678901234
    assert first["order_date"] is None and first["ship_date"] is None
    assert first["unit_price"] is None and first["shipping_cost"] is None
    assert second["email"] is None and second["quantity"] == 3
    assert second["unit_price"] == Decimal("-3.10") and second["actual_delivery_date"] is None


def test_first_line_wins_whole_row_with_nulls(spark):
    typed = type_export(export_frame(spark, [
        {"order_item_id": "1", "customer_region": None},
        {"order_item_id": "2", "customer_region": "Ashanti", "customer_name": "Other Name"},
    ]))
    customers = split(clean(typed))["customers"].collect()
    assert len(customers) == 1
    assert customers[0]["customer_region"] is None
    assert customers[0]["customer_name"] == "Ama Mensah"


def test_null_keys_form_one_group(spark):
    typed = type_export(export_frame(spark, [
        {"order_item_id": "1", "shipment_id": ""},
        {"order_item_id": "2", "shipment_id": "", "shipping_cost": "9.00"},
        {"order_item_id": "3", "shipment_id": "101"},
    ]))
    shipments = split(clean(typed))["shipments"].orderBy(F.col("shipment_id").asc_nulls_first()).collect()
    assert [r["shipment_id"] for r in shipments] == [None, 101]
    assert shipments[0]["shipping_cost"] == Decimal("5.00")


def test_conform_casts_rounds_and_defaults_absent_columns_only(spark):
    from decimal import Decimal as D

    from loadstar.operators.cleaning import conform
    from loadstar.plans.warehouse_load import table_schema
    from loadstar.plans.warehouse_specs import CUSTOMERS, PRODUCTS
    customers = spark.createDataFrame([("7", "Ama", None, "Accra", None)],
                                      "customer_id string, customer_name string, email string, "
                                      "customer_city string, customer_region string")
    row = conform(customers, table_schema("customers"), CUSTOMERS.defaults).first()
    assert row["customer_id"] == 7 and row["customer_country"] == "Ghana"
    with_null = customers.withColumn("customer_country", F.lit(None).cast("string"))
    assert conform(with_null, table_schema("customers"), CUSTOMERS.defaults).first()["customer_country"] is None
    products = spark.createDataFrame([("5", "Pot", "Kitchen", "1.005"), ("x", "Pan", "Kitchen", "1e99")],
                                     "product_id string, product_name string, category string, unit_price string")
    rows = conform(products, table_schema("products"), PRODUCTS.defaults).collect()
    assert rows[0]["unit_price"] == D("1.01") and rows[1]["product_id"] is None and rows[1]["unit_price"] is None


def test_create_table_statement_declares_keys_checks_and_defaults():
    from loadstar.plans.warehouse_load import table_schema
    from loadstar.plans.warehouse_specs import CARRIERS, CUSTOMERS, ORDER_ITEMS, SHIPMENTS
    from loadstar.sources.jdbc import create_table_statement
    items = create_table_statement(ORDER_ITEMS, table_schema("order_items"))
    assert "PRIMARY KEY (order_item_id)" in items
    assert "FOREIGN KEY (order_id, order_date) REFERENCES orders (order_id, order_date)" in items
    assert "CONSTRAINT quantity_positive CHECK (quantity > 0)" in items
    assert "unit_price DECIMAL(10,2) NOT NULL" in items
    shipments = create_table_statement(SHIPMENTS, table_schema("shipments"))
    assert "REFERENCES orders" not in shipments and "actual_delivery_date DATE," in shipments
    assert "CHECK (delivery_status IN ('Delivered', 'In Transit', 'Delayed', 'Cancelled'))" in shipments
    assert "UNIQUE (carrier_name)" in create_table_statement(CARRIERS, table_schema("carriers"))
    customers = create_table_statement(CUSTOMERS, table_schema("customers"))
    assert "customer_country VARCHAR(50) DEFAULT 'Ghana' NOT NULL" in customers
    assert "email VARCHAR(255)," in customers


def test_digests_are_two_numbers_that_tell_nulls_apart(spark):
    rows = spark.createDataFrame([(None, "a"), ("a", None), ("", "a"), ("a", ""), (None, None), ("", ""), (None, "a")], "x string, y string")
    digests = rows.select(row_digest(["x", "y"]).alias("d"))
    assert [field.dataType.typeName() for field in digests.schema["d"].dataType] == ["long", "long"]
    assert digests.distinct().count() == 6


def test_profile_is_the_same_from_totals_at_hand(spark):
    typed = type_export(export_frame(spark, LINES))
    totals = export_totals(typed)
    assert sorted(profile_figures(typed, totals).collect()) == sorted(profile_figures(typed).collect())
    assert totals.select("rows", "fingerprint").first() == export_identity(typed).first()
