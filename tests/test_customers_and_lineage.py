"""Customer reports, purchases around offer views and the fate of export rows. All customers and lines are made up."""

import os
import random

import pytest

from loadstar.operators.scores import add_rank_scores
from loadstar.plans import customers, lineage, offer_lift
from loadstar.plans.logistics import extract_customers
from tests.builders import export_frame

JOBS = {
    "customer_retention": customers.customer_retention, "customer_value_scores": customers.customer_value_scores,
    "trace_export_rows": lineage.trace_export_rows, "offer_purchase_lift": offer_lift.offer_purchase_lift}
CUSTOMER = "customer_id long, customer_name string, email string, customer_city string"


def plain_groups(rows):
    """Merges groups one shared value at a time."""
    group, holder = {row[0]: row[0] for row in rows if row[0] is not None}, {}
    for number, name, email, city in rows:
        for value in ((email or "").lower(), ((name or "").lower(), (city or "").lower())):
            if number is None or value in ("", "not given") or "" in value and isinstance(value, tuple):
                continue
            a, b = group[number], group[holder.setdefault(value, number)]
            if a != b:
                group = {k: min(a, b) if v in (a, b) else v for k, v in group.items()}
    members = list(group.values())
    return {(k, v, members.count(v)) for k, v in group.items() if members.count(v) > 1}


def test_customers_are_grouped_through_chains_of_any_length(spark):
    order = random.Random(3).sample(range(1, 61), 60)
    chain = [(k, f"N{i // 2}", f"M{(i + 1) // 2}@x.example", "Ho") for i, k in enumerate(order)]
    crowd = [(k, f"Crowd {k}", "SHARED@x.example" if k % 2 else "shared@X.example", "Wa") for k in range(100, 400)]
    odd = [(500, None, "Not Given", "Wa"), (501, "", "", ""), (502, "", "Not Given", ""), (503, "Édith", None, "Ho"),
           (504, "ÉDITH", None, "hO"), (None, "N1", "M1@x.example", "Ho")]
    rows = chain + crowd + odd
    found = customers.double_registrations(spark.createDataFrame(rows, CUSTOMER).repartition(5)).collect()
    assert {tuple(row) for row in found} == plain_groups(rows) and len(found) == 362
    assert customers.double_registrations(spark.createDataFrame([], CUSTOMER)).collect() == []


def test_customers_of_an_export(spark, data_dir):
    rows = [(r["customer_id"], r["customer_name"], r["email"], r["customer_city"]) for r in extract_customers(spark, data_dir).collect()]
    assert {tuple(row) for row in customers.duplicate_customers(spark, data_dir).collect()} == plain_groups(rows)


def test_scores_of_few_rows_and_ties(spark):
    for values in ([], [None], [4], [1, 1, None], [3, 1, 2, 2, 2, None, 9]):
        rows = add_rank_scores(spark.createDataFrame([(v,) for v in values], "v int"), {"score": "v"}).collect()
        lower = [sum((-1 if w is None else w) < (-1 if r["v"] is None else r["v"]) for w in values) for r in rows]
        assert [r["score"] for r in rows] == [1 + 5 * n // len(values) for n in lower]


def test_each_row_is_copied_repeated_rejected_or_loaded(spark, out_dir):
    export_frame(spark, [{}, {}, {"quantity": "2"}, {"order_item_id": "2", "quantity": "0"}, {"order_item_id": None},
                         {"order_item_id": None, "quantity": "3"}]).write.parquet(f"{out_dir}/export_lines.parquet")
    rows = {r[0]: tuple(r)[1:] for r in lineage.trace_export_rows(spark, out_dir).collect()}
    assert rows == {1: ("loaded", 1, []), 2: ("copy", 1, []), 3: ("repeat", 1, []), 4: ("rejected", 4, ["quantity_positive"]),
                    5: ("rejected", 5, ["not_null:order_item_id"]), 6: ("repeat", 5, [])}
