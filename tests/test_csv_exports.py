"""CSV exports: records that span lines and files that order their columns differently. All cells are made up."""

import csv

import pytest

from loadstar.sources.export import EXPORT_NAMES, read_csv_raw, read_export
from tests.builders import BASE_LINE

CELLS = ['plain', ' a, b ', 'line\nbreak', 'two\r\nlines', 'say "hi"', '\\', 'ends with \\', '"', '\n', ',', "é ɛ 😀"]


def write(path, columns, rows, ending="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        out = csv.writer(file, lineterminator=ending)
        out.writerow(columns)
        out.writerows([row.get(c, "new") for c in columns] for row in rows)


def test_cells_come_back_unchanged_whatever_the_order_of_columns(spark, out_dir):
    rows = [BASE_LINE | {"order_item_id": str(k), "customer_name": cell} for k, cell in enumerate(CELLS)]
    write(f"{out_dir}/a.csv", EXPORT_NAMES, rows)
    turned = [c for c in reversed(EXPORT_NAMES) if c != "customer_country"]
    write(f"{out_dir}/b.csv", ["unknown", *turned, "source_row"], [row | {"source_row": 70 + k} for k, row in enumerate(rows)], "\r\n")
    write(f"{out_dir}/c.csv", EXPORT_NAMES, [])
    got = read_export(spark, out_dir, fmt="csv").collect()
    found = {(r["source_row"]["file"][-5:], r["source_row"]["row"]): r for r in got}
    assert len(got) == len(found) == 2 * len(CELLS)
    for k, cell in enumerate(CELLS):
        for row, text in ((found["a.csv", k], cell), (found["b.csv", 70 + k], cell.replace("\r\n", "\n"))):
            assert (row["order_item_id"], row["customer_name"], row["customer_country"], row["quantity"]) == (k, text, "Ghana", 1)


def test_a_null_country_stays_null_where_the_column_exists(spark, out_dir):
    write(f"{out_dir}/a.csv", EXPORT_NAMES, [BASE_LINE | {"customer_country": ""}])
    assert read_csv_raw(spark, f"{out_dir}/a.csv").first()["customer_country"] is None


@pytest.mark.parametrize("columns", [["x", "y"], ["order_id", "order_id"], [*EXPORT_NAMES, *(f"more{k}" for k in range(40))]])
def test_files_without_a_usable_header_are_refused(spark, out_dir, columns):
    write(f"{out_dir}/a.csv", columns, [BASE_LINE])
    with pytest.raises(Exception, match="header must name"):
        read_csv_raw(spark, f"{out_dir}/a.csv").collect()
