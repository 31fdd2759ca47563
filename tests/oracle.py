"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("export_lines", "export_updates", "members", "offers", "offer_events")


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normalize(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value.quantize(decimal.Decimal("0.01")) \
            if value.as_tuple().exponent >= -2 else value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def assert_same_rows(df, sql: str, data_dir: str, ordered: bool = False) -> None:
    names, expected = duck_rows(sql, data_dir)
    assert df.columns == names, (df.columns, names)
    got = [tuple(normalize(v) for v in row) for row in df.collect()]
    want = [tuple(normalize(v) for v in row) for row in expected]
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (f"{len(got)} vs {len(want)} rows; missing "
                                           f"{list(missing.items())[:5]} extra {list(extra.items())[:5]}")
