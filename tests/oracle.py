"""Compare Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ("pos_lines", "card_alias", "card_profile", "persona_assign", "sku_versions",
              "subcat_versions", "main_categories", "shop_versions", "tag_keywords")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every raw table of ``folder`` as a view."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
        return int(d) if d == d.to_integral_value() else float(f"{float(d):.9g}")
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{round(v, 9):.9g}")
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same(spark_df, con, sql, columns=None):
    columns = columns or spark_df.columns
    got = spark_rows(spark_df, columns)
    want = duck_rows(con, sql, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
