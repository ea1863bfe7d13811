"""Order-free comparison of result rows from Spark and from DuckDB, as native Python values."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.0001")))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def spark_table(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def duck_table(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _counter(cols: list[str], rows: list[tuple], order: list[str]) -> Counter:
    idx = [cols.index(c) for c in order]
    return Counter(tuple(canon(r[i]) for i in idx) for r in rows)


def assert_same_rows(spark_df, duck: tuple[list[str], list[tuple]], label: str = "") -> int:
    s_cols, s_rows = spark_table(spark_df)
    d_cols, d_rows = duck
    assert sorted(s_cols) == sorted(d_cols), f"{label}: columns {s_cols} vs {d_cols}"
    left = _counter(s_cols, s_rows, s_cols)
    right = _counter(d_cols, d_rows, s_cols)
    only_left, only_right = left - right, right - left
    assert not only_left and not only_right, (
        f"{label}: {sum(only_left.values())} rows only in Spark, e.g. {list(only_left)[:3]}; "
        f"{sum(only_right.values())} only in DuckDB, e.g. {list(only_right)[:3]}"
    )
    return sum(left.values())
