"""Comparing a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(sf_dir: str, sql: str):
    """Run ``sql`` with every table under ``sf_dir`` registered as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet')"
                    if os.path.isdir(path) else f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    rel = con.sql(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def norm(v, places: int = 6):
    """A comparable, hashable form of a value: numbers as rounded floats,
    times as ISO text, lists as tuples, structs and maps as tuples of
    (name, value) pairs sorted by name."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return round(float(v), places) + 0.0
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted(((k, norm(x, places)) for k, x in v.items()), key=repr))
    if hasattr(v, "asDict"):
        return tuple(sorted(((k, norm(x, places)) for k, x in v.asDict().items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def assert_same(df, sf_dir: str, sql: str, places: int = 6, check_names: bool = True):
    """The Spark DataFrame and the SQL give the same columns and the same
    multiset of rows."""
    names, expected = duck(sf_dir, sql)
    got = df.collect()
    if check_names:
        assert df.columns == names, (df.columns, names)
    left = Counter(tuple(norm(x, places) for x in r) for r in got)
    right = Counter(tuple(norm(x, places) for x in r) for r in expected)
    assert sum(left.values()) == sum(right.values()), \
        f"row counts differ: spark {sum(left.values())} sql {sum(right.values())}"
    missing = list((right - left).elements())
    extra = list((left - right).elements())
    assert not missing and not extra, f"only in SQL: {missing[:5]}\nonly in Spark: {extra[:5]}"
