"""Compare a Spark DataFrame with a DuckDB statement over the same tables.

Rows are compared as multisets after normalising values: timestamps become
naive UTC datetimes, decimals and integers become ints, floats are rounded,
structs become tuples and lists keep their order.
"""

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("projects", "issues", "changelogs", "commits", "file_changes", "stopwords", "lexicon")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        if isinstance(v, decimal.Decimal) and v != v.to_integral_value():
            return round(float(v), digits)
        return int(v)
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return normalise(df.collect())


def duckdb_rows(con, sql: str):
    return normalise(con.execute(sql).fetchall())


def diff(a, b, limit: int = 5) -> str:
    """A short description of how two normalised multisets differ ('' when equal)."""
    if a == b:
        return ""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    lines = [f"rows {len(a)} vs {len(b)}; only in first {len(only_a)}, only in second {len(only_b)}"]
    lines += [f"  first : {r}" for r in only_a[:limit]]
    lines += [f"  second: {r}" for r in only_b[:limit]]
    return "\n".join(lines)
