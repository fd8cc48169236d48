"""Comparable rows of Spark and DuckDB results."""

import datetime as dt
import math

import duckdb


def normalise(value, digits=4):
    """Comparable form of a cell: rounded floats, UTC-naive timestamps,
    lists as tuples, NaN as None."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return normalise(value.tolist(), digits)
    return value


def rows_of(records, digits=4):
    return sorted((tuple(normalise(v, digits) for v in r) for r in records), key=repr)


def duck(data_dir, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()
