"""Compare Spark results with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def key(row):
    return tuple((v is None, repr(v)) for v in row)


def same_rows(spark_rows, duck: list[tuple]) -> tuple[bool, str]:
    left = sorted((normalize(tuple(r)) for r in spark_rows), key=key)
    right = sorted((normalize(r) for r in duck), key=key)
    if left == right:
        return True, ""
    only_left = [r for r in left if r not in right][:5]
    only_right = [r for r in right if r not in left][:5]
    return False, f"spark {len(left)} rows, duckdb {len(right)} rows\nonly spark: {only_left}\nonly duckdb: {only_right}"
