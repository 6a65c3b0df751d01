"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

TABLES = [
    "lot_rows", "sheet_cells", "tag_rows", "folder_nodes", "image_index", "file_contents",
    "store_products", "store_images", "collection_listings", "custom_collections",
]


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = [
        F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name)
        if isinstance(f.dataType, TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return sorted((tuple(_norm(x) for x in r) for r in df.select(cols).collect()), key=repr)


def duck_rows(tables: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(f"SELECT * FROM ({sql}) q")
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    out = []
    for vals in cur.fetchall():
        picked = []
        for i in idx:
            v = vals[i]
            if isinstance(v, dt.datetime):
                v = v.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
            picked.append(_norm(v))
        out.append(tuple(picked))
    return sorted(out, key=repr)


def diff(spark_df: DataFrame, tables: str, sql: str, limit: int = 5) -> str:
    """'' when equal as multisets, else a short description of the difference."""
    a = spark_rows(spark_df)
    b = duck_rows(tables, sql, spark_df.columns)
    if a == b:
        return ""
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark={len(a)} sql={len(b)}\n only spark: {only_a}\n only sql: {only_b}"
