"""Small helpers shared by the tests: station folders on disk and frame
comparison with DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd

TOLERANCE = 1e-9


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def write_files(folder: str, files: dict[str, str], mtime: float | None = None) -> str:
    """Write ``{name: text}`` into ``folder`` (created) and return it."""
    base = local(folder)
    os.makedirs(base, exist_ok=True)
    for name, text in files.items():
        path = os.path.join(base, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(text.encode("utf-8"))
        if mtime is not None:
            os.utime(path, (mtime, mtime))
    return folder


def tsv(*rows: str) -> str:
    """Lines with '|' standing for a TAB, each ended by a newline."""
    return "".join(r.replace("|", "\t") + "\n" for r in rows)


def rows(df, order=None) -> list[tuple]:
    data = [tuple(r) for r in df.collect()]
    return sorted(data, key=lambda r: tuple((v is None, str(v)) for v in r)) if order is None else data


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if not isinstance(v, (str, list, tuple)) and pd.isna(v):
        return None
    if type(v).__name__ in ("date", "datetime", "Timestamp"):
        return v.isoformat()[:10]
    return v.item() if hasattr(v, "item") else v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= TOLERANCE * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def _key(row):
    return tuple((x is None, f"{x:.6f}" if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    got = spark_df.toPandas()
    want = duckdb_frame(sql, folder)
    assert list(got.columns) == list(want.columns)
    g = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want.itertuples(index=False)), key=_key)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
