"""Compare a Spark result with the reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import Row

TABLES = ("rating_forms", "members", "candidates", "discussion_votes", "form_rounds",
          "panel_readers", "panel_scores")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _plain(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _split(row):
    """(exact part, float part) of a row; floats are compared with a tolerance."""
    exact, floats = [], []
    for v in row:
        v = _plain(v)
        if isinstance(v, float):
            exact.append(None if math.isnan(v) else "float")
            floats.append(v)
        elif isinstance(v, tuple) and any(isinstance(x, float) for x in v):
            exact.append(tuple(x for x in v if not isinstance(x, float)))
            floats.extend(x for x in v if isinstance(x, float))
        else:
            exact.append(v)
    return tuple(exact), tuple(floats)


def _close(a, b, tol):
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=tol, abs_tol=tol)
                                    for x, y in zip(a, b))


def diff(spark_rows, sql_rows, tol: float = 1e-9, show: int = 5) -> str | None:
    """None when both row multisets agree, floats within ``tol``."""
    groups: dict = {}
    for r in spark_rows:
        e, f = _split(r)
        groups.setdefault(e, [[], []])[0].append(f)
    for r in sql_rows:
        e, f = _split(r)
        groups.setdefault(e, [[], []])[1].append(f)
    bad = []
    for e, (a, b) in groups.items():
        a, b = sorted(a), sorted(b)
        if len(a) != len(b) or not all(_close(x, y, tol) for x, y in zip(a, b)):
            bad.append((e, a[:2], b[:2]))
    if not bad:
        return None
    return (f"spark rows {len(spark_rows)}, sql rows {len(sql_rows)}; "
            f"{len(bad)} mismatched keys, e.g. {bad[:show]}")
