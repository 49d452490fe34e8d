"""Comparing a Spark DataFrame with DuckDB SQL over the same input tables."""

import datetime as dt
import decimal

import duckdb

INPUT_TABLES = ("activity_lines", "object_listing", "data_origins", "rollup_stage_rows", "load_history",
                "run_requests", "ingest_runs")


def duckdb_over(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)


def sql_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_sort_key)


def assert_same(df, con, sql):
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    if got != expected:
        only_got = [r for r in got if r not in set(expected)][:3]
        only_exp = [r for r in expected if r not in set(got)][:3]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; only spark {only_got}; only duckdb {only_exp}")
