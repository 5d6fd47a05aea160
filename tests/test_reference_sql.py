"""Every job with reference SQL returns exactly the rows DuckDB computes."""

import datetime
import decimal
import math

import duckdb
import pytest

from roadledger import jobs
from roadledger.reference_sql import reference_sql

TABLES = ["people", "vehicles", "registrations", "thefts", "fines", "bans",
          "fine_batch", "plate_lookups", "person_intake"]
SQL = reference_sql()
# Slow jobs (many dependent Spark jobs) are compared on the smallest scale only.
SLOW = {"record_fines_in_batches"}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    return [c[0] for c in rel.description], _rows(rel.fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    if folder != "sf0.001" and name in SLOW:
        pytest.skip("slow job: compared at the smallest scale")
    data_dir = str(data_root / folder)
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duck(data_dir, SQL[name])
    assert df.columns == cols
    assert _rows(df.collect()) == expected
