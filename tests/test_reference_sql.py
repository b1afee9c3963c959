"""Each report equals its DuckDB reference query over the same exports."""

import math
import os

import duckdb
import pytest

from mkopo.operators.sql import all_reference_names, reference_sql
from mkopo.plans import jobs
from mkopo.streaming import jobs as stream_jobs

def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    for candidate in (os.path.join(data_root, "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.fixture(scope="module")
def duck_by_folder(data_root):
    cons = {}
    for folder in _folders(data_root):
        con = duckdb.connect()
        for t in ("contracts", "payments", "late_payments"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[folder] = con
    yield cons
    for con in cons.values():
        con.close()


def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name, None)


@pytest.mark.parametrize("name", [n for n in all_reference_names() if _job(n) is not None])
def test_matches_reference(spark, duck_by_folder, name):
    for folder, con in duck_by_folder.items():
        report = _job(name)(spark, folder)
        result = con.execute(reference_sql(name))
        assert [c[0] for c in result.description] == report.columns
        assert _rows(report.collect()) == _rows(result.fetchall()), f"{name} differs on {folder}"
