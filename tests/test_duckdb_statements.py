"""Each job against its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import importlib
import os

import pytest

from oracle import duckdb_rows, normalized, spark_rows

MODULES = (
    "roadcast.plans.feature_jobs", "roadcast.plans.profile_jobs", "roadcast.plans.model_jobs",
    "roadcast.plans.risk_jobs", "roadcast.plans.response_jobs", "roadcast.plans.timeline_jobs", "roadcast.streaming.jobs",
)


def _pairs():
    out = []
    for mod in MODULES:
        m = importlib.import_module(mod)
        for const in sorted(dir(m)):
            if const.endswith("_SQL") and not const.startswith("_") and hasattr(m, const[:-4].lower()):
                out.append((mod, const[:-4].lower(), const))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,fn,const", PAIRS, ids=[p[1] for p in PAIRS])
def test_job_matches_duckdb_statement(spark, data_root, scale, mod, fn, const):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    m = importlib.import_module(mod)
    cols, rows = spark_rows(getattr(m, fn)(spark, folder))
    dcols, drows = duckdb_rows(getattr(m, const), folder)
    assert list(cols) == list(dcols)
    assert normalized(rows) == normalized(drows)
