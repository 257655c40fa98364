"""Physical plans: no Python row evaluation, pruned scans, broadcast lookups."""

from __future__ import annotations

import pytest

from roadcast.plans import feature_jobs, profile_jobs, response_jobs, risk_jobs


@pytest.fixture
def plan_of(capsys):
    def text(df) -> str:
        capsys.readouterr()
        df.explain(mode="formatted")
        return capsys.readouterr().out

    return text


@pytest.mark.parametrize(
    "job",
    [
        feature_jobs.location_frequencies, feature_jobs.historical_risk, feature_jobs.duration_labels,
        risk_jobs.attach_location_risk, profile_jobs.correlation_matrix, profile_jobs.categorical_profile,
        response_jobs.parse_requests, response_jobs.apply_override_rules, response_jobs.request_diversions,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, sf_small, plan_of, job):
    plan = plan_of(job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, sf_small, plan_of):
    plan = plan_of(risk_jobs.location_risk_index(spark, sf_small))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("description" not in line and "route_path" not in line for line in read)


def test_lookups_are_broadcast(spark, sf_small, plan_of):
    plan = plan_of(feature_jobs.location_frequencies(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
