"""Snapshot-sequence queries, dry runs and checks against plain-Python loops."""

import datetime as dt

import pytest
from tables import bag

import brute
from snaptrail.jobs import history_jobs as H
from snaptrail.jobs import sheet_jobs as S
from snaptrail.jobs import sync_jobs

FOLDERS = ["odd", "sf0.01"]


def path(name):
    from tables import data_root
    return str(data_root() / name)


def log_rows(df, extra=()):
    return [(*[r[c] for c in extra], r["entity"], r["uuid"], tuple(r["context"]), r["field_name"],
             r["old_value"], r["new_value"], r["changed_at"]) for r in df.collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_returned_keys(spark, folder):
    got = [tuple(r) for r in H.returned_keys(spark, path(folder)).collect()]
    assert bag(got) == bag(brute.returned_keys(path(folder)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_versions(spark, folder):
    got = [(r["entity"], r["uuid"], r["version_no"], r["valid_from"], r["valid_to"], r["data"])
           for r in H.record_versions(spark, path(folder)).collect()]
    assert bag(got) == bag(brute.record_versions(path(folder)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_redundant_snapshots(spark, folder):
    got = [tuple(r) for r in H.redundant_snapshots(spark, path(folder)).collect()]
    want = brute.redundant_snapshots(path(folder))
    assert bag(got) == bag(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_drift_report(spark, folder):
    got = [tuple(r) for r in H.schema_drift_report(spark, path(folder)).collect()]
    assert bag(got) == bag(brute.schema_drift_report(path(folder)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_state_diff_between_times(spark, folder):
    got = log_rows(H.state_diff_between_times(spark, path(folder)))
    want = brute.state_diff(path(folder), dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 20))
    assert bag(got) == bag(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_dry_run(spark, folder):
    got = log_rows(sync_jobs.export_dry_run(spark, path(folder)), extra=("export_id",))
    assert bag(got) == bag(brute.export_dry_run(path(folder)))


def test_first_load_bootstrap(spark):
    got = log_rows(sync_jobs.first_load_bootstrap(spark, path("odd")))
    assert bag(got) == bag(brute.first_load(path("odd")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_arrival_anomalies(spark, folder):
    got = [tuple(r) for r in S.export_arrival_anomalies(spark, path(folder)).collect()]
    assert bag(got) == bag(brute.arrival_anomalies(path(folder)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_primary_key_check(spark, folder):
    got = [tuple(r) for r in S.primary_key_check(spark, path(folder)).collect()]
    assert bag(got) == bag(brute.primary_key_check(path(folder)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_profiles_within_tolerance(spark, folder):
    from collections import defaultdict
    d = path(folder)
    exact = defaultdict(set)
    for r in brute.table(d, "main_history"):
        if r["uuid"] is not None:
            exact[(r["entity"], r["snapshot_at"])].add(r["uuid"])
    for r in H.approx_distinct_uuids(spark, d).collect():
        n = len(exact[(r["entity"], r["snapshot_at"])])
        assert abs(r["approx_distinct"] - n) <= 0.05 * n


def test_sync_run_report(spark):
    d = path("odd")
    got = [tuple(r) for r in sync_jobs.sync_run_report(spark, d).collect()]
    assert bag(got) == bag(brute.run_report(d))
