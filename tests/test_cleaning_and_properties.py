"""Header and cell edge cases, engine properties and plan shape."""

import datetime as dt
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snaptrail.entities import ACCOUNTS, FUNCTIONS
from snaptrail.functions.text import normalize_header, normalize_header_py
from snaptrail.operators.changes import diff_states
from snaptrail.operators.history import main_as_state
from snaptrail.sources import sheets

HEADERS = [
    (" Account Global Legal Name ", "account_global_legal_name"),
    ("Center\nName", "center_name"),
    ("Service ER&D", "service_erd"),
    ("Service Sales & Marketing", "service_sales__marketing"),
    ("Account HQ Revenue ($)", "account_hq_revenue_"),
    ("Center\tZip", "centerzip"),
    ("Café Name", "café_name"),
    ("Lat.", "lat"),
    (None, ""),
]


def test_header_names(spark):
    df = spark.createDataFrame([(h,) for h, _ in HEADERS], "h string")
    got = [r[0] for r in df.select(normalize_header(F.col("h"))).collect()]
    assert got == [want for _, want in HEADERS]
    assert [normalize_header_py(h) for h, _ in HEADERS] == [want for _, want in HEADERS]


def _export(spark, worksheet, headers, rows, export_id=1):
    exports = spark.createDataFrame(
        [(export_id, "book", worksheet, dt.datetime(2025, 1, 1), "f.csv")],
        "export_id bigint, spreadsheet string, worksheet string, exported_at timestamp_ntz, file_name string")
    hdr = spark.createDataFrame([(export_id, i + 1, h) for i, h in enumerate(headers)],
                                "export_id bigint, col_no int, header string")
    rws = spark.createDataFrame([(export_id, i + 1, cells) for i, cells in enumerate(rows)],
                                "export_id bigint, row_no bigint, cells array<string>")
    return rws, hdr, exports


def test_cells_missing_tokens_blank_rows_and_absent_columns(spark):
    # Made-up worksheet rows for the test; "NA" is a missing token even where it means Namibia.
    rows = [["f1", "C1", "IT"], ["f2", "NA", " "], ["", "N/A"], [], ["f3", "007"], ["nan", "null", "None"]]
    rws, hdr, ex = _export(spark, "functions", ["UUID", "CN Unique Key", "Function Name"], rows)
    got = sorted((r["row_no"], tuple(sorted(r["record"].items())))
                 for r in sheets.clean_exports(rws, hdr, ex).collect())
    assert [g[0] for g in got] == [1, 2, 5]
    rec = {n: dict(items) for n, items in got}
    assert rec[2] == {"uuid": "f2", "cn_unique_key": None, "function_name": " "}
    assert rec[5] == {"uuid": "f3", "cn_unique_key": "007", "function_name": None}
    nan = {n: dict(items) for n, items in
           ((r["row_no"], r["record"].items()) for r in
            sheets.clean_exports(rws, hdr, ex, missing_as="nan").collect())}
    assert nan[2]["cn_unique_key"] == "nan"
    blank = sorted((r["row_no"], r["n_cells"]) for r in sheets.blank_rows(rws).collect())
    assert blank == [(3, 2), (4, 0), (6, 3)]


@pytest.mark.parametrize("headers,rows,reason", [
    (["UUID", "Account Global Legal Name", "Notes"], [["a1", "A"]], "unknown_column"),
    (["UUID", "E-Mail", "Email"], [["a1", "x", "y"]], "unknown_column"),
    (["UUID", "UUID "], [["a1", "a2"]], "duplicate_column"),
    (["UUID", "Account Global Legal Name"], [["a1", "A"], ["", "B"]], "null_key"),
    (["UUID", "Account Global Legal Name"], [["a1", "A"], ["a1", "B"]], "repeated_key"),
    (["UUID", "Account Global Legal Name"], [["a1", "A"], ["A1", "B"]], None),
])
def test_validation_reasons(spark, headers, rows, reason):
    rws, hdr, ex = _export(spark, "accounts", headers, rows)
    r = sheets.validate_exports(rws, hdr, ex).collect()[0]
    assert r["reason"] == reason and r["accepted"] == (reason is None)


def _states(spark, rows, spec, ts):
    df = spark.createDataFrame(rows, spec.main_schema())
    return main_as_state(df, spec).withColumn("changed_at", F.lit(ts).cast("timestamp_ntz"))


ROW = st.tuples(st.sampled_from(["C1", "C2", None, " c1"]), st.sampled_from(["IT", "it", None, "HR"]))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=6), st.lists(ROW, min_size=1, max_size=6))
def test_properties_with_unique_keys(spark, old, new):
    ts = dt.datetime(2024, 1, 1)
    a = [(f"k{i}", c, f) for i, (c, f) in enumerate(old)]
    b = [(f"k{i}", c, f) for i, (c, f) in enumerate(new)]
    A, B = _states(spark, a, FUNCTIONS, ts), _states(spark, b, FUNCTIONS, ts)
    # A table diffed against itself is empty.
    assert diff_states(A, A, specs=[FUNCTIONS]).count() == 0
    # Applying the changed cells to surviving old rows gives the new rows.
    log = diff_states(A, B, seen=None, specs=[FUNCTIONS]).collect()
    old_rows = {u: {"uuid": u, "cn_unique_key": c, "function_name": f} for u, c, f in a}
    new_rows = {u: {"uuid": u, "cn_unique_key": c, "function_name": f} for u, c, f in b}
    for r in log:
        if r["field_name"] in FUNCTIONS.tags:
            continue
        assert old_rows[r["uuid"]][r["field_name"]] == r["old_value"]
        old_rows[r["uuid"]][r["field_name"]] = r["new_value"]
    for u in set(old_rows) & set(new_rows):
        assert old_rows[u] == new_rows[u]
    new_keys = {r["uuid"] for r in log if r["field_name"] == FUNCTIONS.new_tag}
    gone = {r["uuid"] for r in log if r["field_name"] == FUNCTIONS.deleted_tag}
    assert new_keys == set(new_rows) - set(old_rows) and gone == set(old_rows) - set(new_rows)


def test_repeated_and_null_keys_pair_up(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [("d", "C1", "A"), ("d", "C1", "B"), (None, "C2", "X")]
    A = _states(spark, rows, FUNCTIONS, ts)
    got = sorted((repr(r["uuid"]), r["field_name"], repr(r["old_value"]), repr(r["new_value"]))
                 for r in diff_states(A, A, seen=None, specs=[FUNCTIONS]).collect())
    want = [(None, FUNCTIONS.deleted_tag, "X", None), (None, FUNCTIONS.new_tag, None, "X"),
            ("d", "function_name", "A", "B"), ("d", "function_name", "B", "A")]
    assert got == sorted((repr(u), f, repr(o), repr(n)) for u, f, o, n in want)


def test_partitioning_does_not_change_the_result(spark):
    ts = dt.datetime(2024, 1, 1)
    a = [(f"acc-{i}", f"Name {i % 7}") for i in range(60)]
    b = [(f"acc-{i}", f"Name {i % 5}") for i in range(10, 70)]
    spec = ACCOUNTS
    A = main_as_state(spark.createDataFrame(a, "uuid string, account_global_legal_name string"), spec) \
        .withColumn("changed_at", F.lit(ts).cast("timestamp_ntz"))
    B = main_as_state(spark.createDataFrame(b, "uuid string, account_global_legal_name string"), spec) \
        .withColumn("changed_at", F.lit(ts).cast("timestamp_ntz"))
    one = sorted(map(tuple, diff_states(A.coalesce(1), B.coalesce(1), specs=[spec]).collect()))
    many = sorted(map(tuple, diff_states(A.repartition(7), B.repartition(5), specs=[spec]).collect()))
    assert one == many


def test_plans_have_no_python_udf_or_cartesian_product(spark):
    from tables import data_root
    from snaptrail.jobs import history_jobs
    d = str(data_root() / "sf0.001")
    for job in (history_jobs.detect_changes, history_jobs.replay_log, history_jobs.change_timeline,
                history_jobs.record_versions):
        plan = job(spark, d)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_baseline_filter_reaches_the_scan(spark):
    from tables import data_root
    from snaptrail.jobs import history_jobs
    d = str(data_root() / "sf0.001")
    plan = history_jobs.detect_changes(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(snapshot_at" in plan


def test_work_root_uses_the_checkpoint_folder(spark):
    from snaptrail.session import work_root
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert work_root(spark, "x").startswith(base.rstrip("/"))
    assert tempfile.gettempdir()
