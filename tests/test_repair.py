"""Undoing a load, erasing people, added columns and cell histories, against plain-Python loops."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from tables import bag

import brute
from snaptrail.entities import ENTITIES
from snaptrail.jobs import history_jobs, sync_jobs
from snaptrail.plans import repair
from snaptrail.plans.sync import SyncStopped
from snaptrail.sources.tables import read_table

BAD_AT = "2025-03-10 00:00:00"


def repaired(data_dir):
    out = []
    for entity, states in brute._states(data_dir).items():
        columns = ENTITIES[entity].columns
        tables = [[(u, {c: d.get(c) for c in columns}) for u, d in rows] for _, rows in states]
        bad = next((i for i, (t, _) in enumerate(states) if t is not None and t >= dt.datetime.fromisoformat(BAD_AT)), None)
        now = tables[-1]
        if bad is None:
            out += [(entity, u, d) for u, d in now]
            continue
        before, after = tables[bad], tables[bad + 1]
        counts = [Counter(u for u, _ in t) for t in (before, after, now)]
        single = lambda u: u is not None and all(c[u] < 2 for c in counts)
        b, a = dict(before), dict(after)
        for u, d in now:
            if not single(u) or u in b and u not in a or u not in a:
                out.append((entity, u, d))
            elif u in b:
                out.append((entity, u, {c: b[u][c] if v == a[u][c] else v for c, v in d.items()}))
            elif d != a[u]:
                out.append((entity, u, d))
        out += [(entity, u, d) for u, d in before if single(u) and u not in a and not counts[2][u]]
    return out


@pytest.mark.parametrize("stop", [None, "staging", "main/centers"])
def test_undo_equals_a_plain_merge(spark, odd, stop):
    store = sync_jobs.seeded_store(spark, odd, "test-undo")
    outgoing = bag(map(tuple, store.main_states(["centers"]).select("uuid", "data").collect()))
    if stop:
        with pytest.raises(SyncStopped):
            repair.undo_run(store, BAD_AT, "2025-04-01 00:00:00", stop_after=stop)
        repair.finish_replacements(store)
    else:
        repair.undo_run(store, BAD_AT, "2025-04-01 00:00:00")
    assert bag(map(tuple, store.main_states(store.specs).collect())) == bag(repaired(odd))
    archived = store.history().where("run like 'undo-%' and entity = 'centers'").select("uuid", "data")
    assert bag(map(tuple, archived.collect())) == outgoing


def test_edited_cells_are_reported(spark):
    from snaptrail.operators.merge import undo
    from snaptrail.spec import EntitySpec
    spec = EntitySpec("t", ("uuid", "x", "y"), ("x",), "x", "NEW", "GONE")
    rows = [("t", side, u, {"uuid": u, "x": x, "y": y}) for side, u, x, y in (
        ("before", "1", "a", "p"), ("after", "1", "b", "q"), ("now", "1", "c", "q"), ("before", "2", "a", None), ("after", "3", "n", None), ("now", "3", "n", None))]
    tables, kept = undo(spark.createDataFrame(rows, "entity string, side string, uuid string, data map<string,string>"), [spec])
    assert sorted((r["uuid"], r["data"]["x"], r["data"]["y"]) for r in tables.collect()) == [("1", "c", "p"), ("2", "a", None)]
    assert [tuple(r) for r in kept.collect()] == [("t", "1", "x", "a", "b", "c")]


@pytest.mark.parametrize("stop", [None, "history/entity=prospects"])
def test_no_trace_of_erased_people_is_left(spark, odd, sf0001, stop):
    for folder in (odd, sf0001):
        asked = {(r["email"] or "").strip().lower() for r in brute.table(folder, "erasure_requests")} - {"", "nan"}
        rows = [(t, u, d) for t, state in brute._states(folder)["prospects"] for u, d in state]
        hit = lambda d: (d.get("prospect_email") or "").strip().lower() in asked
        people = {u for _, u, d in rows if hit(d)} - {None, "nan"}
        want = [(t, u, d) for t, u, d in rows if not hit(d) and u not in people]
        store = sync_jobs.seeded_store(spark, folder, "test-erasure")
        others = store.history().where("entity = 'centers'").count()
        requests = read_table(spark, folder, "erasure_requests")
        if stop:
            with pytest.raises(SyncStopped):
                repair.erase_people(store, requests, stop_after=stop)
            repair.finish_replacements(store)
        else:
            repair.erase_people(store, requests)
        left = store.history().where("entity = 'prospects'").select("snapshot_at", "uuid", "data").collect()
        left += [(None, r["uuid"], r["data"]) for r in store.main_states(["prospects"]).collect()]
        assert len(want) < len(rows) and bag(map(tuple, left)) == bag(want)
        assert store.history().where("entity = 'centers'").count() == others


def test_log_and_staged_rows_are_erased_too(spark, sf0001):
    store = sync_jobs.run_sync(spark, sf0001, entities=["prospects"], purpose="test-erasure-log")
    person = store.change_log().where("uuid is not null and uuid != 'nan'").join(
        store.main_states(["prospects"]).where("data['prospect_email'] is not null").select("uuid", "data"), "uuid").first()
    requests = spark.createDataFrame([(1, f" {person['data']['prospect_email'].upper()} "), (2, "nobody@example.org")], "request_id bigint, email string")
    report = {r["request_id"]: r["n_rows"] for r in repair.erase_people(store, requests).collect()}
    assert report[1] > 0 and report[2] == 0
    assert store.change_log().where(f"uuid = '{person['uuid']}'").count() == 0 < store.change_log().count()
    staged = spark.read.parquet(store.path("batches", "*", "loads"))
    assert staged.where(f"uuid = '{person['uuid']}'").count() == 0 < staged.count()


def test_added_columns_are_loaded_and_logged(spark, sf0001):
    store = sync_jobs.seeded_store(spark, sf0001, "test-union", ["services"])
    rows, headers, exports = sync_jobs.exports_of(spark, sf0001)
    sync_jobs.sync_exports(store.add_columns(headers, exports), rows, headers, exports, sync_jobs.SyncOptions(fields="union"))
    got = [(r["entity"], r["uuid"], tuple(r["context"]), r["field_name"], r["old_value"], r["new_value"], r["changed_at"]) for r in sync_jobs.store_log(store).collect()]
    want = [r for r in brute.sync_all(sf0001, fields="union") if r[0] == "services"]
    assert bag(got) == bag(want) and any(r[3] == "notes" for r in got)
    assert "notes" in store.main("services").columns and "notes" in store.history().where("run != 'base'").first()["data"]


def test_cell_value_since(spark, odd):
    want = []
    plain = lambda v: None if v == "nan" else v
    for entity, states in brute._states(odd).items():
        often = {u for _, rows in states for u, n in Counter(u for u, _ in rows).items() if n > 1}
        past = [(t, dict(rows)) for t, rows in states[:-1]][::-1]
        for u, d in states[-1][1]:
            if u in often or u in (None, "nan"):
                continue
            for c, v in d.items():
                row = (None, None, "initial")
                for t, rows in past:
                    if u not in rows:
                        row = (t, None, "added")
                    elif plain(rows[u].get(c)) != v:
                        row = (t, plain(rows[u].get(c)), "edited")
                    else:
                        continue
                    break
                want.append((entity, u, c, v, *row))
    got = history_jobs.cell_value_since(spark, odd).collect()
    assert bag(map(tuple, got)) == bag(want) and {r["kind"] for r in got} == {"initial", "added", "edited"}


def test_headcount(spark, odd):
    want = defaultdict(lambda: [0, 0, None])
    for t, rows in brute._states(odd)["centers"]:
        for _, d in rows:
            text = lambda c, d=d: (d.get(c) or "").strip().lower()
            group = want[t, None if text("center_country") in ("", "nan") else text("center_country")]
            group[0] += 1
            group[1] += text("center_status") == "active"
            if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text("center_employees")):
                group[2] = (group[2] or 0) + float(text("center_employees"))
    got = history_jobs.center_headcount_trend(spark, odd).collect()
    assert bag(map(tuple, got)) == bag((*k, *v) for k, v in want.items())
