"""Jobs for one worksheet or one step, against plain-Python loops."""

import pytest
from tables import bag

import brute
from snaptrail.entities import ENTITIES
from snaptrail.functions.text import MISSING_TOKENS
from snaptrail.jobs import history_jobs, sheet_jobs, sync_jobs


@pytest.mark.parametrize("entity", ENTITIES)
def test_sync_of_one_worksheet(spark, sf0001, sf001, entity):
    folder = sf001 if entity == "accounts" else sf0001  # the smaller tables have no changed account
    got = getattr(sync_jobs, f"{entity}_sync")(spark, folder)
    assert got.columns == ["uuid", *ENTITIES[entity].context, "field_name", "old_value", "new_value", "changed_at"]
    want = [(uuid, *context, *rest) for e, uuid, context, *rest in brute.sync_all(folder) if e == entity]
    assert want and bag(got.collect()) == bag(want)


def test_rows_with_only_missing_cells_are_dropped(spark, odd):
    want = [tuple(r.values()) for r in brute.table(odd, "sheet_rows") if any(c is not None and c not in MISSING_TOKENS for c in r["cells"] or [])]
    assert bag(sheet_jobs.drop_blank_rows(spark, odd).collect()) == bag(want)


def test_current_rows_meet_their_last_archived_versions(spark, odd):
    want = []
    for entity, states in brute._states(odd).items():
        if len(states) > 1:
            want += [(entity, u, old, new) for u, new in states[-1][1] for v, old in states[-2][1] if u is not None and u == v]
    assert bag(history_jobs.match_on_key(spark, odd).collect()) == bag(want)


def test_worksheets_known_by_configuration_only(spark, sf0001):
    """From the first export on, the log leads from an empty table to the last load."""
    log = sync_jobs.custom_worksheets_sync(spark, sf0001).collect()
    sheets = {r["worksheet"]: r for r in brute.table(sf0001, "custom_sheets")}
    assert {r["entity"] for r in log} == set(sheets)
    for name, sheet in sheets.items():
        own = [r for r in log if r["entity"] == name]
        first = min(r["changed_at"] for r in own)
        assert {r["field_name"] for r in own if r["changed_at"] == first} == {sheet["new_tag"]}
        assert {r["field_name"] for r in own} <= {*sheet["columns"], sheet["new_tag"], sheet["deleted_tag"]}
        assert all(len(r["context"]) == len(sheet["context"]) for r in own)
