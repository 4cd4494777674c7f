"""Center profiles, software in use, the compact archive and renamed accounts, against plain-Python loops."""

from collections import Counter, defaultdict

import pytest
from tables import bag, norm

import brute
from snaptrail.jobs import history_jobs, sync_jobs
from snaptrail.plans import repair
from snaptrail.plans.sync import SyncStopped

NAME = "account_global_legal_name"


@pytest.fixture(params=["odd", "sf0001"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_center_profiles(spark, folder):
    mains = {e: [d for _, d in rows] for e, rows in brute.mains(folder).items()}
    equal = lambda a, b: a is not None and a == b
    first = lambda t: tuple((x is not None, x or "") for x in t)
    want = []
    for c in mains["centers"]:
        of = lambda e, column, key="cn_unique_key", c=c: {d[column] for d in mains[e] if equal(d[key], c[key])} - {None}
        people = {(p["prospect_full_name"], p["prospect_title"], p["prospect_email"]) for p in mains["prospects"]
                  if equal(p[NAME], c[NAME]) and equal(p["center_name"], c["center_name"])} - {(None, None, None)}
        lists = [of("accounts", "account_hq_industry", NAME), of("functions", "function_name"), of("services", "primary_service"),
                 of("services", "software_in_use") | of("tech", "software_in_use")]
        want.append((c["cn_unique_key"], c["center_name"], c[NAME], *map(sorted, lists), sorted(people, key=first)))
    got = history_jobs.center_profiles(spark, folder).collect()
    assert bag(got) == bag(want) and any(r["contacts"] for r in got)


def test_software_periods(spark, folder):
    states = brute._states(folder)["tech"]
    used = defaultdict(list)
    for n, (_, rows) in enumerate(states):
        for pair in {tuple((d.get(c) or "").strip().lower() for c in ("cn_unique_key", "software_in_use")) for _, d in rows}:
            if not {"", "nan"} & set(pair):
                used[pair].append(n)
    want = []
    for pair, numbers in used.items():
        for n in numbers:
            if n - 1 not in numbers:
                last = n
                while last + 1 in numbers:
                    last += 1
                want.append((*pair, states[n - 1][0] if n else None, states[last][0]))
    assert bag(history_jobs.software_adoption_periods(spark, folder).collect()) == bag(want)


def test_compact_history(spark, folder):
    want = []
    for entity, states in brute._states(folder).items():
        before = Counter()
        for t, rows in states[:-1]:
            now = Counter((u, norm(d)) for u, d in rows)
            want += [(entity, t, u, dict(d), now[u, d] - before[u, d]) for u, d in now.keys() | before.keys() if now[u, d] != before[u, d]]
            before = now
    assert bag(history_jobs.compact_history(spark, folder).collect()) == bag(want)


def test_a_row_that_cannot_be_rebuilt_is_found(spark, odd):
    from snaptrail.operators import archive
    from snaptrail.sources.tables import read_history
    history = read_history(spark, odd, ["tech"])
    times = history.select("entity", "snapshot_at").distinct()
    part = archive.compact(history).limit(5)
    assert archive.unlike(history, archive.rebuild(part, times)).count() > 0


def renamed(folder):
    mains, former = brute.mains(folder), defaultdict(set)
    present = {u: d[NAME] for u, d in mains["accounts"]}
    for _, rows in brute._states(folder)["accounts"][:-1]:
        for u, d in rows:
            if u in present and d.get(NAME) not in (None, "nan", present[u]):
                former[d[NAME]].add(u)
    for entity in ("centers", "prospects", "services", "tech"):
        for u, d in mains[entity]:
            owners = former.get(d[NAME], set())
            new = present[min(owners)] if len(owners) == 1 and d[NAME] not in present.values() else None
            yield (entity, u, d[NAME] if new else None, d | ({NAME: new} if new else {}))


@pytest.mark.parametrize("stop", [None, "staging", "main/centers"])
def test_renamed_accounts_are_followed(spark, folder, stop):
    store = sync_jobs.seeded_store(spark, folder, "test-renames")
    outgoing = bag(store.main_states(["tech"]).select("uuid", "data").collect())
    if stop:
        with pytest.raises(SyncStopped):
            repair.follow_renames(store, "2025-04-01 00:00:00", stop_after=stop)
        repair.finish_replacements(store)
    else:
        assert bag(repair.follow_renames(store, "2025-04-01 00:00:00").collect()) == bag(renamed(folder))
    want = list(renamed(folder))
    assert bag(store.main_states(["centers", "prospects", "services", "tech"]).collect()) == bag((e, u, d) for e, u, _, d in want)
    assert bag(store.history().where("run like 'rename-%' and entity = 'tech'").select("uuid", "data").collect()) == outgoing
    logged = store.change_log().select("entity", "uuid", "old_value", "new_value").collect()
    assert bag(logged) == bag((e, u, old, d[NAME]) for e, u, old, d in want if old)
    # A second repair finds nothing left to do.
    again = repair.follow_renames(store, "2025-04-02 00:00:00")
    assert again.where("former_name is not null").count() == 0


def test_only_clear_renames_are_followed(spark):
    """Made-up accounts: "Old" became "New"; "Twice" was the name of two; "Kept" is still in use; "Gone" has no successor."""
    accounts = spark.createDataFrame([("1", "New"), ("2", "Kept"), ("3", None), ("4", "Other")], f"uuid string, {NAME} string")
    past = [("1", "Old"), ("1", "Twice"), ("2", "Twice"), ("4", "Kept"), ("3", "Gone"), ("1", "New"), ("1", "nan"), ("1", None), ("9", "Unknown"), ("1", "Old")]
    history = spark.createDataFrame([("accounts", u, {NAME: n}) for u, n in past] + [("tech", "1", {NAME: "Tech"})], "entity string, uuid string, data map<string,string>")
    assert [tuple(r) for r in repair.renamed_accounts(accounts, history).collect()] == [("Old", "New")]
