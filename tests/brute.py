"""Plain-Python reference implementations, written straight from the job
descriptions with loops over rows. Used only to check the Spark plans on
small data."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq

from snaptrail.entities import ENTITIES
from snaptrail.functions.text import MISSING_TOKENS, normalize_header_py

TOKENS = set(MISSING_TOKENS)


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def mains(data_dir):
    out = {}
    for name, spec in ENTITIES.items():
        out[name] = [(r.get("uuid"), {c: r.get(c) for c in spec.columns}) for r in table(data_dir, spec.main_table)]
    return out


def diff(entity, baseline, current, *, seen=None, fields="old", nan_is_null=False, ts=None):
    """Log rows (entity, uuid, context, field, old, new, ts) of one transition.
    ``baseline``/``current``: lists of (uuid, data dict). ``seen``: set of keys
    archived so far, or None to judge new rows against the baseline."""
    spec = ENTITIES[entity]

    def key(u):
        return None if u is None or (nan_is_null and u == "nan") else u

    def ctx(d):
        return tuple(d.get(c) for c in spec.context)

    cur = defaultdict(list)
    for u, d in current:
        if key(u) is not None:
            cur[key(u)].append((u, d))
    base_keys = {key(u) for u, _ in baseline if key(u) is not None}
    out = []
    for bu, bd in baseline:
        matches = cur.get(key(bu), []) if key(bu) is not None else []
        if not matches:
            out.append((entity, bu, ctx(bd), spec.deleted_tag, bd.get(spec.label), None, ts))
        for nu, nd in matches:
            names = list(bd) if fields == "old" else sorted(set(bd) | set(nd))
            for f in names:
                if bd.get(f) != nd.get(f):
                    out.append((entity, nu, ctx(nd), f, bd.get(f), nd.get(f), ts))
    for nu, nd in current:
        k = key(nu)
        known = (k in seen) if seen is not None else (k in base_keys)
        if k is None or not known:
            out.append((entity, nu, ctx(nd), spec.new_tag, None, nd.get(spec.label), ts))
    return out


def replay(data_dir, fields="old"):
    hist = table(data_dir, "main_history")
    m = mains(data_dir)
    out = []
    for entity in ENTITIES:
        rows = [r for r in hist if r["entity"] == entity]
        times = sorted({r["snapshot_at"] for r in rows})
        for i, s in enumerate(times):
            base = [(r["uuid"], dict(r["data"])) for r in rows if r["snapshot_at"] == s]
            if i + 1 < len(times):
                cur = [(r["uuid"], dict(r["data"])) for r in rows if r["snapshot_at"] == times[i + 1]]
            else:
                cur = m[entity]
            seen = {r["uuid"] for r in rows if r["snapshot_at"] <= s and r["uuid"] not in (None, "nan")}
            out += diff(entity, base, cur, seen=seen, fields=fields, nan_is_null=True, ts=s)
    return out


def clean_exports(data_dir, missing_as=None, extra=False):
    """{export_id: (worksheet, exported_at, names, kept records)}. ``extra``: records keep columns that the entity lacks."""
    exports = {e["export_id"]: e for e in table(data_dir, "sheet_exports")}
    headers = defaultdict(dict)
    for h in table(data_dir, "sheet_headers"):
        headers[h["export_id"]][h["col_no"]] = normalize_header_py(h["header"])
    rows = defaultdict(list)
    for r in table(data_dir, "sheet_rows"):
        rows[r["export_id"]].append(r)
    out = {}
    for eid, e in exports.items():
        spec = ENTITIES[e["worksheet"]]
        names = headers[eid]
        first = {}
        for col_no in sorted(names):
            first.setdefault(names[col_no], col_no)
        recs = []
        for r in sorted(rows[eid], key=lambda r: r["row_no"]):
            cells = r["cells"]
            if all(c is None or c in TOKENS for c in cells):
                continue
            rec = {}
            for c in (*spec.columns, *(n for n in first if extra and n and n not in spec.columns)):
                p = first.get(c)
                v = cells[p - 1] if p is not None and p <= len(cells) else None
                v = None if v is None or v in TOKENS else v
                rec[c] = missing_as if (v is None and missing_as is not None) else v
            recs.append(rec)
        out[eid] = (e["worksheet"], e["exported_at"], list(names.values()), recs)
    return out


def validate(clean, extra=False):
    reasons = {}
    for eid, (ws, _, names, recs) in clean.items():
        spec = ENTITIES[ws]
        reason = None
        if any(n not in spec.columns and not (extra and n) for n in names):
            reason = "unknown_column"
        elif len(set(names)) != len(names):
            reason = "duplicate_column"
        elif spec.primary_key:
            keys = [r[spec.primary_key] for r in recs]
            if any(k is None for k in keys):
                reason = "null_key"
            elif len(set(keys)) != len(keys):
                reason = "repeated_key"
        reasons[eid] = reason
    return reasons


def sync_all(data_dir, *, baseline="latest", new_scope="history", missing_as=None, skip_stale=False,
             with_export=False, newest_only=False, fields="old"):
    """Run every entity's accepted exports one by one against its stored tables."""
    clean = clean_exports(data_dir, missing_as, fields == "union")
    reasons = validate(clean, fields == "union")
    hist = table(data_dir, "main_history")
    m = mains(data_dir)
    out = []
    for entity in ENTITIES:
        history = [(r["snapshot_at"], 0, r["uuid"], dict(r["data"])) for r in hist if r["entity"] == entity]
        main = m[entity]
        runs = sorted((e[1], eid) for eid, e in clean.items() if e[0] == entity and reasons[eid] is None)
        if newest_only:
            runs = runs[-1:]
        if skip_stale:
            kept, last = [], None
            for ts, eid in sorted(runs, key=lambda x: x[1]):
                if last is None or ts > last:
                    kept.append((ts, eid))
                    last = ts
            runs = sorted(kept)
        for seq, (ts, eid) in enumerate(runs, start=1):
            archived = [(u, d) for u, d in main]
            if main:
                history += [(ts, seq, u, d) for u, d in main]
            main = [(r["uuid"], r) for r in clean[eid][3]]
            if baseline == "this_run":
                base = archived
            elif history:
                top = max((h[0], h[1]) for h in history)
                base = [(h[2], h[3]) for h in history if (h[0], h[1]) == top]
            else:
                base = []
            seen = {h[2] for h in history if h[2] is not None} if new_scope == "history" else None
            rows = diff(entity, base, main, seen=seen, ts=ts, fields=fields)
            out += [(eid, *r) for r in rows] if with_export else rows
    return out


def run_report(data_dir):
    clean = clean_exports(data_dir)
    reasons = validate(clean)
    log = sync_all(data_dir, with_export=True)
    out = []
    for eid, (ws, ts, _, recs) in clean.items():
        order = 1 + sum(1 for o, e in clean.items() if e[0] == ws and (e[1], o) < (ts, eid))
        rows = [r for r in log if r[0] == eid]
        spec = ENTITIES[ws]
        ok = reasons[eid] is None
        out.append((eid, ws, order, ok, reasons[eid], len(recs) if ok else 0,
                    sum(1 for r in rows if r[4] not in spec.tags),
                    sum(1 for r in rows if r[4] == spec.new_tag),
                    sum(1 for r in rows if r[4] == spec.deleted_tag)))
    return out


def _states(data_dir):
    """{entity: [(state_at or None for main, [(uuid, data)])]} in time order."""
    hist = table(data_dir, "main_history")
    m = mains(data_dir)
    out = {}
    for entity in ENTITIES:
        rows = [r for r in hist if r["entity"] == entity]
        times = sorted({r["snapshot_at"] for r in rows})
        states = [(t, [(r["uuid"], dict(r["data"])) for r in rows if r["snapshot_at"] == t]) for t in times]
        states.append((None, m[entity]))
        out[entity] = states
    return out


def returned_keys(data_dir):
    out = []
    for entity, states in _states(data_dir).items():
        held = defaultdict(set)
        for i, (_, rows) in enumerate(states):
            for u, _d in rows:
                if u is not None and u != "nan":
                    held[u].add(i)
        for u, idx in held.items():
            idx = sorted(idx)
            for a, b in zip(idx, idx[1:]):
                if b - a > 1:
                    out.append((entity, u, states[a][0], states[b][0]))
    return out


def record_versions(data_dir):
    out = []
    for entity, states in _states(data_dir).items():
        times = [t for t, _ in states]
        frm = [None] + [times[i - 1] for i in range(1, len(times) - 1)] + ([times[-2]] if len(times) > 1 else [])
        to = times[:-1] + [None]
        per = defaultdict(dict)
        bad = set()
        for i, (_, rows) in enumerate(states):
            for u, d in rows:
                if u is None or u == "nan":
                    continue
                if i in per[u]:
                    bad.add(u)
                per[u][i] = d
        for u, by_state in per.items():
            if u in bad:
                continue
            runs = []
            for i in sorted(by_state):
                if runs and runs[-1][1] == i - 1 and runs[-1][2] == by_state[i]:
                    runs[-1][1] = i
                else:
                    runs.append([i, i, by_state[i]])
            for n, (a, b, d) in enumerate(runs, start=1):
                out.append((entity, u, n, frm[a], to[b], d))
    return out


def redundant_snapshots(data_dir):
    from collections import Counter
    out = []
    for entity, states in _states(data_dir).items():
        snaps = states[:-1]
        for (pt, prow), (t, rows) in zip(snaps, snaps[1:]):
            bag_ = Counter((u, tuple(sorted(d.items(), key=lambda x: x[0]))) for u, d in rows)
            pbag = Counter((u, tuple(sorted(d.items(), key=lambda x: x[0]))) for u, d in prow)
            if bag_ == pbag:
                out.append((entity, t, pt, len(rows)))
    return out


def schema_drift_report(data_dir):
    out = []
    for entity, states in _states(data_dir).items():
        fields = [set().union(*[set(d) for _, d in rows]) if t is not None else set(ENTITIES[entity].columns)
                  for t, rows in states]
        for i in range(1, len(states)):
            for f in fields[i] - fields[i - 1]:
                out.append((entity, states[i - 1][0], states[i][0], f, "added"))
            for f in fields[i - 1] - fields[i]:
                out.append((entity, states[i - 1][0], states[i][0], f, "dropped"))
    return out


def state_as_of(data_dir, ts):
    out = {}
    for entity, states in _states(data_dir).items():
        later = [(t, rows) for t, rows in states[:-1] if t > ts]
        out[entity] = later[0] if later else (None, states[-1][1])
    return out


def state_diff(data_dir, t1, t2):
    a, b = state_as_of(data_dir, t1), state_as_of(data_dir, t2)
    out = []
    for entity in ENTITIES:
        out += diff(entity, a[entity][1], b[entity][1], seen=None, nan_is_null=True, ts=t2)
    return out


def export_dry_run(data_dir):
    clean = clean_exports(data_dir)
    reasons = validate(clean)
    hist = table(data_dir, "main_history")
    m = mains(data_dir)
    out = []
    for eid, (ws, ts, _, recs) in clean.items():
        if reasons[eid] is not None:
            continue
        rows = [r for r in hist if r["entity"] == ws]
        if m[ws]:
            base = m[ws]
        elif rows:
            top = max(r["snapshot_at"] for r in rows)
            base = [(r["uuid"], dict(r["data"])) for r in rows if r["snapshot_at"] == top]
        else:
            base = []
        seen = {r["uuid"] for r in rows if r["uuid"] is not None} | {u for u, _ in m[ws] if u is not None}
        out += [(eid, *x) for x in diff(ws, base, [(r["uuid"], r) for r in recs], seen=seen, ts=ts)]
    return out


def first_load(data_dir):
    clean = clean_exports(data_dir)
    reasons = validate(clean)
    out = []
    for entity in ENTITIES:
        runs = sorted((e[1], eid) for eid, e in clean.items() if e[0] == entity and reasons[eid] is None)
        if runs:
            ts, eid = runs[0]
            out += diff(entity, [], [(r["uuid"], r) for r in clean[eid][3]], seen=set(), ts=ts)
    return out


def arrival_anomalies(data_dir):
    from collections import Counter
    exports = table(data_dir, "sheet_exports")
    heads = defaultdict(list)
    for h in table(data_dir, "sheet_headers"):
        heads[h["export_id"]].append((h["col_no"], h["header"]))
    rows = defaultdict(Counter)
    for r in table(data_dir, "sheet_rows"):
        rows[r["export_id"]][tuple(r["cells"])] += 1
    out = []
    for e in exports:
        late = [o["export_id"] for o in exports if o["worksheet"] == e["worksheet"]
                and o["export_id"] < e["export_id"] and o["exported_at"] > e["exported_at"]]
        if late:
            out.append((e["export_id"], "late", e["worksheet"], min(late)))
        red = [o["export_id"] for o in exports if o["worksheet"] == e["worksheet"]
               and o["export_id"] < e["export_id"] and o["exported_at"] == e["exported_at"]
               and sorted(heads[o["export_id"]]) == sorted(heads[e["export_id"]])
               and rows[o["export_id"]] == rows[e["export_id"]]]
        if red:
            out.append((e["export_id"], "redelivery", e["worksheet"], min(red)))
    return out


def primary_key_check(data_dir):
    from collections import Counter
    clean = clean_exports(data_dir)
    out = []
    for name in ("accounts", "centers"):
        spec = ENTITIES[name]
        sources = [(spec.main_table, [r.get(spec.primary_key) for r in table(data_dir, spec.main_table)])]
        sources += [(f"export:{eid}", [r[spec.primary_key] for r in recs])
                    for eid, (ws, _, _, recs) in clean.items() if ws == name]
        for src, keys in sources:
            for k, n in Counter(keys).items():
                if k is None or n > 1:
                    out.append((src, k, n))
    return out


def components(edges):
    """{(entity, uuid): (component_id, size)} by union-find."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for e, a, b in edges:
        for x in ((e, a), (e, b)):
            parent.setdefault(x, x)
        ra, rb = find((e, a)), find((e, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    out = {}
    for root, members in groups.items():
        cid = min(u for _, u in members)
        for m in members:
            out[m] = (cid, len(members))
    return out
