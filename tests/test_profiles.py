"""Stage profiles and dry-run reports over the sample tables, against plain-Python counts."""

import collections
import json

import pandas as pd
import pytest

from stagecraft import jobs
from stagecraft.feeds import FEEDS


def canon(text):
    return json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def key_of(record):
    value = json.loads(record).get("id")
    if value is None:
        return None
    return value if isinstance(value, str) else json.dumps(value)


@pytest.fixture(scope="module")
def lines(tables_dir):
    frames = []
    for name, f in FEEDS.items():
        d = pd.read_parquet(f"{tables_dir}/{f.feed_table}.parquet")
        d["feed"] = name
        frames.append(d)
    out = pd.concat(frames)
    out["rec"] = out.line.map(canon)
    out["key"] = out.rec.map(key_of)
    out["day"] = out.landed_at.dt.date
    return out


@pytest.fixture(scope="module")
def stores(tables_dir):
    return {n: pd.read_parquet(f"{tables_dir}/{f.store_table}.parquet") for n, f in FEEDS.items()}


def test_feed_daily_profile(spark, tables_dir, lines):
    want = {(feed, day): (g.path.nunique(), len(g), g.rec.nunique(), g.key.dropna().nunique(), int(g.key.isna().sum()))
            for (feed, day), g in lines.groupby(["feed", "day"])}
    got = {(r.feed, r.day): (r.files, r.lines, r.distinct_records, r.distinct_keys, r.null_key_lines)
           for r in jobs.feed_daily_profile(spark, tables_dir).collect()}
    assert got == want


def test_stage_file_inventory(spark, tables_dir, lines):
    want = {p: (g.feed.iloc[0], len(g), g.rec.nunique(), int(g.key.isna().sum())) for p, g in lines.groupby("path")}
    got = {r.path: (r.feed, r.lines, r.distinct_records, r.null_key_lines)
           for r in jobs.stage_file_inventory(spark, tables_dir).collect()}
    assert got == want


def test_record_format_variants(spark, tables_dir, lines):
    want = {(feed, rec): (key_of(rec), g.line.nunique(), len(g))
            for (feed, rec), g in lines.groupby(["feed", "rec"]) if g.line.nunique() >= 2}
    got = {(r.feed, canon(r.record)): (r.id, r.texts, r.lines)
           for r in jobs.record_format_variants(spark, tables_dir).collect()}
    assert got == want


def test_key_version_history(spark, tables_dir, lines):
    upserts = lines[lines.feed.isin(["extension", "ivr_extension"]) & lines.key.notna()]
    want = {(feed, k): (g.rec.nunique(), g.day.nunique(), g.day.min(), g.day.max(), g.groupby("day").rec.nunique().max())
            for (feed, k), g in upserts.groupby(["feed", "key"])}
    got = {(r.feed, r.id): (r.versions, r.days, r.first_day, r.last_day, r.max_day_versions)
           for r in jobs.key_version_history(spark, tables_dir).collect()}
    assert got == want


def test_merge_counts(spark, tables_dir, lines, stores):
    want = {}
    for name, f in FEEDS.items():
        g = lines[lines.feed == name]
        batch = set(zip(g.key, g.rec))
        ids = collections.Counter(stores[name].id.dropna())
        per_key = collections.Counter(k for k, _ in batch if k is not None)
        inserted = sum(1 for k, _ in batch if k is None or k not in ids)
        updated = sum(ids[k] for k in per_key if k in ids) if f.upsert else 0
        conflicts = sum(1 for k, c in per_key.items() if c > 1 and k in ids) if f.upsert else 0
        want[name] = (len(g), len(batch), inserted, updated, conflicts)
    got = {r.feed: (r.lines, r.distinct_records, r.inserted, r.updated, r.conflict_keys)
           for r in jobs.merge_counts(spark, tables_dir).collect()}
    assert got == want


def test_store_key_collisions(spark, tables_dir, stores):
    want = {}
    for name, f in FEEDS.items():
        st = stores[name]
        for k, g in st[st.id.notna()].groupby("id"):
            if len(g) >= 2:
                want[(f.store_table, k)] = (len(g), g.record.map(canon).nunique())
    got = {(r.store, r.id): (r.rows, r.records) for r in jobs.store_key_collisions(spark, tables_dir).collect()}
    assert got == want


def test_merge_preview_actions(spark, tables_dir, lines, stores):
    got = collections.Counter((r.feed, r.action) for r in jobs.merge_preview(spark, tables_dir).collect())
    for name, f in FEEDS.items():
        g = lines[lines.feed == name]
        batch = set(zip(g.key, g.rec))
        st = stores[name]
        ids = collections.Counter(st.id.dropna())
        per_key = collections.Counter(k for k, _ in batch if k is not None)
        assert got[(name, "insert")] == sum(1 for k, _ in batch if k is None or k not in ids)
        if f.upsert:
            conflict = sum(n for k, n in ids.items() if per_key.get(k, 0) > 1)
            update = sum(n for k, n in ids.items() if per_key.get(k, 0) == 1)
            assert (got[(name, "conflict")], got[(name, "update")]) == (conflict, update)
            assert got[(name, "keep")] == len(st) - conflict - update
        else:
            assert got[(name, "keep")] == len(st)


def ref_text(value):
    if value is None:
        return None
    return value if isinstance(value, str) else json.dumps(value)


def field(obj, *names):
    for name in names:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(name)
    return obj


def test_dangling_references(spark, tables_dir, lines, stores):
    keys = {}
    for target in ("extension", "ivr_extension"):
        feed_keys = set(lines[lines.feed == target].key.dropna())
        keys[target] = feed_keys | set(stores[target].id.dropna())
    want = collections.Counter()
    for r in lines.itertuples():
        rec = json.loads(r.line)
        refs = []
        if r.feed == "call":
            refs.append(("extension.id", "extension", field(rec, "extension", "id")))
        if r.feed == "ivr_call":
            refs.append(("transferTo.extensionId", "extension", field(rec, "transferTo", "extensionId")))
            refs.append(("ivrMenu.id", "ivr_extension", field(rec, "ivrMenu", "id")))
        if r.feed == "ivr_extension" and isinstance(rec.get("actions"), list):
            ids = {ref_text(field(a, "extension", "id")) for a in rec["actions"]}
            refs += [("actions[].extension.id", "extension", i) for i in ids]
        for path, target, value in refs:
            value = ref_text(value)
            if value is not None and value not in keys[target]:
                want[(r.feed, path, value)] += 1
    got = {(r.feed, r.field_path, r.ref_id): r.lines for r in jobs.dangling_references(spark, tables_dir).collect()}
    assert got == dict(want)


def naive_utc(ts):
    ts = pd.Timestamp(ts)
    return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts


def test_upsert_conflicts(spark, tables_dir, lines, stores):
    want = {}
    for name, f in FEEDS.items():
        if not f.upsert:
            continue
        store_ids = collections.Counter(stores[name].id.dropna())
        mine = lines[(lines.feed == name) & lines.key.notna()]
        for key, g in mine.groupby("key"):
            if g.rec.nunique() >= 2 and key in store_ids:
                want[(name, key)] = (g.rec.nunique(), store_ids[key], naive_utc(g.landed_at.min()),
                                     naive_utc(g.landed_at.max()))
    got = {(r.feed, r.id): (r.records, r.store_rows, naive_utc(r.first_landed), naive_utc(r.last_landed))
           for r in jobs.upsert_conflicts(spark, tables_dir).collect()}
    assert got == want


def test_upsert_field_changes(spark, tables_dir, lines, stores):
    def same(a, b):
        return json.dumps(a, sort_keys=True) == json.dumps(b, sort_keys=True)

    want = set()
    for name, f in FEEDS.items():
        if not f.upsert:
            continue
        store = stores[name].dropna(subset=["id"])
        one_store = {k: g.record.iloc[0] for k, g in store.groupby("id") if len(g) == 1}
        mine = lines[(lines.feed == name) & lines.key.notna()]
        for key, g in mine.groupby("key"):
            recs = set(g.rec)
            if len(recs) != 1 or key not in one_store:
                continue
            new, old = json.loads(recs.pop()), json.loads(one_store[key])
            for fld in set(new) | set(old):
                if fld not in old:
                    want.add((name, key, fld, "added"))
                elif fld not in new:
                    want.add((name, key, fld, "removed"))
                elif not same(new[fld], old[fld]):
                    want.add((name, key, fld, "changed"))
    got = {tuple(r) for r in jobs.upsert_field_changes(spark, tables_dir).collect()}
    assert got == want


def test_new_files_since_windows_give_each_file_once(spark, tables_dir, lines):
    import datetime as dt

    utc = dt.timezone.utc
    cuts = [dt.datetime(2026, 9, 1, tzinfo=utc), dt.datetime(2026, 11, 1, tzinfo=utc),
            dt.datetime(2026, 11, 8, tzinfo=utc), dt.datetime(2027, 2, 1, tzinfo=utc)]
    calls = lines[lines.feed == "call"]
    seen = []
    for a, b in zip(cuts, cuts[1:]):
        got = jobs.new_files_since(spark, tables_dir, "call", a, b).collect()
        landed = calls.landed_at.dt.tz_localize("UTC") if calls.landed_at.dt.tz is None else calls.landed_at
        mine = calls[(landed > pd.Timestamp(a)) & (landed <= pd.Timestamp(b))]
        assert sorted((r.path, r.line_no, canon(r.record)) for r in got) == sorted(
            zip(mine.path, mine.line_no, mine.rec))
        seen += [(r.path, r.line_no) for r in got]
    assert sorted(seen) == sorted(zip(calls.path, calls.line_no))


def test_dangling_references_on_made_up_rows(spark):
    """Numeric and text keys meet, null and missing references are skipped, a reference repeated
    in one line counts that line once, and store ids count as keys."""
    import datetime as dt

    from stagecraft.operators import profiles

    t = dt.datetime(2026, 11, 2, 9, 0, 0)
    feed_rows = [
        ("extension", '{"id": 7, "name": "a"}'),
        ("extension", '{"id": "8"}'),
        ("extension", '{"name": "no key"}'),
        ("ivr_extension", '{"id": 50}'),
        ("call", '{"id": "c1", "extension": {"id": "7"}}'),
        ("call", '{"id": "c2", "extension": {"id": 9}}'),
        ("call", '{"id": "c3", "extension": {"id": 9}}'),
        ("call", '{"id": "c4", "extension": {"id": null}}'),
        ("call", '{"id": "c5"}'),
        ("call", '{"id": "c6", "extension": {"id": 11}}'),
        ("ivr_call", '{"id": 1, "ivrMenu": {"id": 50}, "transferTo": {"extensionId": 8}}'),
        ("ivr_call", '{"id": 2, "ivrMenu": {"id": "51"}, "transferTo": {"extensionId": "12"}}'),
        ("ivr_extension", '{"id": 52, "actions": [{"extension": {"id": 13}}, {"extension": {"id": 13}},'
                          ' {"extension": {"id": 7}}, {"action": "Hangup"}]}'),
    ]
    lines = spark.createDataFrame(
        [(f, f"{f}/dt=2026-11-02/x.jsonl", t, i + 1, line) for i, (f, line) in enumerate(feed_rows)],
        "feed string, path string, landed_at timestamp, line_no int, line string")
    stores = spark.createDataFrame(
        [("EXTENSIONS", "extension", "11", '{"id": 11}'), ("EXTENSIONS", "extension", None, "{}")],
        "store string, store_feed string, id string, record string")
    got = {tuple(r) for r in profiles.dangling_references(lines, stores, jobs.REFERENCES).collect()}
    assert got == {
        ("call", "extension.id", "9", 2),
        ("ivr_call", "ivrMenu.id", "51", 1),
        ("ivr_call", "transferTo.extensionId", "12", 1),
        ("ivr_extension", "actions[].extension.id", "13", 1),
    }


def json_kind(value):
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "number"


def field_paths(value, path="", out=None):
    out = set() if out is None else out
    if path:
        out.add((path, json_kind(value)))
    if isinstance(value, dict):
        for name, inner in value.items():
            field_paths(inner, f"{path}.{name}" if path else name, out)
    elif isinstance(value, list):
        for inner in value:
            field_paths(inner, f"{path}[]", out)
    return out


def test_feed_field_paths(spark, tables_dir, lines):
    want = collections.Counter()
    for r in lines.itertuples():
        for path, kind in field_paths(json.loads(r.line)):
            want[(r.feed, path, kind)] += 1
    got = {(r.feed, r.field_path, r.kind): r.lines for r in jobs.feed_field_paths(spark, tables_dir).collect()}
    assert got == dict(want)


def test_schema_drift_by_day(spark, tables_dir, lines):
    days, kinds = collections.defaultdict(set), collections.defaultdict(set)
    for r in lines.itertuples():
        for path, kind in field_paths(json.loads(r.line)):
            days[(r.feed, path)].add(r.day)
            kinds[(r.feed, path)].add(kind)
    want = {k: (min(d), max(d), len(d), sorted(kinds[k])) for k, d in days.items()}
    got = {(r.feed, r.field_path): (r.first_day, r.last_day, r.days, list(r.kinds))
           for r in jobs.schema_drift_by_day(spark, tables_dir).collect()}
    assert got == want


def test_approx_distinct_keys_within_five_percent(spark, tables_dir, lines):
    exact = {k: g.key.dropna().nunique() for k, g in lines.groupby(["feed", "day"])}
    got = {(r.feed, r.day): r.approx_keys for r in jobs.approx_distinct_keys_by_day(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert (got[k] == 0) if n == 0 else abs(got[k] - n) <= 0.05 * n


def test_approx_line_length_quantiles_within_five_percent(spark, tables_dir, lines):
    import math

    got = {r.feed: r for r in jobs.approx_line_length_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(lines.feed)
    for feed, g in lines.groupby("feed"):
        lengths = sorted(len(s.encode("utf-8")) for s in g.line)
        assert got[feed].max_length == lengths[-1]
        for q, est in ((0.5, got[feed].p50), (0.9, got[feed].p90), (0.99, got[feed].p99)):
            exact = lengths[max(math.ceil(q * len(lengths)) - 1, 0)]
            assert abs(est - exact) <= 0.05 * exact


def test_upsert_day_conflicts_against_days_applied_in_turn(spark, tables_dir, lines, stores):
    want = set()
    for name, f in FEEDS.items():
        if not f.upsert:
            continue
        store = collections.Counter(stores[name].id.dropna())
        mine = lines[lines.feed == name]
        for day, g in sorted(mine.groupby("day"), key=lambda item: item[0]):
            by_key = collections.defaultdict(set)
            for rec, key in zip(g.rec, g.key):
                if key is not None:
                    by_key[key].add(rec)
            blocking = {k: len(v) for k, v in by_key.items() if len(v) > 1 and k in store}
            if blocking:
                want |= {(name, day, k, n, store[k]) for k, n in blocking.items()}
                continue
            for key, recs in by_key.items():
                if key not in store:
                    store[key] = len(recs)
    got = {tuple(r) for r in jobs.upsert_day_conflicts(spark, tables_dir).collect()}
    assert got == want
    assert want
