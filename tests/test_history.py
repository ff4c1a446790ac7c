"""Version periods and the as-of lookup against plain Python, on the tables and on made-up lines."""

import bisect
import datetime as dt
import json
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stagecraft import jobs
from stagecraft.functions import times
from stagecraft.operators import history
from stagecraft.plans import call_reports

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 10, 1, 22, tzinfo=UTC)
LINES = "feed string, path string, landed_at timestamp, line_no int, line string"


def canon(text):
    return json.dumps(json.loads(text), sort_keys=True)


def aware(t):
    return None if t is None else t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)


def expected_versions(rows):
    """``{(feed, id): [(record, from, to)]}`` from ``(feed, path, landed_at, line_no, line)``."""
    landed = {}
    for feed, path, at, no, line in rows:
        key = json.loads(line).get("id")
        if key is not None:
            held = landed.setdefault((feed, str(key)), {}).setdefault(at, ("", 0, ""))
            landed[feed, str(key)][at] = max(held, (path, no, canon(line)))
    out = {}
    for key, by_time in landed.items():
        periods = []
        for at in sorted(by_time):
            record = by_time[at][2]
            if not periods or periods[-1][0] != record:
                if periods:
                    periods[-1][2] = at
                periods.append([record, at, None])
        out[key] = [tuple(p) for p in periods]
    return out


def got_versions(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.feed, r.id, r.version)):
        held = out.setdefault((r.feed, r.id), [])
        assert r.version == len(held) + 1
        held.append((canon(r.record), aware(r.valid_from), aware(r.valid_to)))
    return out


def feed_rows(tables_dir, name):
    table = pd.read_parquet(f"{tables_dir}/{name}_feed.parquet")
    return [(name, p, t.to_pydatetime().replace(tzinfo=UTC), n, x) for p, t, n, x in zip(table.path, table.landed_at, table.line_no, table.line)]


def test_directory_history_of_the_tables(spark, tables_dir):
    rows = feed_rows(tables_dir, "extension") + feed_rows(tables_dir, "ivr_extension")
    assert got_versions(jobs.directory_history(spark, tables_dir)) == expected_versions(rows)


def test_versions_return_and_land_together(spark):
    rng = random.Random(4)
    rows = [("f", f"p{rng.randint(0, 3)}", T0 + dt.timedelta(hours=rng.randint(0, 12)), i, json.dumps({"id": rng.choice([1, "1", 2, None]), "v": rng.randint(0, 2)})) for i in range(200)]
    rows += [("f", "p", T0, 500, '{"id": 9, "a": 1, "b": 2}'), ("f", "p", T0 + dt.timedelta(days=1), 1, '{"b":2,"a":1,"id":9}')]
    got = got_versions(history.versions(history.keyed_lines(spark.createDataFrame(rows, LINES))))
    assert got == expected_versions(rows)
    assert len(got["f", "9"]) == 1
    assert history.versions(history.keyed_lines(spark.createDataFrame([], LINES))).count() == 0


def lookup(periods, at):
    i = bisect.bisect_right([p[1] for p in periods], at) - 1
    return json.loads(periods[i][0]) if i >= 0 else {}


def test_calls_meet_the_version_of_their_time(spark, tables_dir):
    versions = expected_versions(feed_rows(tables_dir, "extension"))
    want = Counter()
    for record in {canon(r[4]) for r in feed_rows(tables_dir, "call")}:
        call = json.loads(record)
        at = dt.datetime.fromisoformat(call["startTime"]) if call.get("startTime") else None
        ext = (call.get("extension") or {}).get("id")
        found = lookup(versions.get(("extension", str(ext)), []), at) if at and ext is not None else {}
        want[call.get("id"), at, None if ext is None else str(ext), found.get("name"), found.get("type"), (found.get("contact") or {}).get("department")] += 1
    got = Counter((r[0], aware(r[1]), *r[2:]) for r in jobs.calls_with_extension(spark, tables_dir).collect())
    assert got == want


def test_lookup_keeps_every_event_once(spark):
    """A hot key with many versions a day, moments on the edges of periods, and null keys and moments."""
    rng = random.Random(6)
    hours = sorted(rng.sample(range(300), 60))
    periods = [("a", T0 + dt.timedelta(hours=a), T0 + dt.timedelta(hours=b) if b else None, i) for i, (a, b) in enumerate(zip(hours, [*hours[1:], None]))]
    periods.append(("b", T0, None, 99))
    events = [(i, rng.choice("aaaaaab") if i % 17 else None, T0 + dt.timedelta(hours=rng.randint(-30, 330)) if i % 13 else None) for i in range(3000)]
    df = history.with_version_at(
        spark.createDataFrame(events, "n int, key string, at timestamp"), "key", "at",
        spark.createDataFrame(periods, "id string, valid_from timestamp, valid_to timestamp, v int"), ["v"])
    want = {n: next((v for i, a, b, v in periods if key == i and at and a <= at and (b is None or at < b)), None) for n, key, at in events}
    rows = df.collect()
    assert len(rows) == len(events) and {r.n: r.v for r in rows} == want


@pytest.mark.parametrize("text, want", [
    ("2026-10-01T08:15:34.000Z", "2026-10-01T08:15:34"), ("2026-10-01T08:15", "2026-10-01T08:15:00"), ("2026-10-01T08:15:34,5+02:30", "2026-10-01T05:45:34.5"),
    ("2026-10-01T08:15:34-0100", "2026-10-01T09:15:34"), ("2026-10-01T08:15:34+02", "2026-10-01T06:15:34"), ("2026-10-01", None), ("08:15", None), ("", None),
    (None, None), ("2026-13-01T08:15:00Z", None), ("2026-10-01T25:15:00Z", None), ("soon", None), ("2026-10-01T08:15:34Z ", None),
])
def test_iso_instants_do_not_depend_on_the_session_zone(spark, text, want):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        [row] = spark.createDataFrame([(text,)], "t string").select(F.unix_micros(times.iso_instant(F.col("t")))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == (None if want is None else round(dt.datetime.fromisoformat(want + "+00:00").timestamp() * 1e6))


def test_department_report_counts_each_call_once(spark, scratch_dir):
    hour = lambda h: T0 + dt.timedelta(hours=h)
    call = lambda i, start, ext, **more: json.dumps({"id": i, "startTime": start, "extension": {"id": ext}} | more)
    calls = [
        ("call", "a", hour(0), 1, call("x", "2026-10-02T01:00:00Z", 7, direction="In", result="Missed", duration=5)),
        ("call", "b", hour(0), 1, call("x", "2026-10-02T01:00:00Z", 7, direction="In", result="Accepted", duration=60.5)),
        ("call", "a", hour(0), 2, call("y", "2026-10-02T05:00:00Z", "7", direction="In", result="Accepted", duration="9")),
        ("call", "a", hour(0), 3, call("z", "2026-10-02T05:00:00Z", 8, direction=1)),
        ("call", "a", hour(0), 4, call("w", "unknown", 7)), ("call", "a", hour(0), 5, call(None, "2026-10-02T05:00:00Z", 7)),
    ]
    entry = lambda d: json.dumps({"id": 7, "contact": {"department": d}})
    directory = [("extension", "e", hour(0), 1, entry("Sales")), ("extension", "e", hour(5), 1, entry("Support "))]
    versions = history.versions(history.keyed_lines(spark.createDataFrame(directory, LINES)))
    rows = call_reports.department_calls(spark.createDataFrame(calls, LINES), versions, f"{scratch_dir}/work").collect()
    day = dt.date(2026, 10, 2)
    assert Counter(tuple(r) for r in rows) == Counter([(day, "Sales", "In", "Accepted", 1, 60.5), (day, "Support ", "In", "Accepted", 1, 0.0), (day, None, None, None, 1, 0.0)])
