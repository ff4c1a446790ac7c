"""Reports over the given tables, compared with the reference SQL run by DuckDB."""

import datetime as dt
import json
import os

import duckdb
import pytest

from stagecraft import jobs

TABLES = ["call_feed", "extension_feed", "ivr_call_feed", "ivr_extension_feed", "call_store",
          "extension_store", "ivr_call_store", "ivr_extension_store", "source_files"]


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con


def norm(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(cursor_rows):
    return sorted(tuple(norm(v) for v in r) for r in cursor_rows)


@pytest.mark.parametrize("job, sql", [
    (jobs.extract_key, jobs.EXTRACT_CALL_KEYS_SQL),
    (jobs.duplicate_lines, jobs.DUPLICATE_LINES_SQL),
    (jobs.late_modified_files, jobs.LATE_MODIFIED_FILES_SQL),
    (jobs.repeated_listing_paths, jobs.REPEATED_LISTING_PATHS_SQL),
    (jobs.resent_files, jobs.RESENT_FILES_SQL),
    (jobs.key_anomalies, jobs.KEY_ANOMALIES_SQL),
])
def test_matches_reference_sql(spark, duck, tables_dir, job, sql):
    got = job(spark, tables_dir)
    want = duck.execute(sql).fetchall()
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(want)


def test_full_stage_insert_only_load(spark, duck, tables_dir):
    """The call store after one load: the store plus each distinct record whose key is new."""
    got = sorted((r.id or "", json.dumps(json.loads(r.record), sort_keys=True))
                 for r in jobs.load_calls(spark, tables_dir).collect())
    store = [(k, json.dumps(json.loads(r), sort_keys=True)) for k, r in duck.execute("SELECT id, record FROM call_store").fetchall()]
    ids = {k for k, _ in store if k is not None}
    batch = set()
    for (line,) in duck.execute("SELECT line FROM call_feed").fetchall():
        rec = json.loads(line)
        key = rec.get("id")
        batch.add((None if key is None else str(key), json.dumps(rec, sort_keys=True)))
    added = [(k, r) for k, r in batch if k is None or k not in ids]
    assert got == sorted((k or "", r) for k, r in store + added)


def test_resent_files_with_a_large_group_of_copies(spark):
    """Many files share one content; a reordered copy and a one-line prefix are not resends."""
    from stagecraft.operators import profiles

    t0 = dt.datetime(2026, 11, 1, 8, 0, 0)
    content = ['{"id": "a"}', '{"id": "b"}', '{"id": "b"}']
    files = {f"call/dt=2026-11-01/f{i:02d}.jsonl": (t0 + dt.timedelta(minutes=i), content) for i in range(12)}
    files["call/dt=2026-11-01/reordered.jsonl"] = (t0, list(reversed(content)))
    files["call/dt=2026-11-01/prefix.jsonl"] = (t0, content[:1])
    files["call/dt=2026-11-02/tie-b.jsonl"] = (t0 + dt.timedelta(days=1), ['{"id": "z"}'])
    files["call/dt=2026-11-02/tie-a.jsonl"] = (t0 + dt.timedelta(days=1), ['{"id": "z"}'])
    rows = [("call", path, landed, i + 1, line)
            for path, (landed, body) in files.items() for i, line in enumerate(body)]
    lines = spark.createDataFrame(rows, "feed string, path string, landed_at timestamp, line_no int, line string")

    by_content = {}
    for path, (landed, body) in files.items():
        by_content.setdefault(tuple(body), []).append((landed, path))
    want = []
    for body, group in by_content.items():
        original_landed, original = min(group)
        for landed, path in group:
            if path != original:
                want.append(("call", path, original, len(body), int((landed - original_landed).total_seconds())))
    got = [tuple(r) for r in profiles.resent_files(lines).collect()]
    assert sorted(got) == sorted(want)
    assert len(want) == 12
