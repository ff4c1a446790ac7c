"""Table-level jobs: each takes a SparkSession and the folder holding the tables, ``<dir>/<name>.parquet``.

These are the entry points a scheduler calls. Jobs that write (the loads) keep their tables in
a fresh warehouse folder below the cluster's shared checkpoint folder and return what they
wrote; read-only reports return a DataFrame straight from the tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.feeds import FEEDS, Feed, feed
from stagecraft.functions import records
from stagecraft.operators import copies, day_runs, history, lint, profiles, store_checks
from stagecraft.plans import call_reports, export, feed_load, lint_report
from stagecraft.sources import source_files, stage, storage
from stagecraft.sources.stage import read_feed_table


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def feed_lines(spark: SparkSession, tables_dir: str, f: Feed) -> DataFrame:
    return read_feed_table(spark, table_path(tables_dir, f.feed_table))


def warehouse_for(spark: SparkSession, tables_dir: str, label: str) -> feed_load.Warehouse:
    """A fresh warehouse whose stores start from the store tables in ``tables_dir``."""
    bases = {f.name: table_path(tables_dir, f.store_table) for f in FEEDS.values()}
    return feed_load.Warehouse(spark, storage.new_work_dir(spark, label), bases)


# -- full-stage loads ------------------------------------------------------------------------

def load_one_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load every staged line of one feed into its store as one run; return the store after it.

    Raises ``MergeConflict``, with the store as it was, if an upsert finds several records for a stored key.
    """
    f = feed(name)
    wh = warehouse_for(spark, tables_dir, f"load-{name}")
    feed_load.load_feed(spark, f, feed_lines(spark, tables_dir, f), wh)
    return wh.store(f).read()


def load_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_one_feed(spark, tables_dir, "call")


def load_extensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_one_feed(spark, tables_dir, "extension")


def load_ivr_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_one_feed(spark, tables_dir, "ivr_call")


def load_ivr_extensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_one_feed(spark, tables_dir, "ivr_extension")


def upsert_day_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why day-by-day upsert runs fail: per feed and landing day, the keys that blocked the run.

    Replays the extension and IVR menu feeds one landing day at a time against their stores
    (by the rules of the incremental loads) and lists, for each failed day, every stored key
    that two or more different records of that day carry.
    """
    out = None
    for name, f in FEEDS.items():
        if not f.upsert:
            continue
        lines = feed_lines(spark, tables_dir, f).select(
            records.utc_day("landed_at").alias("landing_day"), "line")
        work = storage.new_work_dir(spark, f"conflicts-{name}")
        storage.write_committed(day_runs.day_records(lines), work)
        drecs = spark.read.schema(day_runs.DAY_RECORDS_SCHEMA).parquet(work)
        store = spark.read.parquet(table_path(tables_dir, f.store_table)).select("id", "record")
        _, outcome, _ = day_runs.plan_runs(drecs, store, upsert=True)
        rows = day_runs.blocking_keys(drecs, store, outcome).select(
            F.lit(name).alias("feed"), F.col("day").alias("run_date"), "id", "records", "store_rows")
        out = rows if out is None else out.unionByName(rows)
    return out


def store_divergence(name: str, full: DataFrame, daily: DataFrame) -> DataFrame:
    """Pairs (id, record) held a different number of times by two versions of a store."""
    return store_checks.differing_rows(full, daily, "full_rows", "daily_rows").select(F.lit(name).alias("feed"), "*")


def late_impact(stores: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """What files that came late changed: rows that differ between each feed's on-time and late store."""
    return reduce(DataFrame.unionByName, [
        store_checks.differing_rows(on_time, late, "on_time_rows", "late_rows").select(F.lit(name).alias("feed"), "*")
        for name, (on_time, late) in stores.items()])


def stale_store_rows(spark: SparkSession, tables_dir: str, stores: dict[str, DataFrame]) -> DataFrame:
    """The rows of each feed's store that are not the newest staged record of their key."""
    return reduce(DataFrame.unionByName, [
        store_checks.stale_rows(store, history.newest_records(history.keyed_lines(labelled_lines(spark, tables_dir, [name]))))
        .select(F.lit(name).alias("feed"), "*")
        for name, store in stores.items()])


def daily_feed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily entry point: four full-stage loads in their two chains, one result row per feed."""
    wh = warehouse_for(spark, tables_dir, "daily")
    lines = {name: feed_lines(spark, tables_dir, f) for name, f in FEEDS.items()}
    return feed_load.daily_feed_load(spark, lines, wh)


def new_environment(spark: SparkSession, stage_root: str, schema_name: str) -> DataFrame:
    """Fill empty stores from all files on a stage, as one daily run that fails if a load fails.

    Returns the rows of the four stores: ``table_name, id, record``. ``schema_name`` goes to the audit log.
    """
    wh = feed_load.Warehouse(spark, storage.new_work_dir(spark, "environment"), schema_name=schema_name)
    return feed_load.load_environment(spark, stage_root, wh)


def reload_dump(spark: SparkSession, tables_dir: str, name: str = "call",
                loaded_at: dt.datetime = dt.datetime(2026, 12, 31, 6, 0, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Replace a feed's dump with its staged lines, all stamped with ``loaded_at``."""
    f = feed(name)
    wh = warehouse_for(spark, tables_dir, f"dump-{name}")
    dump = feed_load.reload_dump(feed_lines(spark, tables_dir, f), wh.dump_path(f), loaded_at)
    return dump.select("record", "loaded_at")


def extract_telephony_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every feed's records to a fresh stage as JSON Lines files by landing day.

    The records come from the feed tables, which hold what the telephony service delivered.
    Returns the lines read back from the files: ``feed, dt, path, line``.
    """
    exports = labelled_lines(spark, tables_dir).select("feed", "landed_at", "line")
    stage_root = storage.new_work_dir(spark, "stage")
    return export.export_to_stage(spark, exports, stage_root, list(FEEDS))


# -- reports over the stage and the stores ----------------------------------------------------

# Reference SQL (DuckDB, with each table registered as a view under its name) stating what some
# of the reports below return; the tests compare the Spark jobs with it.

_ALL_FEED_LINES_SQL = """
    SELECT 'call' AS feed, * FROM call_feed
    UNION ALL SELECT 'extension', * FROM extension_feed
    UNION ALL SELECT 'ivr_call', * FROM ivr_call_feed
    UNION ALL SELECT 'ivr_extension', * FROM ivr_extension_feed
"""

# The merge key of every staged call line: the ``id`` field as text, null when missing or null.
EXTRACT_CALL_KEYS_SQL = """
SELECT path, line_no,
       CASE WHEN json_type(line, '$.id') = 'NULL' THEN NULL
            ELSE json_extract_string(line, '$.id') END AS id
FROM call_feed
"""

# Line texts occurring on two or more rows of a feed, with their copies and distinct files.
DUPLICATE_LINES_SQL = f"""
SELECT feed, line, count(*) AS copies, count(DISTINCT path) AS files
FROM ({_ALL_FEED_LINES_SQL}) AS lines
GROUP BY feed, line
HAVING count(*) >= 2
"""

# Files whose modification time lies more than seven days before their landing.
LATE_MODIFIED_FILES_SQL = f"""
SELECT feed, path, landed_at, modified_at, count(*) AS lines
FROM ({_ALL_FEED_LINES_SQL}) AS lines
WHERE modified_at < landed_at - INTERVAL 7 DAY
GROUP BY feed, path, landed_at, modified_at
"""

# Files repeating an earlier file's whole content (line texts in order) within a feed, with the
# original (earliest landing, then smallest path) and whole seconds since the original landed.
RESENT_FILES_SQL = f"""
WITH files AS (
    SELECT feed, path, min(landed_at) AS landed_at, count(*) AS lines,
           string_agg(line, chr(10) ORDER BY line_no) AS content
    FROM ({_ALL_FEED_LINES_SQL}) AS lines
    GROUP BY feed, path
), grouped AS (
    SELECT *,
           first_value(path) OVER (PARTITION BY feed, content ORDER BY landed_at, path) AS original_path,
           first_value(landed_at) OVER (PARTITION BY feed, content ORDER BY landed_at, path) AS original_landed,
           count(*) OVER (PARTITION BY feed, content) AS copies
    FROM files
)
SELECT feed, path, original_path, lines,
       CAST(floor(epoch(landed_at) - epoch(original_landed)) AS BIGINT) AS landed_after
FROM grouped
WHERE copies >= 2 AND path <> original_path
"""

# Lines whose key field is spelled in another case, missing, JSON null, or padded with white space.
KEY_ANOMALIES_SQL = f"""
WITH k AS (
    SELECT feed, path, line_no, line, json_keys(line) AS names FROM ({_ALL_FEED_LINES_SQL}) AS lines
)
SELECT feed, path, line_no, anomaly FROM (
    SELECT feed, path, line_no,
           CASE WHEN NOT list_contains(names, 'id') AND list_contains(list_transform(names, lambda n: lower(n)), 'id')
                    THEN 'other_case'
                WHEN NOT list_contains(names, 'id') THEN 'missing'
                WHEN json_type(line, '$.id') = 'NULL' THEN 'null'
                WHEN json_type(line, '$.id') = 'VARCHAR'
                     AND regexp_matches(json_extract_string(line, '$.id'),
                                        '^[\\s\\p{{Z}}\\x0B\\x{{85}}]|[\\s\\p{{Z}}\\x0B\\x{{85}}]$')
                    THEN 'padded'
           END AS anomaly
    FROM k
) WHERE anomaly IS NOT NULL
"""

# Paths listed two or more times, with their first and last listing position.
REPEATED_LISTING_PATHS_SQL = """
SELECT path, count(*) AS listings, min(position) AS first_position, max(position) AS last_position
FROM source_files
GROUP BY path
HAVING count(*) >= 2
"""

# References from payload fields to the feed whose keys they name.
REFERENCES = [
    ("call", "extension.id", "extension", "extension.id"),
    ("ivr_call", "transferTo.extensionId", "extension", "transferTo.extensionId"),
    ("ivr_extension", "actions[].extension.id", "extension", "actions[].extension.id"),
    ("ivr_call", "ivrMenu.id", "ivr_extension", "ivrMenu.id"),
]


def labelled_lines(spark: SparkSession, tables_dir: str, names=None) -> DataFrame:
    """The staged lines of the named feeds (all four by default) with a ``feed`` column."""
    out = None
    for name in names or FEEDS:
        df = profiles.label_lines(feed_lines(spark, tables_dir, feed(name)), name)
        out = df if out is None else out.unionByName(df)
    return out


def labelled_stores(spark: SparkSession, tables_dir: str, names=None) -> DataFrame:
    """The store tables of the named feeds with ``store`` (table name) and ``store_feed``."""
    out = None
    for name in names or FEEDS:
        f = feed(name)
        df = spark.read.parquet(table_path(tables_dir, f.store_table)).select(
            F.lit(f.store_table).alias("store"), F.lit(name).alias("store_feed"), "id", "record")
        out = df if out is None else out.unionByName(df)
    return out


def extract_key(spark: SparkSession, tables_dir: str, name: str = "call") -> DataFrame:
    return profiles.extract_key(feed_lines(spark, tables_dir, feed(name)))


def distinct_records(spark: SparkSession, tables_dir: str, name: str = "call") -> DataFrame:
    return profiles.distinct_records(feed_lines(spark, tables_dir, feed(name)))


def merge_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.merge_preview(labelled_lines(spark, tables_dir), labelled_stores(spark, tables_dir),
                                  {n: f.upsert for n, f in FEEDS.items()})


def merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.merge_counts(labelled_lines(spark, tables_dir), labelled_stores(spark, tables_dir),
                                 {n for n, f in FEEDS.items() if f.upsert})


def upsert_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = [n for n, f in FEEDS.items() if f.upsert]
    return profiles.upsert_conflicts(labelled_lines(spark, tables_dir, names),
                                     labelled_stores(spark, tables_dir, names))


def upsert_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = [n for n, f in FEEDS.items() if f.upsert]
    return profiles.upsert_field_changes(labelled_lines(spark, tables_dir, names),
                                         labelled_stores(spark, tables_dir, names))


def key_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.key_anomalies(labelled_lines(spark, tables_dir))


def record_format_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.record_format_variants(labelled_lines(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.duplicate_lines(labelled_lines(spark, tables_dir))


def feed_field_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.feed_field_paths(labelled_lines(spark, tables_dir))


def schema_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.schema_drift_by_day(labelled_lines(spark, tables_dir))


def approx_distinct_keys_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.approx_distinct_keys_by_day(labelled_lines(spark, tables_dir))


def approx_line_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.approx_line_length_quantiles(labelled_lines(spark, tables_dir))


def feed_daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.feed_daily_profile(labelled_lines(spark, tables_dir))


def key_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = [n for n, f in FEEDS.items() if f.upsert]
    return profiles.key_version_history(labelled_lines(spark, tables_dir, names))


def stage_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.stage_file_inventory(labelled_lines(spark, tables_dir))


def late_modified_files(spark: SparkSession, tables_dir: str, age_days: int = 7) -> DataFrame:
    return profiles.late_modified_files(labelled_lines(spark, tables_dir), age_days * 86400)


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.resent_files(labelled_lines(spark, tables_dir))


def store_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.store_key_collisions(labelled_stores(spark, tables_dir))


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.dangling_references(labelled_lines(spark, tables_dir), labelled_stores(spark, tables_dir),
                                        REFERENCES)


def new_files_since(spark: SparkSession, tables_dir: str, name: str = "call",
                    after: dt.datetime = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc),
                    until: dt.datetime = dt.datetime(2026, 11, 8, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Lines of the files that landed in ``(after, until]``, whatever their modification time."""
    lines = stage.files_landed_between(feed_lines(spark, tables_dir, feed(name)), after, until)
    return stage.with_records(lines).select("path", "landed_at", "line_no", "record")


# -- the directory over time ------------------------------------------------------------------

def directory_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each extension and IVR menu, with the period in which it was valid."""
    names = [n for n, f in FEEDS.items() if f.upsert]
    return history.versions(history.keyed_lines(labelled_lines(spark, tables_dir, names)))


def extension_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.versions(history.keyed_lines(labelled_lines(spark, tables_dir, ["extension"])))


def calls_with_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged call with the name, type and department that its extension had when it began."""
    return call_reports.calls_with_extension(labelled_lines(spark, tables_dir, ["call"]), extension_versions(spark, tables_dir),
                                             storage.new_work_dir(spark, "calls"))


def department_call_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per day, department, direction and result, by the department at the time of the call."""
    return call_reports.department_calls(labelled_lines(spark, tables_dir, ["call"]), extension_versions(spark, tables_dir),
                                         storage.new_work_dir(spark, "calls"))


# -- source lint ------------------------------------------------------------------------------

def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_files.read_listing(spark, table_path(tables_dir, "source_files"))


def scan_sources(spark: SparkSession, listing_df: DataFrame, root: str) -> DataFrame:
    """Read each listed file under ``root`` whole, one row per listing row."""
    return source_files.scan_sources(listing_df, root)


def lint_sources(spark: SparkSession, listing_df: DataFrame, root: str) -> DataFrame:
    """Lint the listed files under ``root``; the report, valid rows first, each in listing order."""
    return lint_report.lint_listing(spark, listing_df, root, storage.new_work_dir(spark, "lint"))


def parse_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lint.parse_sources(listing(spark, tables_dir)).drop("defs")


def classify_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lint.classify(lint.parse_sources(listing(spark, tables_dir)))


def lint_sources_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lint.classify_strict(lint.parse_sources(listing(spark, tables_dir)))


def syntax_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lint.syntax_errors(lint.parse_sources(listing(spark, tables_dir)))


def top_level_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lint.top_level_definitions(lint.parse_sources(listing(spark, tables_dir)))


def statement_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lint.statement_kind_counts(lint.parse_sources(listing(spark, tables_dir)))


def lint_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lint.lint_summary(lint.classify(lint.parse_sources(listing(spark, tables_dir))))


def repeated_listing_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lint.repeated_listing_paths(listing(spark, tables_dir))


def _copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = storage.new_work_dir(spark, "shapes")
    storage.write_committed(copies.shapes(listing(spark, tables_dir)), work)
    return copies.copied_sources(spark.read.schema(copies.SHAPES_SCHEMA).parquet(work))


def copied_workflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files that are the same program under other names and settings, by group."""
    return _copies(spark, tables_dir).drop("constants")


def template_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The constants in which copied files differ: what a shared template would take as parameters."""
    return copies.differing_settings(_copies(spark, tables_dir))


def import_time_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calls that listed files make whenever they are imported."""
    return copies.import_time_calls(listing(spark, tables_dir))
