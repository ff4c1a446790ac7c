"""Reports over staged lines and stores, for planning, monitoring and diagnosing loads.

Inputs are line tables with a ``feed`` column (see :func:`label_lines`) and store tables with a
``store`` column. Every report is a plain aggregation; where a report needs counts at two
levels (say distinct records per day), the finer level is aggregated first, so the wide data is
combined map-side and only small partial results cross the shuffle. Hot keys (one extension
carries a tenth of all calls) therefore never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.functions import json_paths, records
from stagecraft.operators import merge


def label_lines(lines: DataFrame, feed: str) -> DataFrame:
    return lines.withColumn("feed", F.lit(feed))


def keyed(lines: DataFrame) -> DataFrame:
    """Add tolerant ``record`` (canonical JSON, null when not an object), ``id`` and ``day``."""
    return records.with_record_and_key(lines).withColumn("day", records.utc_day("landed_at"))


# -- keys -------------------------------------------------------------------------------------

def extract_key(lines: DataFrame) -> DataFrame:
    return keyed(lines).select("path", "line_no", "id")


def key_anomalies(lines: DataFrame) -> DataFrame:
    """Lines whose key can never match as intended: other_case, missing, null or padded."""
    names = F.json_object_keys(F.col("line"))
    v = records.parse(F.col("line"))
    idv = F.try_variant_get(v, "$.id", "variant")
    has_id = F.array_contains(names, "id")
    has_other = F.exists(names, lambda n: F.lower(n) == F.lit("id"))
    id_text = F.try_variant_get(v, "$.id", "string")
    is_text = F.schema_of_variant(idv) == F.lit("STRING")
    anomaly = (
        F.when(~has_id & has_other, F.lit("other_case"))
        .when(~has_id, F.lit("missing"))
        .when(F.is_variant_null(idv), F.lit("null"))
        .when(is_text & F.regexp_like(id_text, F.lit(r"(?U)^\s|\s$")), F.lit("padded"))
    )
    return (
        lines.where(names.isNotNull())
        .select("feed", "path", "line_no", anomaly.alias("anomaly"))
        .where(F.col("anomaly").isNotNull())
    )


# -- records ----------------------------------------------------------------------------------

def distinct_records(lines: DataFrame) -> DataFrame:
    return merge.distinct_records(keyed(lines).select("id", "record"))


def record_format_variants(lines: DataFrame) -> DataFrame:
    """Distinct records delivered in two or more different line texts."""
    texts = keyed(lines).groupBy("feed", "id", "record", "line").agg(F.count(F.lit(1)).alias("n"))
    return (
        texts.groupBy("feed", "id", "record")
        .agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("lines"))
        .where(F.col("texts") >= 2)
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts found on two or more rows, byte for byte."""
    per_file = lines.groupBy("feed", "line", "path").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("feed", "line")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("files"))
        .where(F.col("copies") >= 2)
    )


# -- payload schema ---------------------------------------------------------------------------

def _path_rows(lines: DataFrame) -> DataFrame:
    return lines.select(
        "feed", records.utc_day("landed_at").alias("day"),
        F.explode(json_paths.path_kinds(F.col("line"))).alias("pk"),
    ).select("feed", "day", "pk.field_path", "pk.kind")


def feed_field_paths(lines: DataFrame) -> DataFrame:
    return _path_rows(lines).groupBy("feed", "field_path", "kind").agg(F.count(F.lit(1)).alias("lines"))


def schema_drift_by_day(lines: DataFrame) -> DataFrame:
    daily = _path_rows(lines).select("feed", "field_path", "kind", "day").distinct()
    return daily.groupBy("feed", "field_path").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
    )


# -- volumes ----------------------------------------------------------------------------------

def approx_distinct_keys_by_day(lines: DataFrame, log2_buckets: int = 14) -> DataFrame:
    k = keyed(lines)
    return k.groupBy("feed", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", log2_buckets)).cast("double").alias("approx_keys"))


def approx_line_length_quantiles(lines: DataFrame, accuracy: int = 100000) -> DataFrame:
    n = F.octet_length("line")
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("feed").agg(q.alias("q"), F.max(n).cast("bigint").alias("max_length")).select(
        "feed",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
        "max_length",
    )


def feed_daily_profile(lines: DataFrame) -> DataFrame:
    k = keyed(lines)
    recs = k.groupBy("feed", "day", "id", "record").agg(F.count(F.lit(1)).alias("n"))
    per_key = recs.groupBy("feed", "day", "id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("n").alias("n"))
    per_day = per_key.groupBy("feed", "day").agg(
        F.sum("n").alias("lines"),
        F.sum("records").alias("distinct_records"),
        F.count("id").alias("distinct_keys"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("null_key_lines"),
    )
    files = k.select("feed", "day", "path").distinct().groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("files"))
    return per_day.join(files, ["feed", "day"]).select(
        "feed", "day", "files", "lines", "distinct_records", "distinct_keys", "null_key_lines")


def key_version_history(lines: DataFrame) -> DataFrame:
    k = keyed(lines).where(F.col("id").isNotNull())
    day_recs = k.select("feed", "id", "day", "record").distinct()
    per_day = day_recs.groupBy("feed", "id", "day").agg(F.count(F.lit(1)).alias("day_versions"))
    spans = per_day.groupBy("feed", "id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("day_versions").alias("max_day_versions"),
    )
    versions = day_recs.select("feed", "id", "record").distinct().groupBy("feed", "id").agg(
        F.count(F.lit(1)).alias("versions"))
    return versions.join(spans, ["feed", "id"]).select(
        "feed", "id", "versions", "days", "first_day", "last_day", "max_day_versions")


# -- files ------------------------------------------------------------------------------------

def stage_file_inventory(lines: DataFrame) -> DataFrame:
    k = keyed(lines)
    recs = k.groupBy("feed", "path", "landed_at", "modified_at", "record", "id").agg(
        F.count(F.lit(1)).alias("n"))
    return recs.groupBy("feed", "path", "landed_at", "modified_at").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("null_key_lines"),
    )


def late_modified_files(lines: DataFrame, age_seconds: int = 7 * 86400) -> DataFrame:
    files = lines.groupBy("feed", "path", "landed_at", "modified_at").agg(F.count(F.lit(1)).alias("lines"))
    gap = F.unix_micros("landed_at") - F.unix_micros("modified_at")
    return files.where(gap > F.lit(age_seconds * 1_000_000))


def resent_files(lines: DataFrame) -> DataFrame:
    """Files repeating an earlier file's whole content under another path.

    Each file gets an order-sensitive fingerprint built by aggregation (hashes of
    ``(line_no, line)`` folded with XOR and summed), so no file's lines are ever collected in
    one place. Within a fingerprint group every file is paired with the group's original only,
    and the pair is then confirmed line by line with a join, so equality is exact. The original
    (earliest landing, then smallest path) is found by a map-side-combined aggregate rather than
    a window, so a large group of identical files is never ranked inside one task.
    """
    h1 = F.xxhash64("line_no", "line")
    h2 = F.hash("line_no", "line").cast("decimal(38,0)")
    files = lines.groupBy("feed", "path", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"), F.bit_xor(h1).alias("fx"), F.sum(h2).alias("fs"))
    group = ["feed", "lines", "fx", "fs"]
    originals = (
        files.groupBy(*group)
        .agg(F.min(F.struct("landed_at", "path")).alias("_o"), F.count(F.lit(1)).alias("_files"))
        .where(F.col("_files") > 1)
        .select(*group, F.col("_o.path").alias("original_path"), F.col("_o.landed_at").alias("original_landed"))
    )
    copies = files.join(originals, group).where(F.col("path") != F.col("original_path")).select(
        "feed", "path", "original_path", "lines", "landed_at", "original_landed")
    a = lines.select("feed", "path", "line_no", F.col("line").alias("a_line"))
    b = lines.select("feed", F.col("path").alias("original_path"), "line_no", F.col("line").alias("b_line"))
    pairs = copies.select("feed", "path", "original_path")
    same = (
        pairs.join(a, ["feed", "path"]).join(b, ["feed", "original_path", "line_no"])
        .where(F.col("a_line") == F.col("b_line"))
        .groupBy("feed", "path", "original_path").agg(F.count(F.lit(1)).alias("same"))
    )
    return copies.join(same, ["feed", "path", "original_path"]).where(F.col("same") == F.col("lines")).select(
        "feed", "path", "original_path", "lines",
        F.floor((F.unix_micros("landed_at") - F.unix_micros("original_landed")) / 1_000_000)
        .cast("bigint").alias("landed_after"),
    )


# -- stores -----------------------------------------------------------------------------------

def store_key_collisions(stores: DataFrame) -> DataFrame:
    canon = records.canonical(records.parse(F.col("record")))
    per_record = stores.where(F.col("id").isNotNull()).groupBy("store", "id", canon.alias("canon")).agg(
        F.count(F.lit(1)).alias("n"))
    return (
        per_record.groupBy("store", "id")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("records"))
        .where(F.col("rows") >= 2)
    )


# -- merges -----------------------------------------------------------------------------------

def _batch(lines: DataFrame) -> DataFrame:
    return keyed(lines).groupBy("feed", "id", "record").agg(F.count(F.lit(1)).alias("lines"))


def merge_preview(lines: DataFrame, stores: DataFrame, feeds: dict[str, bool]) -> DataFrame:
    """Per feed, what a full-stage load would do to each resulting row.

    ``feeds`` maps each feed name to True when it upserts, False when it only inserts.
    """
    # The batch feeds the key counts, the conflict check and the inserts; writing it once to the
    # shared checkpoint folder parses each line once and cuts the lineage for the three joins.
    batch = _batch(lines).checkpoint()
    store = stores.withColumnRenamed("store_feed", "feed")
    out = None
    for name, upsert in sorted(feeds.items()):
        p = merge.merge_preview(store.where(F.col("feed") == name).select("id", "record"),
                                batch.where(F.col("feed") == name).select("id", "record"),
                                upsert).withColumn("feed", F.lit(name))
        out = p if out is None else out.unionByName(p)
    return out.select("feed", "id", "record", "action")


def merge_counts(lines: DataFrame, stores: DataFrame, upsert_feeds: set[str]) -> DataFrame:
    """Dry-run totals per feed: lines, distinct records, inserts, updates, conflicting keys.

    One pass over the lines: distinct records are counted per key, each key is matched once
    against the store's key counts, and everything else is a sum over keys.
    """
    per_key = _batch(lines).groupBy("feed", "id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("lines").alias("lines"))
    store_ids = stores.withColumnRenamed("store_feed", "feed").where(F.col("id").isNotNull()).groupBy(
        "feed", "id").agg(F.count(F.lit(1)).alias("store_rows"))
    matched = F.col("store_rows").isNotNull()
    upsert = F.col("feed").isin(sorted(upsert_feeds))
    zero = F.lit(0).cast("bigint")
    return (
        per_key.join(store_ids, ["feed", "id"], "left")
        .groupBy("feed")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("records").cast("bigint").alias("distinct_records"),
            F.sum(F.when(~matched, F.col("records")).otherwise(zero)).cast("bigint").alias("inserted"),
            F.sum(F.when(matched & upsert, F.col("store_rows")).otherwise(zero)).cast("bigint").alias("updated"),
            F.count_if(matched & upsert & (F.col("records") > 1)).cast("bigint").alias("conflict_keys"),
        )
    )


def upsert_conflicts(lines: DataFrame, stores: DataFrame) -> DataFrame:
    k = keyed(lines).where(F.col("id").isNotNull())
    per_record = k.groupBy("feed", "id", "record").agg(
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
    keys = per_record.groupBy("feed", "id").agg(
        F.count(F.lit(1)).alias("records"), F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed")).where(F.col("records") >= 2)
    store_rows = stores.withColumnRenamed("store_feed", "feed").where(F.col("id").isNotNull()).groupBy(
        "feed", "id").agg(F.count(F.lit(1)).alias("store_rows"))
    return keys.join(store_rows, ["feed", "id"]).select(
        "feed", "id", "records", "store_rows", "first_landed", "last_landed")


def upsert_field_changes(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """For keys with exactly one store row and one batch record: top-level fields that differ."""
    batch = _batch(lines).where(F.col("id").isNotNull())
    one_batch = batch.groupBy("feed", "id").agg(F.count(F.lit(1)).alias("n"), F.min("record").alias("new"))
    one_batch = one_batch.where("n = 1").drop("n")
    st = stores.withColumnRenamed("store_feed", "feed").where(F.col("id").isNotNull())
    one_store = st.groupBy("feed", "id").agg(F.count(F.lit(1)).alias("n"), F.min("record").alias("old"))
    one_store = one_store.where("n = 1").drop("n")
    pairs = one_batch.join(one_store, ["feed", "id"])

    def fields(col: str, side: str) -> DataFrame:
        m = F.try_variant_get(records.parse(F.col(col)), "$", "map<string,variant>")
        return pairs.select("feed", "id", F.explode(m).alias("field", "_v")).select(
            "feed", "id", "field", F.to_json("_v").alias(side))

    joined = fields("new", "new_value").join(fields("old", "old_value"), ["feed", "id", "field"], "full")
    change = (
        F.when(F.col("old_value").isNull(), F.lit("added"))
        .when(F.col("new_value").isNull(), F.lit("removed"))
        .when(F.col("old_value") != F.col("new_value"), F.lit("changed"))
    )
    return joined.select("feed", "id", "field", change.alias("change")).where(F.col("change").isNotNull())


def dangling_references(lines: DataFrame, stores: DataFrame, references: list[tuple[str, str, str, str]]) -> DataFrame:
    """References in feed lines that match no key of the feed they point at.

    ``references`` holds ``(feed, field_path, target_feed, variant path)``; a path with ``[]``
    names list elements, as ``actions[].extension.id``. References are counted per line first
    (map-side), so a hot target never gathers its lines in one task before the anti join.
    """
    k = keyed(lines)
    targets = k.where(F.col("id").isNotNull()).select(F.col("feed").alias("target"), "id").unionByName(
        stores.where(F.col("id").isNotNull()).select(F.col("store_feed").alias("target"), "id")).distinct()
    refs = None
    for src, label, target, path in references:
        v = records.parse(F.col("line"))
        if "[]" in path:
            head, tail = path.split("[]", 1)
            items = F.try_variant_get(v, f"$.{head}", "array<variant>")
            vals = F.array_distinct(F.transform(items, lambda e: F.try_variant_get(e, f"${tail}", "string")))
        else:
            vals = F.array(F.try_variant_get(v, f"$.{path}", "string"))
        part = k.where(F.col("feed") == src).select(
            F.lit(src).alias("feed"), F.lit(label).alias("field_path"), F.lit(target).alias("target"),
            F.explode(vals).alias("ref_id")).where(F.col("ref_id").isNotNull())
        refs = part if refs is None else refs.unionByName(part)
    counted = refs.groupBy("feed", "field_path", "target", "ref_id").agg(F.count(F.lit(1)).alias("lines"))
    return counted.join(targets, (counted.target == targets.target) & (counted.ref_id == targets.id),
                        "left_anti").select("feed", "field_path", "ref_id", "lines")
