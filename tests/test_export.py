"""The stage export round trip: what is exported is what the stage scan reads back."""

import collections

from pyspark.sql import functions as F

from stagecraft.plans.export import export_to_stage
from stagecraft.sources import stage


def test_export_round_trip(spark, scratch_dir):
    rows = [
        ("call", "2026-10-01 01:00:00", '{"id":"a"}'),
        ("call", "2026-10-01 23:59:59", '{"id":"a"}'),
        ("call", "2026-10-02 00:00:00", '{"id":"b","name":"Zoë"}'),
        ("extension", "2026-10-02 05:00:00", '{"id":7}'),
    ]
    exports = spark.createDataFrame(rows, "feed string, landed_at string, line string").withColumn(
        "landed_at", F.col("landed_at").cast("timestamp"))
    for _ in range(2):  # exporting again replaces the files
        staged = export_to_stage(spark, exports, f"{scratch_dir}/stage", ["call", "extension"]).collect()
        assert all(r.path.startswith(f"{r.feed}/dt={r.dt.isoformat()}/") for r in staged)
        assert collections.Counter((r.feed, r.dt.isoformat(), r.line) for r in staged) == collections.Counter((f, t[:10], x) for f, t, x in rows)
    lines = stage.read_stage_files(spark, f"{scratch_dir}/stage", "call").collect()
    assert sorted(r.line for r in lines) == sorted(t for f, _, t in rows if f == "call")
