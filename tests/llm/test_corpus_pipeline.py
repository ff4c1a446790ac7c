"""Pipeline stages on made-up documents whose ids are missing or repeated."""

import corpus_pipeline

PASSAGE = " ".join(f"a{i}" for i in range(60))
OTHER = " ".join(f"b{i}" for i in range(60))
SCHEMA = "doc_id long, text string"


def kept(docs):
    return sorted(map(tuple, docs.collect()), key=repr)


def test_one_near_copy_is_kept_whatever_the_ids(spark):
    alone = [(5, "a text of its own"), (None, "another one"), (None, None), (7, "")]
    copies = [(None, PASSAGE), (5, f"{PASSAGE} x"), (3, f"{PASSAGE} y"), (None, OTHER), (None, OTHER), (9, f"{OTHER} z"), (9, f"{OTHER} z")]
    docs = spark.createDataFrame(alone + copies, SCHEMA)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert kept(got) == sorted([*alone, (3, f"{PASSAGE} y"), (9, f"{OTHER} z")], key=repr)


def test_leaks_are_dropped_whatever_the_ids(spark, scratch_dir):
    spark.createDataFrame([("i", PASSAGE)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    clean = [(5, OTHER), (None, OTHER), (None, None)]
    docs = spark.createDataFrame([*clean, (5, f"so {PASSAGE}"), (None, PASSAGE)], SCHEMA)
    assert kept(corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir)) == sorted(clean, key=repr)
