"""The join-based merges against SQL MERGE (DuckDB) on generated stores and batches."""

import collections

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stagecraft.operators import merge

IDS = st.sampled_from(["1", "2", "3", None])
RECORDS = st.sampled_from(["a", "b", "c"])
ROWS = st.lists(st.tuples(IDS, RECORDS), max_size=5)


def duck_merge(store, batch, upsert):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (id VARCHAR, record VARCHAR)")
    con.execute("CREATE TABLE b (id VARCHAR, record VARCHAR)")
    if store:
        con.executemany("INSERT INTO t VALUES (?, ?)", store)
    if batch:
        con.executemany("INSERT INTO b VALUES (?, ?)", batch)
    update = "WHEN MATCHED THEN UPDATE SET record = b.record " if upsert else ""
    con.execute("MERGE INTO t USING (SELECT DISTINCT id, record FROM b) AS b ON t.id = b.id "
                f"{update}WHEN NOT MATCHED THEN INSERT VALUES (b.id, b.record)")
    return collections.Counter(con.execute("SELECT id, record FROM t").fetchall())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(store=ROWS, batch=ROWS, upsert=st.booleans())
def test_merge_matches_sql_merge(spark, store, batch, upsert):
    store_df = spark.createDataFrame(store, "id string, record string")
    batch_df = merge.distinct_records(spark.createDataFrame(batch, "id string, record string"))
    keys = merge.batch_keys(batch_df)
    conflicts = merge.conflicting_keys(store_df.select("id").where("id is not null"), keys).count()
    if upsert and conflicts:
        with pytest.raises(duckdb.Error):
            duck_merge(store, batch, upsert)
        return
    preview = merge.merge_preview(store_df, batch_df, upsert)
    got = collections.Counter((r.id, r.record) for r in preview.collect())
    assert got == duck_merge(store, batch, upsert)
