"""The audit log: one entry as each load starts and one as it ends.

The log is a Parquet table partitioned by ``table_name``, ``run`` and ``phase`` (``start`` or
``end``). Each entry is written straight into its own partition folder, replacing whatever an
earlier attempt of the same run left there, so a retried run keeps exactly one start and one end
entry and no write ever touches another run's entries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.sources import storage

AUDIT_SCHEMA = (
    "table_name string, run_id bigint, run_date date, phase string, status string, "
    "rows_loaded bigint, rows_distinct bigint, rows_inserted bigint, rows_updated bigint, "
    "error string, schema_name string, pipeline_id string, task_id string, logged_at timestamp"
)
AUDIT_COLUMNS = [c.split(" ")[0] for c in AUDIT_SCHEMA.split(", ")]

RESULT_COLUMNS = ["table_name", "status", "rows_inserted", "rows_updated", "error"]


class AuditLog:
    def __init__(self, spark: SparkSession, root: str, pipeline_id: str = "daily_feed_load",
                 schema_name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pipeline_id = pipeline_id
        self.schema_name = schema_name

    def write(self, table_name: str, run_id: int, phase: str, status: str | None, *,
              run_date: dt.date | None = None, rows_loaded: int | None = None,
              rows_distinct: int | None = None, rows_inserted: int | None = None,
              rows_updated: int | None = None, error: str | None = None,
              task_id: str | None = None) -> None:
        """Write one entry into its own partition folder, replacing an earlier attempt's entry."""
        row = (run_date, status, rows_loaded, rows_distinct, rows_inserted, rows_updated, error,
               self.schema_name, self.pipeline_id, task_id or table_name.lower(), dt.datetime.now(dt.timezone.utc))
        schema = ", ".join(c for c in AUDIT_SCHEMA.split(", ")
                           if c.split(" ")[0] not in ("table_name", "run_id", "phase"))
        path = f"{self.root}/table_name={table_name}/run={run_id}/phase={phase}"
        self.spark.createDataFrame([row], schema).coalesce(1).write.mode("overwrite").parquet(path)

    def read(self) -> DataFrame:
        if not storage.exists(self.spark, self.root):
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        df = self.spark.read.parquet(self.root)
        return df.select(
            F.col("table_name").cast("string"), F.col("run").cast("bigint").alias("run_id"),
            "run_date", F.col("phase").cast("string"), *AUDIT_COLUMNS[4:],
        )

    def results(self) -> DataFrame:
        """The end entry of every run."""
        return self.read().where(F.col("phase") == "end")

    def latest_results(self) -> DataFrame:
        """The end entry of each table's newest run."""
        w = Window.partitionBy("table_name").orderBy(F.col("run_id").desc(), F.col("logged_at").desc())
        return self.results().withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
