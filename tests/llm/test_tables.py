"""What writing an intermediate table leaves on the executors' disks."""

import time

from stagecraft.llm.tables import written

SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_what_was_shuffled_is_dropped_after_the_write(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SETTING)
    counts = written(spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count(), "counts")
    for _ in range(50):
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left and spark.conf.get(SETTING) == setting
    assert sum(r["count"] for r in counts.collect()) == 1000
