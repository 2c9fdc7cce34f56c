"""Intermediate tables leave nothing behind but their files."""

import time

from pyspark.sql import functions as F

from panelcast.llm.storage import CLEANUP, keep


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle")}


def test_a_kept_table_frees_its_shuffles(spark):
    before, setting = shuffle_files(spark), spark.conf.get(CLEANUP, None)
    kept = keep(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count(), "counts")
    end = time.time() + 10
    while shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(CLEANUP, None) == setting and kept.count() == 7
