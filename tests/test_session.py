import time

from pyspark.sql import functions as F

from shoplens.session import DROP_SHUFFLES, checkpoint_once


def _shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}


def test_checkpoints_free_the_shuffles_behind_them(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(DROP_SHUFFLES)
    counted = checkpoint_once(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    end = time.time() + 20
    while (left := _shuffle_files(spark) - before) and time.time() < end:
        time.sleep(0.1)
    assert not left
    assert {r["count"] for r in counted.collect()} == {100} and spark.conf.get(DROP_SHUFFLES) == setting
