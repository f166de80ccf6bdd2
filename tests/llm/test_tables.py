"""Results kept in the shared folder leave nothing else on disk."""

import time

from streamlens.llm.tables import stored
from streamlens.session import FREE_SHUFFLES


def shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllBlocks().mkString(",").split(",") if name.startswith("shuffle_")}


def test_shuffles_of_a_stored_result_are_freed(spark):
    before, setting = shuffle_files(spark), spark.conf.get(FREE_SHUFFLES)
    counts = stored(spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count(), "counts")
    until = time.monotonic() + 5
    while shuffle_files(spark) - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(FREE_SHUFFLES) == setting
    assert sorted(r["count"] for r in counts.collect()) == [142] * 1 + [143] * 6
