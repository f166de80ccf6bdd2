"""Live sources: text landing folder and generated items, through real stream jobs."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from streamlens.functions.text import tokens
from streamlens.sources.live import  text_line_stream


def test_text_folder_stream_counts_words(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "part-0.txt"), "w", encoding="utf-8") as f:
        f.write("River river\nmoss  RIVER\n")
    lines = text_line_stream(spark, landing)
    words = lines.select(F.explode(tokens("line")).alias("token")).select(F.lower("token").alias("word"))
    counted = words.groupBy("word").count()
    out = os.path.join(scratch_dir, "counts")
    query = (counted.writeStream.outputMode("complete").foreachBatch(
        lambda df, _: df.write.mode("overwrite").parquet(out))
        .option("checkpointLocation", os.path.join(scratch_dir, "ck")).start())
    query.processAllAvailable()
    query.stop()
    got = {r.word: r["count"] for r in spark.read.parquet(out).collect()}
    assert got == {"river": 3, "moss": 1, "": 1}
