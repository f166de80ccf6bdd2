"""The cleaning stages on a small table; its credentials are made up for the test."""

from streamlens.sources.tables import table_path


def test_stages_keep_columns_and_clean_documents(spark, scratch_dir):
    import corpus_pipeline

    body = " ".join(f"word{i}" for i in range(200))
    item = " ".join(f"exam{i}" for i in range(20))
    rows = [(1, body, "en", "s1", 5), (2, body, "en", "s2", 5), (3, item, "en", "s1", 5), (4,
        "password=abcdefghijkl1234 fine", "en", "s1", 5),
            (5, None, None, None, None), (6, "clean text", "fr", "s3", 5), (6, "clean text", "fr", "s3", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(table_path(scratch_dir, "documents"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(table_path(scratch_dir, "benchmark"))
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(table_path(scratch_dir, "labels"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        if name != "tokens":
            kept = stage(spark, kept, scratch_dir)
            assert kept.columns == docs.columns, name
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert texts == {1: body, 4: "<secret> fine", 5: None, 6: "clean text"}
    result = corpus_pipeline.run(spark, scratch_dir)
    assert sorted(r["doc_id"] for r in result.collect()) == [1, 4, 5, 6]
