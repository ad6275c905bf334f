import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, tmp_path):
    """A small made-up corpus with one bad document for each filtering stage."""
    def prose(k):
        return " ".join(f"w{k}x{i * i % 991}" for i in range(200))

    item = " ".join(f"item{i}" for i in range(20))
    rows = [(k, prose(k), "en", "s", 1) for k in range(6)] + [(6, "short", "en", "s", 1), (7, prose(0), "en", "s", 1), (8, f"{prose(8)} {item}", "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        gone.append({r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()})
        docs = kept
    assert gone == [{6}, {7}, {8}]
    docs = spark.createDataFrame(rows, docs.schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= set(range(6))
