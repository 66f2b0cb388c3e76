import corpus_pipeline


def test_stages_keep_columns_and_odd_rows(spark, odd_docs, no_docs, sf01):
    for docs in (odd_docs, no_docs):
        start = docs.columns
        for name, stage in corpus_pipeline.STAGES:
            docs = spark.createDataFrame(stage(spark, docs, sf01).collect(), stage(spark, docs, sf01).schema)
            assert name == "mixed sources" or docs.columns == start
    assert docs.count() == 0


def test_all_stages_take_effect(spark, sf01):
    docs, left = spark.read.parquet(f"{sf01}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, sf01).toPandas(), docs.schema)
        left.append(docs.count())
    assert 900 < left[0] <= 1000 and left[0] >= left[1] > left[2] > left[3] > 500


def test_copies_from_four_fifths_similarity_on_are_one(spark):
    """Made-up texts: five-word similarity to the first is 96/116 = 0.83 for the second, 96/122 = 0.79 for the third."""
    base, new = [f"w{i}" for i in range(100)], [[f"{x}{i}" for i in range(n)] for x, n in (("x", 20), ("y", 26))]
    docs = spark.createDataFrame([(i, " ".join(base + more)) for i, more in enumerate([[], *new])], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.single_copies(spark, docs, "").collect()) == [0, 2]


def test_rows_without_an_id_of_their_own_are_judged_each(spark, tmp_path):
    """Made-up texts: copies and a benchmark passage among rows with null and repeated ids."""
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcde")
    docs = spark.createDataFrame([(1, a), (None, a), (None, b), (None, c), (7, d), (7, d), (7, e)], "doc_id long, text string")
    kept = corpus_pipeline.single_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (None, b), (None, c), (7, d), (7, e)], key=str)
    spark.createDataFrame([("x", b), ("y", e)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.uncontaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, clean), key=str) == sorted([(1, a), (None, a), (None, c), (7, d), (7, d)], key=str)


def test_columns_named_like_results_keep_their_values(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc\nd", 7, 8), (2, "a\nb\nc\nx", 9, None)], "doc_id long, text string, n_removed int, n_lines int")
    assert sorted(map(tuple, corpus_pipeline.unrepeated_lines(spark, docs, "").collect())) == [(1, "a\nb\nc\nd", 7, 8), (2, "x", 9, None)]
