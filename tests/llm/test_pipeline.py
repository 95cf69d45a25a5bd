import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    def words(k, n=40):
        return " ".join(f"w{k}x{i}" for i in range(n))

    # Made-up texts: every tenth one holds an invented insult, one repeats another, one holds a benchmark item.
    texts = {k: words(k) + (" blorkface zweephead" if k % 10 == 0 else "") for k in range(200)}
    texts[201] = texts[11] + " tail"
    texts[202] = words(7000, 5) + " " + words(9000, 20)
    rows = [(k, t, "en", f"s{k % 3}", len(t)) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 10 == 0)) for k in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, words(9000, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in result) == [k for k in range(200) if k % 10]
    ends = sorted((r.start, r.start + r.n_tokens) for r in result)
    assert [a for a, _ in ends] == [0] + [b for _, b in ends[:-1]]
