import numpy as np
import pyarrow as pa

from postlens.llm import toxicity


def make_texts(n, seed):
    """Made-up syllable texts; every fourth one gets an invented insult."""
    rng = np.random.default_rng(seed)
    texts, toxic = [], []
    for k in range(n):
        words = ["".join(rng.choice(["ra", "to", "mi", "sel", "und"], 3)) for _ in range(rng.integers(5, 60))]
        if k % 4 == 0:
            words.insert(len(words) // 2, rng.choice(["blorkface", "ZWEEPHEAD"]))
        texts.append(" ".join(words))
        toxic.append(int(k % 4 == 0))
    return texts, np.array(toxic)


def test_held_out_accuracy():
    model = toxicity.fit_ngram_model(*make_texts(800, 1))
    texts, toxic = make_texts(400, 2)
    assert ((toxicity.score_texts(pa.array(texts), model) >= 0.5) == toxic).mean() > 0.98


def test_odd_rows(spark):
    texts, toxic = make_texts(300, 3)
    labels = spark.createDataFrame([(k, int(t)) for k, t in enumerate(toxic)] + [(None, 1), (0, 1), (5, None)],
                                   "doc_id long, toxic int")
    train_docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = toxicity.train(train_docs, labels)
    odd = spark.createDataFrame([(1, None, "a"), (1, "", None), (None, "You ZWEEPHEAD! " * 30_000, "b"),
                                 (7, "ramito und", "c"), (7, "ramito und", "c")],
                                "doc_id long, text string, score string")
    rows = toxicity.score_documents(odd, model).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert [r.predicted for r in rows if r.doc_id is None] == [1]
    assert rows[0].score == rows[1].score and rows[3] == rows[4]
    assert toxicity.score_documents(odd.limit(0), model).count() == 0
    kept = toxicity.drop_toxic(odd, labels.limit(0))
    assert kept.columns == odd.columns


def test_training_never_sees_held_out_rows(spark):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(40)], "doc_id long, text string")
    held = {r.doc_id for r in docs.where(toxicity.is_held_out(docs.doc_id)).collect()}
    assert held
    labels = spark.createDataFrame([(k, int(k in held)) for k in range(40)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert model.intercept < 0 and not model.weight.any()
