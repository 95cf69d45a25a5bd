import numpy as np
import pytest

from postlens.llm import mixing


def test_every_source_stays_within_one_block_of_its_weight():
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 40):
        weights = rng.random(n) + 0.01
        shares = weights / weights.sum()
        order = np.array(mixing.next_sources(shares.tolist(), [0] * n, [10**6] * n, 50_000))
        for source, share in enumerate(shares):
            assert np.abs(np.cumsum(order == source) - np.arange(1, 50_001) * share).max() < 1


def test_phases_place_every_block_once():
    n_blocks = [1000, 30, 7, 1, 0]
    plan = mixing.Plan(n_blocks, [1.0, 5.0, 1.0, 2.0, 1.0], stretch=16)
    slots = [plan.slots(source, np.arange(n)) for source, n in enumerate(n_blocks)]
    assert all((np.diff(own) > 0).all() for own in slots)
    assert sorted(np.concatenate(slots)) == list(range(1038))


def test_row_counts_follow_the_weights(spark):
    # A third of the rows has one source, and every fifth row has no id.
    docs = spark.range(60_000, numPartitions=7).selectExpr(
        "if(id % 5 = 0, null, id) AS doc_id", "concat('s', if(id % 3 = 0, 0, id % 19)) AS source")
    got = mixing.mix_documents(docs, block_rows=10).toPandas()
    sizes = got.groupby(["source", "block"]).size()
    assert sizes.max() == 10 and (sizes < 10).groupby("source").sum().max() <= 1
    weights = got.groupby("source").size() ** 0.5
    first_end = got.groupby("source")["slot"].max().min()
    for slot in range(0, first_end, 50):
        rows = got[got["slot"] < slot].groupby("source").size().reindex(weights.index, fill_value=0)
        assert (rows - 10 * slot * weights / weights.sum()).abs().max() < 10


def test_odd_rows(spark):
    rows = [(k, "s" + str(k % 3), "t") for k in range(500)] + [(None, None, None), (1, "s1", "t"), (1, "s1", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot string")
    got = mixing.mix_documents(docs, weights={"s0": 3.0}, block_rows=10).collect()
    assert len(got) == len(rows)
    blocks = {(r.source, r.block): r.slot for r in got}
    assert len(set(blocks.values())) == len(blocks)
    assert mixing.add_mix_position(docs).columns == [*docs.columns, "mix_position"]
    assert mixing.mix_documents(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_documents(docs, weights={"s0": 0.0})
