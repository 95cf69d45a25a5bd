"""Topics keep their numbers when the model is fitted anew."""

from itertools import permutations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.operators import alignment as al
from postlens.plans import topics


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 6), st.integers(0, 2**32 - 1), st.sampled_from([3, 1000]))
def test_no_matching_is_cheaper(n, seed, steps):
    cost = np.random.default_rng(seed).integers(0, steps, (n, n)) / steps
    match = al.cheapest_matching(cost)
    assert sorted(match) == list(range(n))
    least = min(sum(cost[i, j] for i, j in enumerate(order)) for order in permutations(range(n)))
    assert abs(cost[np.arange(n), match].sum() - least) < 1e-9


def test_shuffled_topics_get_their_old_numbers_back(spark):
    rng = np.random.default_rng(3)
    old = rng.dirichlet(np.full(40, 0.1), 5)
    order = [3, 0, 4, 1, 2]
    new = np.vstack([0.9 * old[order] + 0.1 * rng.dirichlet(np.ones(40), 5), rng.dirichlet(np.full(40, 0.1), 1)])

    def table(phi):
        return spark.createDataFrame([(t, w, float(x)) for t, row in enumerate(phi) for w, x in enumerate(row)],
                                     "topic int, term_id int, weight double")

    matches = al.match_topics(al.topic_divergences(table(new), table(old)))
    assert {r.topic: r.old_topic for r in matches.where("is_match").collect()} == dict(enumerate(order))
    numbers = {(r.topic, r.is_new) for r in al.keep_numbers(table(new), matches).collect()}
    assert numbers == {(t, False) for t in range(5)} | {(5, True)}
    first = al.keep_numbers(table(old), matches.limit(0))
    assert {(r.topic, r.is_new) for r in first.collect()} == {(t, True) for t in range(5)}
    same = al.topic_divergences(table(old), table(old)).where("topic = old_topic")
    assert all(abs(r.jsd) < 1e-9 for r in same.collect())


def test_refit_matches_the_fit_before(spark, odd):
    rows = topics.align_refitted_topics(spark, odd, k=3).collect()
    assert len(rows) == 9 and all(0 <= r.jsd <= np.log(2) + 1e-9 for r in rows)
    matched = [(r.topic, r.old_topic) for r in rows if r.is_match]
    assert sorted(t for t, _ in matched) == sorted(o for _, o in matched) == [0, 1, 2]
