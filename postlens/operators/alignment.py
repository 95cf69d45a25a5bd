"""Keep the numbers of topics when the model is fitted anew.

A refitted model finds much the same topics in another order.  The new topics
are matched one to one with those of the fit before, so that the divergence of
their term weights is smallest in sum.  All tables here are as large as the
model, not the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def topic_divergences(phi: DataFrame, old_phi: DataFrame) -> DataFrame:
    """``topic, old_topic, jsd`` for every new and old topic; both tables hold ``topic, term_id, weight``."""
    new = phi.select("topic", "term_id", F.col("weight").alias("p"))
    old = old_phi.select(F.col("topic").alias("old_topic"), "term_id", F.col("weight").alias("q"))
    middle = (F.col("p") + F.col("q")) / 2

    def part(share: str):
        return F.when(F.col(share) > 0, F.col(share) * F.log(F.col(share) / middle)).otherwise(0.0)

    return (new.join(old, "term_id").groupBy("topic", "old_topic")
            .agg(F.greatest(F.lit(0.0), (F.sum(part("p")) + F.sum(part("q"))) / 2).alias("jsd")))


def cheapest_matching(cost: np.ndarray) -> np.ndarray:
    """The column matched to each row of a square table, with the smallest sum of all matchings.

    Rows join one by one.  Each takes the cheapest chain of exchanges that
    ends at a free column; prices on rows and columns keep costs from falling
    below zero, so the nearest column is final as in a shortest path search.
    """
    n = len(cost)
    row_price, column_price = np.zeros(n), np.zeros(n)
    row_of = np.full(n, -1)
    for added in range(n):
        distance, came_from = np.full(n, np.inf), np.full(n, -1)
        done = np.zeros(n, bool)
        row, reached, last = added, 0.0, -1
        while row >= 0:
            through = reached + cost[row] - row_price[row] - column_price
            nearer = ~done & (through < distance)
            distance[nearer], came_from[nearer] = through[nearer], last
            last = int(np.argmin(np.where(done, np.inf, distance)))
            reached, done[last] = distance[last], True
            row = row_of[last]
        row_price[added] += reached
        closed = done.copy()
        closed[last] = False
        row_price[row_of[closed]] += reached - distance[closed]
        column_price[closed] -= reached - distance[closed]
        while last >= 0:
            before = came_from[last]
            row_of[last] = row_of[before] if before >= 0 else added
            last = before
    return np.argsort(row_of)


def match_topics(divergences: DataFrame) -> DataFrame:
    """Add ``is_match`` to ``topic, old_topic, jsd``: the one-to-one matching with the smallest sum.

    If one fit has more topics, those left over have no match.
    """
    rows = divergences.select("topic", "old_topic", "jsd").collect()
    size = 1 + max((max(row.topic, row.old_topic) for row in rows), default=-1)
    cost = np.ones((size, size))  # above ln 2, the largest divergence
    for row in rows:
        cost[row.topic, row.old_topic] = row.jsd
    match = cheapest_matching(cost)
    return divergences.sparkSession.createDataFrame(
        [(row.topic, row.old_topic, row.jsd, bool(match[row.topic] == row.old_topic)) for row in rows],
        "topic int, old_topic int, jsd double, is_match boolean")


def keep_numbers(table: DataFrame, matches: DataFrame) -> DataFrame:
    """``table`` with the number of each topic's match for its ``topic``, and ``is_new``.

    A topic without a match gets the next number that no old topic had.
    """
    matched = {row.topic: row.old_topic for row in matches.where("is_match").collect()}
    last = matches.agg(F.max("old_topic")).first()[0]
    free = 0 if last is None else last + 1
    unmatched = sorted({row.topic for row in table.select("topic").distinct().collect()} - set(matched))
    numbers = [(topic, number, False) for topic, number in matched.items()]
    numbers += [(topic, free + i, True) for i, topic in enumerate(unmatched)]
    renamed = table.sparkSession.createDataFrame(numbers, "topic int, number int, is_new boolean")
    return (table.join(F.broadcast(renamed), "topic")
            .select(F.col("number").alias("topic"), *(name for name in table.columns if name != "topic"), "is_new"))
