"""postlens: social-post stream analytics and topic modelling on Apache Spark.

The package turns a topic of self-describing JSON post messages, exported
mention snapshots and a headline corpus into hashtag trends, dashboard tables
and topic-model reports.  Every public operator is a function from Spark
DataFrames to Spark DataFrames, so the same code runs on a laptop in
``local[*]`` mode and on a large cluster.
"""

from postlens.session import build_session, ensure_utc, scratch_dir

__all__ = ["build_session", "ensure_utc", "scratch_dir"]
