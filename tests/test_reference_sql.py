"""Jobs with an exact answer against their reference SQL, on the odd tables
(nulls, repeated rows and repeated keys) and at sf0.01."""

import pytest

from oracle import assert_same, duck
from postlens.plans import corpus, posts, snapshots

JOBS = [
    (posts.decode_posts, posts.DECODE_POSTS_SQL),
    (posts.recover_bare_posts, posts.RECOVER_BARE_POSTS_SQL),
    (posts.describe_hashtags, posts.DESCRIBE_HASHTAGS_SQL),
    (posts.quarantine_bad_messages, posts.QUARANTINE_BAD_MESSAGES_SQL),
    (posts.hashtag_mentions, posts.HASHTAG_MENTIONS_SQL),
    (posts.deduplicate_posts, posts.DEDUPLICATE_POSTS_SQL),
    (posts.windowed_hashtag_counts, posts.WINDOWED_HASHTAG_COUNTS_SQL),
    (posts.ranked_window_trends, posts.RANKED_WINDOW_TRENDS_SQL),
    (posts.top_hashtags_per_window, posts.TOP_HASHTAGS_PER_WINDOW_SQL),
    (posts.hourly_hashtag_counts, posts.HOURLY_HASHTAG_COUNTS_SQL),
    (posts.top_hashtags, posts.TOP_HASHTAGS_SQL),
    (posts.arrival_delay_profile, posts.ARRIVAL_DELAY_PROFILE_SQL),
    (posts.hashtag_momentum, posts.HASHTAG_MOMENTUM_SQL),
    (posts.hashtag_first_seen, posts.HASHTAG_FIRST_SEEN_SQL),
    (posts.related_hashtags, posts.RELATED_HASHTAGS_SQL),
    (posts.export_full_data_set, posts.EXPORT_FULL_DATA_SET_SQL),
    (snapshots.verify_exports, snapshots.VERIFY_EXPORTS_SQL),
    (corpus.tokenize_posts, corpus.TOKENIZE_POSTS_SQL),
    (corpus.normalize_tokens, corpus.NORMALIZE_TOKENS_SQL),
    (corpus.remove_stop_words, corpus.REMOVE_STOP_WORDS_SQL),
    (corpus.lemmatize_tokens, corpus.LEMMATIZE_TOKENS_SQL),
    (corpus.lemma_corpus, corpus.LEMMA_CORPUS_SQL),
    (corpus.vectorize_pattern, corpus.VECTORIZE_PATTERN_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_stop_list_is_sparks_default(spark):
    from pyspark.ml.feature import StopWordsRemover
    from postlens.functions.text import ENGLISH_STOP_WORDS
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
