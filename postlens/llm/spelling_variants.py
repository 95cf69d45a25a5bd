"""Group spelling variants: words of the corpus that differ by one letter.

Words are compared along their sorted list.  Every word walks the words after
it and keeps a band of edit-distance rows, one for each letter of the current
word; the next word reuses the rows of the prefix that both share, and where
a prefix is more than one edit away all words that begin with it are skipped.

Two words at one edit share their first half or their last half, so a task
walks only the words of equal halves, the latter written backwards.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.session import scratch_dir, ship_package

MIN_LETTERS = 5
MIN_OCCURRENCES = 3
#: One in so many occurrences loses a letter, as if mistyped.
TYPO_EVERY = 97
#: Distinct words that a task counts before it hands them on, and words in the lists that it walks, at most on average.
HELD_WORDS = 500_000
LISTED_WORDS = 200_000

#: Latin-1 letters: A-Z become a-z, U+00C0 and above stay, all else parts words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 192 or 97 <= b <= 122 else 32 for b in range(256))


def read_words(doc_id: object, text: str) -> Iterator[tuple[bytes, int]]:
    """Words of a text in Latin-1 with their occurrences, a fixed choice of them short of one letter."""
    start = zlib.crc32(f"{doc_id}:".encode())
    for word, n in Counter(text.encode("latin-1", "replace").translate(_FOLD).split()).items():
        if len(word) >= MIN_LETTERS:
            drawn = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
            if drawn % TYPO_EVERY == 0:
                at = drawn % len(word)
                word = word[:at] + word[at + 1:]
                if len(word) < MIN_LETTERS:
                    continue
            yield word, n


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` for words of at least five letters with at least three occurrences in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array([word.decode("latin-1") for word in held], pa.string()),
                                               "n": pa.array(held.values(), pa.int64())})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for word, n in read_words("" if doc_id is None else doc_id, text.as_py()):
                    held[word] += n
                if len(held) > HELD_WORDS:
                    yield rows()
                    held.clear()
        yield rows()

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= MIN_OCCURRENCES))


def walk_sorted(letters: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of a sorted word list at exactly one edit, the earlier row first.

    ``letters`` holds a word per row, filled up with zeros; ``first`` marks
    the rows that begin a group.  Words are compared within their group, and
    all words of a group share at least their first letter.
    """
    n, width = letters.shape
    shared = np.full(n + 1, -1)
    shared[1:n] = np.argmin(letters[1:] == letters[:-1], axis=1)
    shared[:n][first] = -1
    # The next row that shares no more than so many letters with the row before it: where a skipped range ends.
    beyond = np.empty((width, n + 1), np.int32)
    for depth in range(width):
        stop = np.where(shared <= depth, np.arange(n + 1), n)
        beyond[depth] = np.minimum.accumulate(stop[::-1])[::-1]
    padded = np.pad(letters, ((0, 0), (0, 2)))
    # Distances of a word's prefixes to those of the current word that are one shorter, as long, and one longer.
    band = np.empty((n, width + 1, 3), np.uint8)
    band[:] = 1, 0, 1
    own = np.arange(n)
    row = own + 1
    depth = shared[row]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        going = depth >= 0
        own, row, depth = own[going], row[going], depth[going]
        if not len(own):
            break
        letter = padded[row, depth]
        shorter, equal, longer = band[own, depth].T
        new_shorter = np.minimum(equal + 1, shorter + (letter != padded[own, depth - 1]))
        new_equal = np.minimum(np.minimum(longer, new_shorter) + 1, equal + (letter != padded[own, depth]))
        new_longer = np.minimum(new_equal + 1, longer + (letter != padded[own, depth + 1]))
        new = np.minimum(np.stack([new_shorter, new_equal, new_longer], axis=1), 2).astype(np.uint8)
        depth += 1
        band[own, depth] = new
        ended = depth == sizes[row]
        lost = new.min(axis=1) > 1
        side = sizes[own] - sizes[row] + 1
        near = np.flatnonzero(ended & (side >= 0) & (side <= 2))
        near = near[new[near, side[near]] == 1]
        found.append((own[near], row[near]))
        after = np.where(lost, beyond[depth - 1, row + 1], row + 1)
        moves = ended | lost
        row = np.where(moves, after, row)
        depth = np.where(moves, shared[row], depth)
    if not found:
        return own, own
    return tuple(np.concatenate(ends) for ends in zip(*found))


_NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])


def near_words(words: pa.Table) -> pa.Table:
    """Words of a list that are near others of it, with the number of these and the most frequent one.

    All rows agree in ``longest`` and ``backwards``.  Pairs without a word of
    ``longest`` letters belong to another list, and so do words that are
    equal in their first half if this list is sorted by their ends.
    """
    longest, backwards = words["longest"][0].as_py(), words["backwards"][0].as_py()
    half = longest // 2
    plain = np.array([word.encode("latin-1") for word in words["word"].to_pylist()], f"S{longest}")
    order = np.argsort(plain)
    plain, n = plain[order], words["n"].to_numpy()[order]
    # Where each row of the sorted list stands among the plain words.
    place = np.arange(len(plain))
    path = plain
    if backwards:
        path = np.array([word[::-1] for word in plain.tolist()], f"S{longest}")
        place = np.argsort(path)
        path = path[place]
    letters = path.view(np.uint8).reshape(len(path), longest)
    sizes = np.char.str_len(path)
    key = letters[:, :longest - half if backwards else half]
    first = np.concatenate([[True], (key[1:] != key[:-1]).any(axis=1)])
    a, b = walk_sorted(letters, sizes, first)
    kept = np.maximum(sizes[a], sizes[b]) == longest
    a, b = place[a[kept]], place[b[kept]]
    if backwards:
        begins = plain.view(np.uint8).reshape(len(plain), longest)[:, :half]
        kept = (begins[a] != begins[b]).any(axis=1)
        a, b = a[kept], b[kept]
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort([b, -n[b], a])
    a, b = a[order], b[order]
    at = np.flatnonzero(np.diff(a, prepend=-1))
    columns = [[word.decode("latin-1") for word in plain[a[at]].tolist()], np.diff(at, append=len(a)),
               [word.decode("latin-1") for word in plain[b[at]].tolist()], n[b[at]]]
    return pa.Table.from_arrays([pa.array(column, field.type) for column, field in zip(columns, _NEAR)], schema=_NEAR)


def find_near(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n`` of every word that is near another: how many are, and the most frequent of them."""
    half = F.expr("if(backwards, right(word, longest - longest div 2), left(word, longest div 2))")
    lists = (words.withColumn("longest", F.explode(F.expr("array(char_length(word), char_length(word) + 1)")))
             .withColumn("backwards", F.explode(F.expr("array(false, true)")))
             .withColumn("bucket", F.pmod(F.xxhash64(half), F.lit(1 + words.count() // LISTED_WORDS))))
    near = lists.groupBy("longest", "backwards", "bucket").applyInArrow(
        near_words, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return (near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.order")).alias("form_n")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for the acyclic links ``word, form``: where the links from a word end.

    Every step doubles the links that a root stands for, and is written to
    the shared folder.
    """
    spark = forms.sparkSession
    path = scratch_dir(spark, "word-roots")
    roots, step, moved = forms.select("word", F.col("form").alias("root")), 0, True
    while moved:
        roots.write.parquet(f"{path}/{step}")
        roots = spark.read.parquet(f"{path}/{step}")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = bool(roots.join(onward, "root", "left_semi").take(1))
        done = roots
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"))
        step += 1
    return done


def group_spellings(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words of all texts.

    Words are near if one inserted, deleted or replaced letter makes them
    equal.  A word's ``form`` is its most frequent near word, the first in
    code-point order among equals, if that is at least twice as frequent as
    the word; ``root`` is where the forms end, the word itself without one.
    Null texts have no words, a null id counts as an empty one, repeated rows
    count as often as they occur, other columns are ignored, and an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = scratch_dir(spark, "words")
    count_words(docs).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    is_form = F.col("form_n") >= 2 * F.col("n")
    (words.join(find_near(words), "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form")).alias("form"),
             F.when(is_form, F.col("form_n")).alias("form_n"))
     .write.parquet(f"{path}/near"))
    near = spark.read.parquet(f"{path}/near")
    return (near.join(follow_forms(near.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all ``documents``."""
    return group_spellings(spark.read.parquet(f"{data_dir}/documents.parquet"))
