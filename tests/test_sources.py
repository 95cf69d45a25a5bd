import os
import tempfile

from postlens.operators import features as fe
from postlens.sources.tables import newest_file, read_snapshot_by_mtime, write_csv


def test_snapshot_picked_by_modification_time(spark):
    folder = tempfile.mkdtemp(prefix="snapshots-", dir="/tmp")
    # Names sort the other way round from the modification times.
    for name, rows, mtime in [("a", [(1, "x")], 300), ("b", [(2, "y")], 100),
                              ("c", [(3, "z")], 200)]:
        path = os.path.join(folder, name)
        write_csv(spark.createDataFrame(rows, "id bigint, t string"), path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_700_000_000 + mtime,) * 2)
    assert newest_file(spark, folder, glob="*.csv").split("/")[-2] == "a"
    assert newest_file(spark, folder, pick="oldest", glob="*.csv").split("/")[-2] == "b"
    newest = read_snapshot_by_mtime(spark, folder, schema="id bigint, t string", glob="*.csv")
    assert [(r.id, r.t) for r in newest.collect()] == [(1, "x")]


def test_vocab_term_frequency(spark):
    tokens = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["c", "a"])],
                                   "headline_id bigint, tokens array<string>")
    vocab = spark.createDataFrame([(0, "a"), (1, "zz")], "term_id int, term string")
    got = [(r.term_id, r.term, r.tf) for r in fe.vocab_term_frequency(tokens, vocab).collect()]
    assert got == [(0, "a", 3), (1, "zz", 0)]


def test_table_signature_follows_the_files(spark, tmp_path):
    from postlens.sources.tables import table_signature
    path = f"{tmp_path}/t.parquet"
    spark.range(5).write.parquet(path)
    first = table_signature(spark, f"file://{tmp_path}", ["t"])
    assert first and first == table_signature(spark, str(tmp_path), ["t"])
    spark.range(6).write.mode("overwrite").parquet(path)
    assert table_signature(spark, str(tmp_path), ["t"]) != first


def test_an_export_loads_with_all_its_parts(spark, tmp_path):
    write_csv(spark.range(3), f"{tmp_path}/old")
    write_csv(spark.range(100).repartition(4), f"{tmp_path}/new")
    assert len([f for f in os.listdir(f"{tmp_path}/new") if f.endswith(".csv")]) == 4
    assert read_snapshot_by_mtime(spark, str(tmp_path), schema="id bigint", glob="*.csv").count() == 100
