"""Tables that grow by micro-batches: whole versions, replays, and few parts to read."""

import pytest

from postlens.streaming.growing import GrowingTable


def test_versions_stay_whole_and_parts_few(spark, tmp_path):
    table = GrowingTable(spark, str(tmp_path / "t"), ("k",), {"n": "sum", "last": "max"})
    assert table.versions() == []
    with pytest.raises(FileNotFoundError):
        table.read()
    expected, plain = {}, {}
    for batch_id in range(11):
        rows = [(None if key == 3 else key, 1, batch_id) for key in range(batch_id % 5)]
        frame = spark.createDataFrame(rows, "k int, n long, last int").coalesce(1)
        table.add(frame, batch_id)
        table.add(frame, batch_id)  # a replay changes nothing
        for key, n, last in rows:
            plain[key] = (plain.get(key, (0, 0))[0] + n, last)
        if rows:
            expected[len(expected) + 1] = dict(plain)
    assert table.versions() == list(expected)
    for version, rows in expected.items():
        assert {r.k: (r.n, r["last"]) for r in table.read(version).collect()} == rows
        assert len(table._parts(version)["parts"]) <= version.bit_length()
    assert table.read().count() == len(plain)
    again = GrowingTable(spark, str(tmp_path / "t"), ("k",), {"n": "sum", "last": "max"})
    again.add(spark.createDataFrame([(9, 1, 99)], "k int, n long, last int"), 11)
    assert again.versions()[-1] == len(expected) + 1 and again.read().count() == len(plain) + 1
