"""The daily job goes on where it stopped and skips what has not changed."""

import pytest

from postlens.plans import daily


def test_steps_run_only_for_changed_or_unfinished_work(spark, tmp_path):
    data, out, calls, fails = str(tmp_path / "data"), str(tmp_path / "out"), [], set()

    def store(name, n):
        spark.range(n).coalesce(1).write.mode("overwrite").parquet(f"{data}/{name}.parquet")

    def copy(name):
        def step(spark, data_dir, out):
            calls.append(name)
            if name in fails:
                raise RuntimeError("stopped")
            spark.read.parquet(f"{data_dir}/{name}.parquet").write.mode("overwrite").parquet(f"{out}/{name}")
        step.__name__ = f"copy_{name}"
        return step, (name,)

    def run():
        calls.clear()
        ran = daily.run_steps(spark, data, out, [copy("a"), copy("b"), copy("c")])
        assert [spark.read.parquet(f"{out}/{name}").count() for name in "abc"] == sizes
        return ran

    sizes = [1, 2, 3]
    for name, n in zip("abc", sizes):
        store(name, n)
    fails.add("b")
    with pytest.raises(RuntimeError):
        run()
    fails.clear()
    assert run() == ["copy_b", "copy_c"] == [f"copy_{name}" for name in calls]
    assert run() == calls == []
    store("b", 7)
    sizes[1] = 7
    assert run() == ["copy_b"]
    assert run() == []
