import os
import subprocess
import sys
import tempfile

SCRIPT = r"""
import sys
sys.path.insert(0, {root!r})
from postlens import build_session
from postlens.operators import text as tx
spark = build_session("local[2]")
df = spark.createDataFrame([(1, "running dogs")], "headline_id bigint, headline_text string")
print("TOKENS", tx.stem_corpus(df).first().tokens)
spark.stop()
"""


def test_udfs_run_when_workers_cannot_import_the_package():
    """Workers started outside the repository still get the package."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(root=root)],
                         cwd=tempfile.mkdtemp(prefix="elsewhere-", dir="/tmp"), env=env,
                         capture_output=True, text=True, timeout=600)
    assert "TOKENS ['run', 'dog']" in out.stdout, out.stderr[-2000:]
