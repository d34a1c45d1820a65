"""A session without a checkpoint folder still runs the jobs that write intermediate tables."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
from scoreline.session import local_session, shared_root
from scoreline.plans import medals
spark = local_session(cores="2")
root = shared_root(spark)
assert root == shared_root(spark)
assert medals.athlete_rank(spark, sys.argv[1]).count() > 0
assert medals.medal_report(spark, sys.argv[1]).count() == 1
"""


def test_session_without_checkpoint_folder(data_root, scratch):
    """Runs with an empty configuration folder, so that no preset names the folder."""
    env = os.environ | {"SPARK_CONF_DIR": scratch, "PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    run = subprocess.run([sys.executable, "-c", SCRIPT, f"{data_root}/sf0.001"], env=env, cwd=scratch,
                         capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-3000:]
