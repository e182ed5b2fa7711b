"""A local session without a shared folder gets a temporary one, the same for every run."""

import os
import subprocess
import sys
from pathlib import Path

CODE = """
from fleetlens.session import build_session, checkpoint_root
spark = build_session("no-folder", master="local[1]")
first = checkpoint_root(spark)
assert checkpoint_root(spark).endswith(first.split(":")[-1]), first
"""


def test_local_session_without_checkpoint_folder(tmp_path):
    # An empty configuration folder keeps the machine's own defaults out.
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": str(Path(__file__).parents[1])}
    subprocess.run([sys.executable, "-c", CODE], env=env, check=True, timeout=120)
