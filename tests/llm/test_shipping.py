"""Test that operators running Python on executors work when the executors cannot import the library."""

import os
import subprocess
import sys
from pathlib import Path

_JOB = """
import sys
sys.path.insert(0, sys.argv[1])
from driftmark.llm import queries
from driftmark.session import local_session

spark = local_session(cores=2, memory="1g")
for name in ("packed_pieces", "page_main_text", "simhash_components", "embedding_components", "quality_scores"):
    assert getattr(queries, name)(spark, sys.argv[2]).collect()
"""


def test_tasks_run_without_library_on_executors(given_dir, tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", _JOB, str(Path(__file__).parents[2]), given_dir]
    job = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert job.returncode == 0, job.stderr[-3000:]
