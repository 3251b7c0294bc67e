"""Corpus jobs on executors that do not have this package."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from cinerank.llm import jobs
from cinerank.session import build_session
spark = build_session("bare-executors", master="local[2]", shuffle_partitions=2)
for job in (jobs.url_verdicts, jobs.encoded_documents, jobs.token_archive):
    print("rows", job(spark, sys.argv[2]).count())
    job(spark, sys.argv[2]).write.format("noop").mode("overwrite").save()
"""


def test_jobs_run_where_only_the_driver_has_the_package(data_dir, scratch):
    script = Path(scratch) / "run.py"
    script.write_text(SCRIPT)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    root = Path(__file__).parents[2]
    run = subprocess.run([sys.executable, script, root, f"{data_dir}/sf0.001"], cwd=scratch, env=env, capture_output=True, text=True, timeout=600)
    assert run.returncode == 0, run.stderr[-3000:]
    assert run.stdout.count("rows") == 3
