"""Tests that jobs run when the package is not importable on the executors."""

import os
import subprocess
import sys
from pathlib import Path

import reelhouse

DRIVER_SCRIPT = """
import inspect, sys
from concurrent.futures import ThreadPoolExecutor
from importlib.util import find_spec
from pyspark.sql import SparkSession, functions as F

root, data_dir, shared = sys.argv[1:]
sys.path.insert(0, root)
import corpus_pipeline
from reelhouse.llm import chat, frames, negatives, queries
from reelhouse.queries import staging

settings = {"spark.ui.enabled": False, "spark.sql.shuffle.partitions": 2}
settings["spark.checkpoint.dir"] = shared
spark = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
frames.SHIPPED_BYTES = 0
jobs = [
    *(query for name, query in inspect.getmembers(queries, inspect.isfunction)
      if query.__module__ == queries.__name__ and name[0] != "_"),
    corpus_pipeline.run,
    staging.staged_republish_job,
    lambda *place: negatives.mine_hard_negatives(frames.read(*place, "embeddings"), F.lit(True)),
    lambda *place: chat.read_back(
        frames.read(*place, "conversations").withColumn("parts", chat.text_parts("text"))),
]
is_importable = F.udf(lambda: bool(find_spec("reelhouse")), "boolean")
print(spark.range(1).select(is_importable()).first()[0])
with ThreadPoolExecutor(6) as pool:
    print(*pool.map(lambda job: len(job(spark, data_dir).collect()), jobs))
"""


def test_all_operators_run_without_package_on_executors(tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    arguments = [Path(reelhouse.__file__).parents[1], data_dir, tmp_path / "shared"]
    result = subprocess.run(
        [sys.executable, "-c", DRIVER_SCRIPT, *arguments],
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-3000:]
    is_importable, *row_counts = result.stdout.split()
    assert (
        is_importable == "False" and len(row_counts) == 15 and all(map(int, row_counts))
    )
