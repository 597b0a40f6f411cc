"""Test that tasks run on executors that cannot import the library."""

import os
import subprocess
import sys
from pathlib import Path

import ratingflow

JOB = """
import sys
sys.path.insert(0, sys.argv[1])

from pyspark.sql import SparkSession
from ratingflow.kernels.search import Ranking
from ratingflow.operators.top_k import top_matches

settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
lacks_library = lambda _: __import__("importlib.util").util.find_spec("ratingflow") is None
assert spark.sparkContext.parallelize([0]).map(lacks_library).first()

vectors = spark.range(300).selectExpr("id", "array(float(id % 17 + 1), float(id % 7), float(id % 11)) AS features")
for cosine in (False, True):
    in_cells, at_once = (top_matches(vectors, vectors, Ranking(30, cosine), block_rows=rows) for rows in (64, 1000))
    assert sorted(in_cells.collect()) == sorted(at_once.collect())
"""


def test_partitioned_search_runs_without_library_on_executors(tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", JOB, str(Path(ratingflow.__file__).parents[1])]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=600)
