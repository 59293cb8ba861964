"""Tasks must run where the executors' Python can't import this package."""

import os
import subprocess
import sys

import scrubline

JOB = """
import os, sys
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
sys.path.insert(0, sys.argv[1])
from scrubline.llm import packing, sampled_pieces

@F.udf("boolean")
def knows_package(x):
    import importlib.util
    return importlib.util.find_spec("scrubline") is not None

docs = spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id bigint, text string")
assert not docs.select(knows_package("doc_id")).first()[0]
folder = os.environ["TOKENIZER_DIR"]
assert packing.pack_documents(docs, folder + "/word_bpe_49k.json").count() == 2
assert sampled_pieces.encode_pieces(docs, folder + "/piece_bpe_32k.model").where("restored").count() == 2
"""


def test_tokenising_runs_without_the_package_on_executors(tmp_path):
    root = os.path.dirname(os.path.dirname(scrubline.__file__))
    path = os.pathsep.join(p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and os.path.abspath(p) != root)
    job = tmp_path / "job.py"
    job.write_text(JOB)
    run = subprocess.run(
        [sys.executable, str(job), root], cwd=tmp_path, env=os.environ | {"PYTHONPATH": path}, capture_output=True, text=True
    )
    assert run.returncode == 0, run.stderr[-3000:]
