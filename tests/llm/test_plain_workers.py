"""Trained models reach executors that don't have the package."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = '''
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from ledgerline.llm.language_model import score_texts
from ledgerline.llm.languages import identify_languages
from ledgerline.llm.toxicity import score_toxicity

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
found = spark.range(1).select(F.udf(lambda x: __import__("importlib.util").util.find_spec("ledgerline") is None, "boolean")("id")).first()[0]
assert found, "the workers have the package"
docs = spark.createDataFrame([(i, ("ein wort und noch eins", "one more word or two")[i % 2] + " x" * (i % 5)) for i in range(60)], "doc_id long, text string")
label = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
print(identify_languages(docs, label.withColumn("label", F.col("label").cast("string"))).count(),
      score_toxicity(docs, label).count(), score_texts(docs, F.col("doc_id") < 9).count())
'''


def test_models_without_the_package_on_executors(tmp_path):
    script = tmp_path / "score.py"
    script.write_text(SCRIPT.format(root=str(Path(__file__).parents[2])))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH" and not k.startswith("SPARK") and k != "PYSPARK_GATEWAY_PORT"}
    done = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.stdout.split() == ["60", "60", "60"], done.stderr[-3000:]
