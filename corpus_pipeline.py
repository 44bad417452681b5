"""Pipeline that turns raw documents into training batches. Entry point: ``run(spark, sf_dir)``.

``sf_dir`` must contain ``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from quotefolio.llm import stages
from quotefolio.llm.frames import materialize
from quotefolio.llm.queries import read_table

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("line_dedup", stages.cut_repeated_lines),
    ("near_dedup", stages.keep_one_per_group),
    ("decontamination", stages.cut_benchmark_text),
    ("packing", stages.pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
