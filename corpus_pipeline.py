"""From raw documents to training tokens, step by step.

Each step takes the session, the documents that the step before it kept and
the folder of tables, and returns the documents that it keeps; the last one
returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gainboard.llm import stages
from gainboard.llm.storage import keep, read_collection

STAGES = [
    ("quality selection", stages.select_quality),
    ("near-duplicate removal", stages.drop_near_duplicates),
    ("secret redaction", stages.hide_secrets),
    ("source mixing", stages.mix_to_weights),
    ("token encoding", stages.encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all steps to the folder's ``documents``; results between steps are written out."""
    docs = read_collection(spark, data_dir, "documents")
    for number, (_, step) in enumerate(STAGES, 1):
        docs = step(spark, docs, data_dir)
        if number < len(STAGES):
            docs = keep(docs, "pipeline-step")
    return docs
