"""The corpus pipeline: from raw documents to a training mix, one stage after the other.

Each stage takes the session, the documents that the stage before kept and the
folder with the side tables. What a stage returns is written as Parquet and read
again by the next, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.llm.decontamination import keep_uncontaminated
from tidemart.llm.language import keep_identified
from tidemart.llm.mixing import take_mix
from tidemart.llm.secret_scan import mask_secrets
from tidemart.llm.simhash import keep_one_of_each_group
from tidemart.llm.storage import read_table, stage

STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret masking", mask_secrets),
    ("source mixing", take_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir`` and return the mixed corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
