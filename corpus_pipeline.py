"""From raw documents to training tokens, in five stages.

Each stage is a function of (spark, docs, root) that returns a DataFrame; its result is written as Parquet
and read again as the next stage's ``docs``. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.llm.common import documents
from cardsentry.llm.jaccard_join import keep_first_of_group
from cardsentry.llm.personal_data import redact_documents
from cardsentry.llm.pieces import tokenize_documents
from cardsentry.llm.quality_rules import keep_good_documents
from cardsentry.llm.source_mix import mix_documents
from cardsentry.session import new_run_path

STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_first_of_group),
    ("personal data", redact_documents),
    ("source mix", mix_documents),
    ("tokens", tokenize_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of the catalog folder ``root``; their results stay in a new folder of
    the session's shared one."""
    docs, folder = documents(spark, root), new_run_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
