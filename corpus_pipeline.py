"""From raw documents to token ids, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
folder of the corpus tables.  Its result is stored before the next one starts,
so a lost machine never costs more than the stage it was busy with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitflow.llm import bpe
from visitflow.llm.decontaminate import remove_contaminated
from visitflow.llm.jobs import read
from visitflow.llm.line_dedup import remove_repeated_chunks
from visitflow.llm.quality import keep_good
from visitflow.llm.simhash import keep_one_of_each
from visitflow.operators.lookup import freeze


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the hard limits or the trained classifier."""
    return keep_good(docs, read(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages of several lines that an earlier document has."""
    return remove_repeated_chunks(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with nearly the same fingerprint."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with a passage of a benchmark item."""
    return remove_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and token ids of what is left."""
    return bpe.encode(docs, bpe.read_ranks())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; a row of token ids per document left."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = freeze(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
