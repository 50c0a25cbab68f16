"""Jobs over the corpus tables ``documents``, ``pages``, ``labels`` and ``benchmark``.

Each takes the session and the folder of the tables and returns one row for
each row of its table, unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm import (bpe, decontaminate, html_text, language, licenses, line_dedup, personal_data,
                           quality, quality_network, simhash, substring_dedup)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document, decodes it again, and returns digests of both, so
    that a tokenizer change shows without comparing whole corpora."""
    ranks = bpe.read_ranks()
    decoded = bpe.decode(bpe.encode(read(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(bpe.ids_as_bytes("ids"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without passages of several lines that an earlier one has."""
    return line_dedup.remove_repeated_chunks(read(spark, data_dir, "documents"))


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when strings of 50 bytes that an earlier one has are removed."""
    docs = read(spark, data_dir, "documents")
    found = substring_dedup.remove_repeated_strings(docs)
    return found.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
                        "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third that measures accuracy.
    """
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = language.predict(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def without_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that have no passage of a benchmark item."""
    return decontaminate.remove_contaminated(read(spark, data_dir, "documents"),
                                             read(spark, data_dir, "benchmark"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licenses.license_report(read(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document, and whether it is good enough to keep."""
    docs = read(spark, data_dir, "documents")
    return quality.judge(docs, quality.train(docs, read(spark, data_dir, "labels")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be good, learned from two thirds of the labelled ones.

    ``held_out`` marks the third that measures accuracy.
    """
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = quality_network.train(docs, read(spark, data_dir, "labels").where(~held_out))
    return quality_network.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has personal data or words that disclose it."""
    report = personal_data.personal_data_report(read(spark, data_dir, "documents"))
    return report.withColumn("base_sha256", F.sha2("base_spans", 256)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
