"""Corpus jobs: each applies one operator to the tables of a folder.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The
tokenizer folder comes from the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm import decontamination, html_text, lines, masked_lm, near_duplicates, packing, passages, quality, secrets, urls


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to; its smallest id is kept."""
    found = near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), shingle=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens, a row for each piece."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path(), with_ids=False)


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each document reads to a model of the whole corpus."""
    docs = _table(spark, data_dir, "documents")
    return masked_lm.score_documents(docs, masked_lm.train(docs)).select(
        "doc_id", "n_tokens", "log_likelihood", "mean_log_likelihood")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of over 50 words that documents share."""
    return passages.shared_passages(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is fit for training, with the counts behind it."""
    judged = quality.judge_quality(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", F.length("clean_text").cast("long").alias("n_clean_chars"))


#: Hosts and paths that editors have decided on.
URL_RULES = (
    urls.UrlRule("org/", "allow"),
    urls.UrlRule("example.org/es/", "block"),
    urls.UrlRule("example.org/en/1", "block"),
    urls.UrlRule("com/fr/", "allow"),
    urls.UrlRule("com/de/", "block"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be fetched, by rule or by the spelling of its URL."""
    judged = urls.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in a benchmark, and in which items."""
    found = decontamination.find_contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts and a digest of the fixed patterns, and every span."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def kind(name: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    fixed = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select("doc_id", kind("assign"), kind("access"), kind("hex"),
                        F.sha2(secrets.span_list(fixed), 256).alias("base_sha256"),
                        secrets.span_list(F.col("secrets")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page."""
    text = html_text.extract_text(_table(spark, data_dir, "pages"))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to earlier documents, with a digest of what stays."""
    found = lines.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("clean_text", 256).alias("kept_sha256"))
