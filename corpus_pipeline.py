"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output
and ``sf_dir`` holds the other tables. Its result is materialized in the shared staging directory
and read back by the next stage. All stages but the last preserve their input columns, and every
stage handles nulls, empty and very long texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fleetgauge.llm import credentials, decontamination, jaccard, packing, quality
from fleetgauge.llm.queries import PACKED_END_ID, VOCABULARY_FILE, with_checksum
from fleetgauge.llm.tables import read_corpus_table, settle
from fleetgauge.llm.tokenizing import resolve_tokenizer_path
from fleetgauge.runtime import staging_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return quality.filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the lowest id. Texts without words are kept."""
    return jaccard.drop_near_duplicates(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated_documents(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    return credentials.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and pack them. A null text yields only the end token id."""
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(VOCABULARY_FILE), PACKED_END_ID
    )
    return packing.pack_pieces(with_checksum(pieces))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("secret_scans", secret_scans),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the final result is kept on disk."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with staging_scope(spark) as scope:
        for name, apply_stage in STAGES:
            docs = settle(apply_stage(spark, docs, sf_dir), name)
            scope.remove_all_but_last()
        scope.keep_last()
    return docs
