"""Schemas and helpers for the corpus tables and the intermediate tables derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from fleetgauge.partitioning.joins import materialize_with_join_hint
from fleetgauge.runtime import stage
from fleetgauge.sources.files import escape_glob_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A single value can be megabytes long, so check sizes after every row and keep row groups small.
_COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob_path(f"{data_dir}/{name}.parquet")
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, sanitized ``text`` and ``extra_cols`` to avoid name collisions."""
    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    return docs.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text"), *aliased_cols
    )


def text_hash() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return xxhash64("text")


def filter_documents_by_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on ``doc_id`` and ``text_hash``, materializing ``keys_df`` eagerly."""
    lookup_df = materialize_with_join_hint(
        keys_df.select("doc_id", "text_hash").toDF("listed_id", "listed_hash")
    )
    keyed_docs = docs.select(
        "doc_id", text_hash().alias("text_hash"), struct("*").alias("document")
    )
    join_condition = expr("doc_id <=> listed_id AND text_hash = listed_hash")
    return keyed_docs.join(lookup_df, join_condition, how).select("document.*")


def settle(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared staging directory and clean up its shuffle files.

    The staged table survives executor loss. Without the cleanup, Spark would keep the shuffle
    files of every step until their dependencies are garbage collected.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df, label, _COMPACT_PARQUET_OPTIONS)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
