"""Predefined corpus queries. Each applies one operator to a full table in a data directory.

Where an operator's output is large, the query returns counts and digests instead, which are enough
to audit a run or compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from fleetgauge.llm import (
    chat,
    credentials,
    decontamination,
    jaccard,
    language_model,
    main_text,
    packing,
    quality,
    token_files,
    toxicity,
)
from fleetgauge.llm.tables import read_corpus_table
from fleetgauge.llm.tokenizing import resolve_tokenizer_path
from fleetgauge.runtime import new_scratch_path

VOCABULARY_FILE = "word_bpe_49k.json"
PACKED_END_ID = 0
FILE_END_ID = 1


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bits, and base and current policy decisions."""
    ledger = quality.build_rule_ledger(_read_documents(spark, data_dir))
    base_failed = ~quality.BASE_POLICY.keeps(col("fail_bits"))
    decisions_df = quality.apply_policy(ledger).withColumn("base_failed", base_failed)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return decisions_df.select(
        *leading_cols,
        *(name for name in decisions_df.columns if name not in leading_cols),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and summarize their turns and loss-bearing text."""
    examples = chat.format_conversations(turns)
    loss_texts = F.filter("segments", lambda segment: segment.loss).text
    parsed_df = examples.withColumns(
        {
            "turns": chat.parse_turns(col("text")),
            "learned": chat.unescape(concat_ws("", loss_texts)),
        }
    )
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("learned").cast("bigint").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("text").cast("bigint").alias("formatted_chars"),
        "illegal_moves",
        "valid",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on the labels of four of five folds."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scores = toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, train_labels))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_hits"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each document with every benchmark item it contains, verbatim or edited."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(_read_documents(spark, data_dir), benchmark).drop(
        "text_hash"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text. Pages are unlabeled, so the model trains on synthetic ones."""
    model = main_text.fit_extractor(main_text.composed_pages(spark))
    pages = main_text.extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), model
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on four of five folds."""
    return language_model.score_documents(
        _read_documents(spark, data_dir), held_out=_in_fold(1)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's strong findings, plus all spans as a string."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", span_strings)

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    return credentials.scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(serialize_spans(F.filter("spans", lambda span: ~span.weak)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    docs = _read_documents(spark, data_dir)
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(VOCABULARY_FILE), PACKED_END_ID
    )
    return packing.pack_pieces(with_checksum(pieces).drop("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    groups = jaccard.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and return one row per document."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = _read_documents(spark, data_dir)
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path(VOCABULARY_FILE), FILE_END_ID
    )
    return with_checksum(token_files.read_token_files(spark, output_dir)).drop("ids")


def with_checksum(tokenized_df: DataFrame) -> DataFrame:
    return tokenized_df.withColumn("ids_crc32", crc32("ids"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _in_fold(fold: int) -> Column:
    """Test membership in one of five folds, using a CRC32 of the ID that any tool can reproduce."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)
