from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from fleetgauge.llm.queries import VOCABULARY_FILE
from fleetgauge.llm.tables import SCHEMAS
from fleetgauge.llm.tokenizing import resolve_tokenizer_path
from fleetgauge.runtime import get_shared_dir, create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = generate_text(30, "item")


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder):
    # The password below is a dummy test value.
    texts = {
        1: generate_text(200, 1),
        2: "too short",
        3: replace_random_words(generate_text(200, 1), 2, 0),
        4: f"{generate_text(100, 4)} {BENCHMARK_ITEM}",
        5: f"{generate_text(100, 5)} password=made-up-1",
    }
    documents(spark, list(texts.items())).write.parquet(f"{folder}/documents.parquet")
    existing_markers = set(Path(get_shared_dir(spark)).glob("*/_SUCCESS"))
    packed_rows = corpus_pipeline.run(spark, folder).collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE))
    expected_texts = {1: texts[1], 5: f"{generate_text(100, 5)} [REDACTED]"}
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in packed_rows
    } == {
        doc_id: [*tokenizer.encode(text).ids, 0]
        for doc_id, text in expected_texts.items()
    }
    assert len({row.sequence_id for row in packed_rows}) == 1
    assert (
        len(set(Path(get_shared_dir(spark)).glob("*/_SUCCESS")) - existing_markers) == 1
    )


@pytest.mark.parametrize("number, dropped", [(0, 6), (1, 1), (2, 0), (3, 0)])
def test_stages_preserve_schema_and_values_of_edge_case_rows(
    spark, folder, number, dropped
):
    extra_columns = {
        "n_chars": length("text").cast("bigint"),
        "lang": lit(None).cast("string"),
    }
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumns(extra_columns)
    result_df = corpus_pipeline.STAGES[number][1](spark, docs_df, folder)
    result_rows = collect_sorted_rows(result_df)
    assert result_df.dtypes == docs_df.dtypes
    assert len(result_rows) == len(EDGE_CASE_ROWS) - dropped and set(
        result_rows
    ) <= set(collect_sorted_rows(docs_df))


def test_packs_all_edge_case_rows(spark, folder):
    packed_df = corpus_pipeline.best_fit_packing(
        spark, documents(spark, EDGE_CASE_ROWS), folder
    )
    assert packed_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS)


def test_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
