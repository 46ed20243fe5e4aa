"""Tests for tokenization, token files and sequence packing."""

import random
from itertools import accumulate, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetgauge.llm import packing, token_files, tokenizing
from fleetgauge.llm.queries import VOCABULARY_FILE
from fleetgauge.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ROWS = [(37 * n % 101, generate_text(3 * n, n)) for n in range(60)] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizing.resolve_tokenizer_path(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def encoded(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return [
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in ROWS
    ]


def decode_token_ids(blob):
    return np.frombuffer(blob, "<u4").tolist()


@pytest.mark.parametrize(
    "name, by_word", [(VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    rng = random.Random(0)
    fragments = [
        *"aB.'sΣİ1😀\u0301\u00a0\x1c\x85 \n\t\x0b",
        "<|endoftext|>",
        "'ll",
        "word",
        "  ",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(500)] + ["a^b ^"]
    tokenizer = Tokenizer.from_file(tokenizing.resolve_tokenizer_path(name))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    encoder = tokenizing.Encoder(tokenizer)
    assert encoder.goes_by_word == by_word
    for _ in ("new words", "remembered words"):
        ids, offsets = encoder.encode(pa.array(texts), end_id=7)
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("width", [1, 3, 8, 13, 16, 17, 31, 32])
@pytest.mark.parametrize("count", [0, 1, 8, 1001])
def test_bit_packing_is_contiguous_and_round_trips(width, count):
    ids = np.random.default_rng(width).integers(0, 2**width, count).astype("<u4")
    packed = token_files.pack_bits(ids, width)
    assert len(packed) == -(-count // 8) * width
    assert int.from_bytes(packed, "little") == sum(
        int(v) << n * width for n, v in enumerate(ids)
    )
    assert token_files.unpack_bits(packed, width)[:count].tolist() == ids.tolist()


def test_token_files_round_trip_in_doc_id_order(
    spark, like_a_cluster, tmp_path, monkeypatch, vocabulary, encoded
):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 300)
    output_dir = str(tmp_path / "tokens")
    token_files.write_token_files(
        documents(spark, ROWS), output_dir, vocabulary, end_id=1
    )
    loaded_rows = token_files.read_token_files(spark, output_dir).collect()
    loaded_rows.sort(key=lambda row: row.start)
    assert sort_rows(
        [(row.doc_id, decode_token_ids(row.ids)) for row in loaded_rows]
    ) == sort_rows([(doc_id, [*ids, 1]) for doc_id, ids in encoded])
    assert [row.doc_id for row in loaded_rows] == [
        *sorted(n for n, _ in ROWS if n is not None),
        None,
    ]
    assert [row.start for row in loaded_rows] == [
        0,
        *accumulate(row.n_tokens for row in loaded_rows[:-1]),
    ]

    token_stream = decode_token_ids(b"".join(row.ids for row in loaded_rows))
    rng = random.Random(0)
    index = token_files.read_index(spark, output_dir).collect()
    assert len(index) > 4
    for entry in index:
        with token_files.Shard(f"file://{output_dir}/{entry.shard}") as shard:
            assert shard.width == 16 and shard.document(0)[-1] == 1
            for _ in range(20):
                start, end = sorted(rng.choices(range(entry.n_ids + 1), k=2))
                assert (
                    shard.ids(start, end).tolist()
                    == token_stream[entry.start :][start:end]
                )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            documents(spark, ROWS), output_dir, vocabulary, end_id=1
        )


def test_rejects_truncated_shard(tmp_path):
    (tmp_path / "shard").write_bytes(bytes(100))
    with pytest.raises(ValueError):
        token_files.Shard(str(tmp_path / "shard"))


def test_sequences_contain_each_token_exactly_once(spark, vocabulary, encoded):
    pieces_df = packing.tokenize_into_pieces(
        documents(spark, ROWS), vocabulary, end_id=0, capacity=256
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=256, partition_pieces=20)
    packed_rows = packed_df.collect()
    assert sort_rows(
        [(*row[:3], decode_token_ids(row.ids)) for row in packed_rows]
    ) == sort_rows(
        [
            (doc_id, start // 256, start, [*ids, 0][start : start + 256])
            for doc_id, ids in encoded
            for start in range(0, len(ids) + 1, 256)
        ]
    )
    sequence_rows = packing.build_training_sequences(packed_df).collect()
    sequences = {row.sequence_id: decode_token_ids(row.ids) for row in sequence_rows}
    assert max(map(len, sequences.values())) == 256
    assert sum(map(len, sequences.values())) == sum(row.length for row in packed_rows)
    for row in packed_rows:
        assert sequences[row.sequence_id][row.offset :][
            : row.length
        ] == decode_token_ids(row.ids)


def test_best_fit_selects_tightest_bin():
    assert packing.pack_best_fit([6, 5, 4, 4, 1, 1], 10) == (
        [0, 1, 0, 1, 1, 5],
        [0, 0, 6, 5, 9, 0],
    )


def test_lower_bound_never_exceeds_optimum_and_improves_on_naive_bound():
    def count_next_fit_bins(lengths, capacity):
        loads = list(
            accumulate(lengths, lambda load, n: load + n if load + n <= capacity else n)
        )
        return sum(load == length for load, length in zip(loads, lengths))

    rng = random.Random(0)
    for _ in range(200):
        capacity = rng.randint(1, 30)
        lengths = [rng.randint(1, capacity) for _ in range(6)]
        optimum = min(
            count_next_fit_bins(order, capacity) for order in permutations(lengths)
        )
        lower_bound = packing.bin_count_lower_bound(np.array(lengths), capacity)
        assert sum(lengths) / capacity <= lower_bound <= optimum
    assert packing.bin_count_lower_bound(np.full(10, 34), 100) == 5
    assert packing.bin_count_lower_bound(np.array([70] * 4 + [35] * 4), 100) == 6


def test_repacking_across_partitions_reduces_sequence_count(spark):
    rng = random.Random(1)
    lengths = [(rng.randint(20, 60),) for _ in range(3_000)]
    pieces_df = with_conflicting_columns(
        create_small_dataframe(spark, lengths, "length bigint")
    )
    baseline_df, repacked_df = (
        packing.pack_pieces(pieces_df, 100, 20, exchange_rounds)
        for exchange_rounds in (0, 3)
    )
    baseline_count, repacked_count = (
        df.select("sequence_id").distinct().count() for df in (baseline_df, repacked_df)
    )
    assert (
        repacked_count < baseline_count
        and repacked_df.filter("gap > 0").count()
        < baseline_df.filter("gap > 0").count()
    )
    loads_df = repacked_df.groupBy("sequence_id").agg(F.sum("length").alias("load"))
    assert loads_df.filter("load > 100").isEmpty()
    assert collect_sorted_rows(repacked_df, "length", "piece_id") == sorted(
        (n, "extra") for (n,) in lengths
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError):
        packing.pack_pieces(
            create_small_dataframe(spark, [(length,)], "length bigint"), 100
        )


def test_handles_empty_input(spark, tmp_path, vocabulary):
    empty_df = documents(spark, [])
    output_dir = str(tmp_path / "tokens")
    token_files.write_token_files(empty_df, output_dir, vocabulary, end_id=1)
    assert token_files.read_token_files(spark, output_dir).isEmpty()
    assert packing.pack_pieces(
        packing.tokenize_into_pieces(empty_df, vocabulary, end_id=0)
    ).isEmpty()
