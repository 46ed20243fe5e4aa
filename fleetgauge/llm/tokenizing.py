"""Tokenization inside Spark tasks. Executors do not need a local copy of the vocabulary file."""

import os
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fleetgauge.llm.words import to_binary_array, split_words, from_binary_array

TOKEN_ID_DTYPE = "<u4"
MAX_CACHED_WORDS = 400_000

_WORDS_PER_CALL = 500
_SEPARATOR = " ^ "
_PROBE_TEXT = (
    " It's  a\tprobe, ^ \nof 12 words;\r\n naïve (OK) ?! e\u0301 \u0301x\x0b-\x0c'd "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BroadcastTokenizer:
    """A tokenizer for use in tasks, built once per Python worker from a broadcast variable."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self.largest_id = max(Tokenizer.from_str(tokenizer_json).get_vocab().values())
        self._per_worker = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` after each text, and text offsets."""
        worker_state = self._per_worker.value
        if "encoder" not in worker_state:
            # Avoid oversubscribing the CPU: Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = Encoder(
                Tokenizer.from_str(worker_state["definition"])
            )
        return worker_state["encoder"].encode(texts, end_id)


class Encoder:
    """Encodes text to the tokenizer's exact IDs, without special tokens, padding or truncation.

    A tokenizer that discards whitespace encodes each word independently of its context. In that
    case token IDs are cached per word and only cache misses are tokenized, saving most of the work.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._remembered: dict[str, bytes] = {}
        self._separator = np.frombuffer(self._text_ids(_SEPARATOR), TOKEN_ID_DTYPE)
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self.goes_by_word = all(
            len(content.split()) == 1 for content in added_tokens
        ) and (
            self._text_ids(_PROBE_TEXT)
            == b"".join(map(self._text_ids, _PROBE_TEXT.split()))
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
        if not self.goes_by_word:
            encoded_texts = [
                self._text_ids(text) + end_bytes for text in texts.to_pylist()
            ]
            return from_binary_array(
                pa.array(encoded_texts, pa.large_binary()), TOKEN_ID_DTYPE
            )
        vocabulary, codes, word_offsets = split_words(texts)
        encoded_words = self._word_ids(
            vocabulary.to_numpy(zero_copy_only=False).tolist()
        )
        codes_with_end = np.insert(codes, word_offsets[1:], len(encoded_words))
        ids, token_offsets = from_binary_array(
            pa.array([*encoded_words, end_bytes], pa.large_binary()).take(
                codes_with_end
            ),
            TOKEN_ID_DTYPE,
        )
        return ids, token_offsets[word_offsets + np.arange(len(word_offsets))]

    def _text_ids(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()

    def _word_ids(self, words: list[str]) -> list[bytes]:
        encoded_words = list(map(self._remembered.get, words))
        miss_indices = [i for i, ids in enumerate(encoded_words) if ids is None]
        for batch_indices in batched(miss_indices, _WORDS_PER_CALL):
            batch_words = [words[i] for i in batch_indices]
            batch_ids = self._ask(batch_words)
            for i, ids in zip(batch_indices, batch_ids):
                encoded_words[i] = ids
            if len(self._remembered) < MAX_CACHED_WORDS:
                self._remembered.update(
                    pair for pair in zip(batch_words, batch_ids) if len(pair[0]) < 40
                )
        return encoded_words

    def _ask(self, words: list[str]) -> list[bytes]:
        """Tokenize words in one call by joining them with a separator and splitting on its ID.

        Falls back to one call per word if the separator is not a single token or a word also
        produces its ID.
        """
        ids = np.frombuffer(
            self._text_ids(_SEPARATOR.join([*words, ""])), TOKEN_ID_DTYPE
        )
        sep_positions = np.flatnonzero(np.isin(ids, self._separator))
        if len(self._separator) != 1 or len(sep_positions) != len(words):
            return list(map(self._text_ids, words))
        encoded = to_binary_array(
            np.delete(ids, sep_positions),
            np.append(0, sep_positions - np.arange(len(sep_positions))),
        )
        return encoded.to_numpy(zero_copy_only=False).tolist()
