"""Small synthetic text corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetgauge.runtime import create_small_dataframe

# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "n_words fail_bits kept document words score role weight toxic spans size row node count "
    "component_id text_hash chunk_id start length ids piece piece_id offset partition tie state"
).split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgkmnprstvz" for vowel in "aeiou"]
_COMMON_WORDS = "the of and to in is that it was for".split()


def generate_text(num_words: int, seed: object) -> str:
    """Generate text in which, as in real prose, a few words are frequent and most are rare."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 3])))

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c "),
    (9003, "One"),
    (
        9004,
        "Ünï\u00a0cödé 😀 ΣΑΣ İ e\u0301 \x00 \x1c\x85 a\u2028b  it's <|endoftext|> 12,5",
    ),
    (9005, generate_text(30_000, "long")),
    (9006, "x" * 3_000),
    (9007, generate_text(70, "repeated row")),
    (9007, generate_text(70, "repeated row")),
    (9008, generate_text(70, "repeated id")),
    (9008, generate_text(70, "with another text")),
    (None, generate_text(70, "null id")),
    (-5, generate_text(70, "negative id")),
    (2**63 - 1, generate_text(70, "largest id")),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus all ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def split_ascii_words(text: str | None, lower: bool = False) -> list[str]:
    encoded = (text or "").encode()
    return [word.decode() for word in (encoded.lower() if lower else encoded).split()]


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``tests.support.collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
