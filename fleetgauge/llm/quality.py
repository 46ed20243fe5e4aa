"""Rule-based quality filtering: metrics are computed once, and policies only read a bitmask.

``build_rule_ledger`` stores each document's text metrics and one failure bit per rule. Changing a
policy, comparing two policies or running a rule ablation then needs no second pass over the text.
Everything here is a built-in Spark expression, and only the aggregate reports shuffle.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetgauge.llm.tables import sanitize_text

_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRule:
    """A SQL predicate over the text metrics. ``bit`` must stay stable for persisted ledgers."""

    bit: int
    name: str
    fails_if: str


RULES = (
    QualityRule(0, "too_short", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(3, "shouting", "100 * n_capitals > 50 * n_letters"),
    QualityRule(4, "few_letters", "100 * n_letters < 60 * word_chars"),
    QualityRule(5, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(6, "short_words", "word_chars < 3 * n_words"),
    QualityRule(7, "long_words", "word_chars > 12 * n_words"),
)


def rule_bitmask(*names: str, rules: Iterable[QualityRule] = RULES) -> int:
    bit_by_name = {rule.name: rule.bit for rule in rules}
    return sum({1 << bit_by_name[name] for name in names})


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document with any ``fatal`` bit set, or more than ``tolerated`` ``minor`` bits."""

    version: int
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, fail_bits: Column) -> Column:
        minor_failures = bit_count(fail_bits.bitwiseAND(self.minor))
        return (fail_bits.bitwiseAND(self.fatal) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=rule_bitmask("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=BASE_POLICY.fatal | rule_bitmask("many_symbols", "shouting", "few_letters"),
    minor=rule_bitmask("repeated_lines", "short_words", "long_words"),
    tolerated=1,
)


def build_rule_ledger(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return ``doc_id``, the text metrics and ``fail_bits`` for each row of ``docs``.

    Words are split on ASCII whitespace, and characters are counted as code points. The metrics are
    ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_letters``, ``n_capitals``,
    ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and
    ``n_repeat_words`` (words covered by a trigram that occurs more than once).

    Null or empty text gets 0 for every metric and fails ``too_short``. Text is never truncated and
    takes O(n log n) time. Null and duplicate IDs are passed through; other columns are ignored.
    """
    return _evaluate_rules(docs, col("doc_id"), rules)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's decision (``kept``) and its ``policy_version`` to the ledger."""
    policy_cols = {
        "kept": policy.keeps(col("fail_bits")),
        "policy_version": lit(policy.version),
    }
    return ledger.withColumns(policy_cols)


def filter_by_quality(
    docs: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the rows of ``docs`` that pass the policy, with all columns, in a single scan."""
    ledger = _evaluate_rules(docs, struct("*").alias("document"), rules)
    return ledger.filter(policy.keeps(col("fail_bits"))).select("document.*")


def rule_ablations(
    ledger: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Report the impact of each rule under a policy. An empty ledger produces no rows.

    ``failing`` counts the documents that fail the rule. ``rescued`` and ``rescued_words`` count the
    rejected documents, and their words, that would pass without it. ``always_with`` and
    ``ever_with`` are the bitwise AND and OR of the failing documents' bitmasks, which reveal
    redundant rules.
    """
    fail_bits = col("fail_bits")
    rule_mask = col("flag")
    rule_structs = (
        struct(
            lit(rule.name).alias("rule"),
            lit(1 << rule.bit).cast("bigint").alias("flag"),
        )
        for rule in rules
    )
    fails_rule = fail_bits.bitwiseAND(rule_mask) != 0
    is_rescued = ~policy.keeps(fail_bits) & policy.keeps(
        fail_bits.bitwiseAND(bitwise_not(rule_mask))
    )
    return (
        _count_by_fail_bits(ledger)
        .select("*", inline(array(*rule_structs)))
        .groupBy("rule")
        .agg(
            _total("documents", fails_rule).alias("failing"),
            _total("documents", is_rescued).alias("rescued"),
            _total("words", is_rescued).alias("rescued_words"),
            bit_and(when(fails_rule, fail_bits)).alias("always_with"),
            bit_or(when(fails_rule, fail_bits)).alias("ever_with"),
        )
    )


def compare_policies(
    ledger: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Count ``documents`` and ``words`` by old (``was_kept``) and new (``is_kept``) decision."""
    fail_bits = col("fail_bits")
    return (
        _count_by_fail_bits(ledger)
        .groupBy(
            old.keeps(fail_bits).alias("was_kept"),
            new.keeps(fail_bits).alias("is_kept"),
        )
        .agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    )


def _count_by_fail_bits(ledger: DataFrame) -> DataFrame:
    counts = count("*").alias("documents"), F.sum("n_words").alias("words")
    return ledger.groupBy("fail_bits").agg(*counts)


def _total(column: str, condition: Column) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def _evaluate_rules(
    docs: DataFrame, passthrough_col: Column, rules: Sequence[QualityRule]
) -> DataFrame:
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    flags = (when(expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules)
    fail_bits = reduce(
        lambda acc, flag: acc.bitwiseOR(flag), flags, lit(0).cast("bigint")
    )
    # The generator blocks predicate pushdown, so metrics are computed once per text, not per rule.
    metrics_df = docs.select(
        passthrough_col, inline(array(_let(sanitize_text(), _compute_text_metrics)))
    )
    return metrics_df.withColumn("fail_bits", fail_bits)


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column, joined_words: Column) -> Column:
        def count_chars(char_class: str) -> Column:
            return length(joined_words) - length(
                regexp_replace(joined_words, f"{char_class}+", "")
            )

        metrics = {
            "n_words": size(words),
            "word_chars": length(joined_words),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_letters": length(regexp_replace(joined_words, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": count_chars(r"\p{Lu}"),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    all_words = array_remove(split(text, r"\s+"), "")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _let(
        all_words,
        lambda words: _let(
            struct(non_blank_lines.alias("lines"), concat_ws("", words).alias("solid")),
            lambda parts: build_metrics(words, parts.lines, parts.solid),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    N-grams are first sorted as integers, with a hash in the high 32 bits and the position in the
    low 32 bits. Only those with matching hashes are then compared as strings.
    """
    start_words = F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))

    def pack_ngram_key(word: Column, pos: Column) -> Column:
        next_words = (words[pos + offset] for offset in range(1, _WINDOW_WORDS))
        return shiftleft(xxhash64(word, *next_words), 32).bitwiseOR(pos.cast("bigint"))

    def resolve_ngram(key: Column) -> Column:
        pos = key.bitwiseAND(2**32 - 1).cast("int")
        ngram_text = concat_ws(
            " ", *(words[pos + offset] for offset in range(_WINDOW_WORDS))
        )
        return struct(ngram_text.alias("window"), pos.alias("place"))

    candidates = _filter_to_duplicates(
        transform(start_words, pack_ngram_key), lambda key: shiftright(key, 32)
    )
    duplicates = _filter_to_duplicates(
        transform(candidates, resolve_ngram), lambda ngram: ngram.window
    )
    covered_positions = transform(
        duplicates,
        lambda ngram: sequence(ngram.place, ngram.place + (_WINDOW_WORDS - 1)),
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a non-unique ``key``. Sorting must make equal keys adjacent."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return _let(sort_array(items), filter_adjacent_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), body)[0]
