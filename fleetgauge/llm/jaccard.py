"""An exact Jaccard self-join on word shingles, using vertical partitioning (Rong et al., 2017).

Shingles are ordered globally, rarest first, and that order is partitioned into fragments. Each
document is stored as one segment per fragment. A pair's overlap is computed per fragment and then
summed. These optimizations avoid quadratic cost without missing any similar pair:

- Identical sets are deduplicated before the join, and shingles unique to one document are counted
  but not stored.
- Prefix filtering: two sets can only match if they share a shingle in their prefixes, whose
  lengths depend on the set sizes.
- Grouping first verifies the sets on each shingle against one likely match. It then verifies only
  the remaining pairs that would merge two components and that pass a parity bitmap filter (Sandes,
  Teodoro and Melo, 2020).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
)

from fleetgauge.llm.components import connected_components, relabel_components
from fleetgauge.llm.counting import (
    DocumentChunk,
    aggregate_corpus_counts,
    encode_chunks,
    map_chunks_with_counts,
)
from fleetgauge.llm.tables import (
    select_id_and_text,
    filter_documents_by_key,
    settle,
    text_hash,
)
from fleetgauge.llm.words import (
    to_binary_array,
    distinct_pairs,
    to_list_array,
    mix_hashes,
    ngram_hashes,
    lengths_to_offsets,
    run_indices,
    positions_in_run,
    factorize_sorted,
    run_start_mask,
)
from fleetgauge.partitioning.salting import build_salt_bucket_count, salted_join
from fleetgauge.runtime import materialize, staging_scope

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75

_PARITY_WORDS = 4
_PROFILE_SCHEMA = (
    "doc_id bigint, text_hash bigint, size bigint, shared bigint, set_key binary, "
    "parity array<bigint>, segments array<struct<fragment int, shingles array<bigint>>>"
)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Group documents into connected components by Jaccard similarity of at least ``min_percent``.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each document is represented by its
    set of distinct shingles; a text shorter than one shingle counts as a single shingle.

    The result has one row per row of ``docs``, with ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id in the group), ``component_size``, ``text_hash`` and ``is_first``. ``is_first``
    is true for exactly one row per group, which has that smallest id.

    A null or empty text has an empty set and forms a singleton group. Texts are never truncated.
    Rows with the same id are treated as separate documents, and null ids sort last. Other columns
    are ignored.
    """
    with staging_scope(docs.sparkSession) as scope:
        profiles = _build_shingle_profiles(docs, shingle_words, min_percent)
        sets = _deduplicate_sets(profiles)
        groups = settle(
            _build_memberships(profiles, _assign_components(sets, min_percent)),
            "groups",
        )
        scope.keep_last()
    return groups


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The pairs have the set ids ``a`` and ``b``, their ``overlap`` and their ``jaccard`` similarity.
    The mapping has ``doc_id`` and ``set_id``; identical sets share an id and are not paired with
    each other. Edge cases are handled as in ``near_duplicate_groups``. Prefer that function if only
    groups are needed, since a cluster of near-duplicates produces quadratically many pairs.
    """
    with staging_scope(docs.sparkSession):
        profiles = _build_shingle_profiles(docs, shingle_words, min_percent)
        sets = _deduplicate_sets(profiles)
        singletons = sets.withColumn("component", col("node"))
        pairs = _cross_group_candidate_pairs(
            _build_prefix_postings(sets, min_percent), singletons, min_percent
        )
        edges = _links(settle(pairs, "pairs"), sets, min_percent)
        similarity = expr("overlap / (sizes - overlap)").alias("jaccard")
        salt_buckets = build_salt_bucket_count(sets, ["set_key"], "copies")
        members = _join_set_attributes(
            profiles, sets.select("set_key", "node"), salt_buckets
        )
        return (
            materialize(edges.select("a", "b", "overlap", similarity)),
            materialize(
                members.select("doc_id", coalesce("node", "row").alias("set_id"))
            ),
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Keep the first row of each group from ``near_duplicate_groups``, preserving all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    with staging_scope(docs.sparkSession):
        groups = near_duplicate_groups(docs, shingle_words, min_percent)
        duplicates = groups.filter("component_size > 1")
        key_flags = duplicates.groupBy("doc_id", "text_hash").agg(
            bool_or("is_first").alias("stays"), bool_or(~col("is_first")).alias("goes")
        )
        duplicate_keys = settle(key_flags.filter("goes"), "surplus")
        deduplicated = filter_documents_by_key(docs, duplicate_keys, "left_anti")
        if duplicate_keys.filter("stays").isEmpty():
            return deduplicated
        exact_duplicates = filter_documents_by_key(
            docs, duplicate_keys.filter("stays"), "left_semi"
        )
        return deduplicated.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))


def _build_shingle_profiles(
    docs: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Compute each document's set ``size`` and, if enough shingles are shared, key and segments."""
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity must be from 1 to 100 percent"
        )
    with staging_scope(docs.sparkSession) as scope:
        chunks = encode_chunks(select_id_and_text(docs, text_hash=text_hash()))
        frequencies = aggregate_corpus_counts(
            chunks, partial(_count_shingles, shingle_words=shingle_words)
        )
        profile_fn = partial(
            _profile_chunk, shingle_words=shingle_words, min_percent=min_percent
        )
        profiles = map_chunks_with_counts(
            chunks, [frequencies], profile_fn, _PROFILE_SCHEMA
        )
        profiles = settle(
            profiles.withColumn("row", monotonically_increasing_id()), "profiles"
        )
        scope.keep_last()
    return profiles


def _build_shingle_sets(
    chunk: DocumentChunk, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk's distinct shingles and its distinct (document, shingle) index pairs."""
    _, hashes, offsets = chunk
    is_shingle_end = positions_in_run(offsets) >= shingle_words - 1
    is_shingle_end[offsets[1:][np.diff(offsets) > 0] - 1] = True
    shingles, shingle_idx = factorize_sorted(
        ngram_hashes(hashes, offsets, shingle_words)[is_shingle_end]
    )
    return shingles, *distinct_pairs(run_indices(offsets)[is_shingle_end], shingle_idx)


def _count_shingles(
    chunk: DocumentChunk, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, shingle_idx = _build_shingle_sets(chunk, shingle_words)
    return shingles, np.bincount(shingle_idx)[:, None]


def _profile_chunk(
    chunk: DocumentChunk, totals: list[np.ndarray], shingle_words: int, min_percent: int
) -> pa.Table:
    shingles, doc_idx, shingle_idx = _build_shingle_sets(chunk, shingle_words)
    doc_freq = totals[0][shingle_idx]
    n_docs = len(chunk.rows)
    set_sizes = np.bincount(doc_idx, minlength=n_docs)
    shared_counts = np.bincount(doc_idx[doc_freq > 1], minlength=n_docs)
    is_candidate = ((set_sizes > 0) & (100 * shared_counts >= min_percent * set_sizes))[
        doc_idx
    ]
    doc_idx = doc_idx[is_candidate]
    doc_freq = doc_freq[is_candidate]
    shingles = shingles[shingle_idx[is_candidate]]

    set_keys = np.zeros((n_docs, 2), np.uint64)
    np.add.at(set_keys[:, 0], doc_idx, mix_hashes(shingles))
    np.add.at(set_keys[:, 1], doc_idx, mix_hashes(mix_hashes(shingles)))

    order = np.lexsort((doc_freq, doc_idx))
    order = order[doc_freq[order] > 1]
    doc_idx, shingles, fragment = (
        doc_idx[order],
        shingles[order],
        _assign_fragments(doc_freq, shingles)[order],
    )
    parity = np.zeros((n_docs, _PARITY_WORDS), np.int64)
    word_idx, bit_idx = np.divmod(
        (shingles % (64 * _PARITY_WORDS)).astype(np.int64), 64
    )
    np.bitwise_xor.at(parity, (doc_idx, word_idx), 1 << bit_idx)

    starts = np.flatnonzero(run_start_mask(doc_idx) | run_start_mask(fragment))
    segments = pa.StructArray.from_arrays(
        [
            fragment[starts],
            to_list_array(shingles.view(np.int64), np.append(starts, len(doc_idx))),
        ],
        ["fragment", "shingles"],
    )
    return pa.table(
        {
            "doc_id": chunk.rows["doc_id"],
            "text_hash": chunk.rows["text_hash"],
            "size": set_sizes,
            "shared": shared_counts,
            "set_key": to_binary_array(set_keys.ravel(), 2 * np.arange(n_docs + 1)),
            "parity": to_list_array(
                parity.ravel(), _PARITY_WORDS * np.arange(n_docs + 1)
            ),
            "segments": to_list_array(
                segments,
                lengths_to_offsets(np.bincount(doc_idx[starts], minlength=n_docs)),
            ),
        }
    )


def _assign_fragments(doc_freq: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Partition the global (frequency, hash) order into fragments at power-of-two frequencies.

    Shingles in exactly two documents are the most numerous, so they are split four ways by hash.
    """
    log2_bucket = np.frexp(doc_freq - 1)[1]
    return np.where(doc_freq == 2, (shingles >> 62).astype(np.int32), 2 + log2_bucket)


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct candidate set, with its ``copies`` count and ``first`` row."""
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "row"
    )
    sets = (
        profiles.filter(_is_link_candidate())
        .groupBy("set_key")
        .agg(
            F.min(sort_key).alias("first"),
            count("*").alias("copies"),
            *(
                first(name).alias(name)
                for name in ("size", "shared", "parity", "segments")
            ),
        )
    )
    return settle(sets.withColumn("node", col("first.row")), "sets")


def _is_link_candidate() -> Column:
    return col("set_key") != lit(bytes(16))


def _assign_components(sets: DataFrame, min_percent: int) -> DataFrame:
    """Label each set with its connected ``component`` and drop its segments."""
    postings = _build_prefix_postings(sets, min_percent)
    endpoints = least("node", "partner").alias("a"), greatest("node", "partner").alias(
        "b"
    )
    likely_pairs = settle(
        postings.dropna(subset="partner").select(*endpoints).distinct(), "pairs"
    )
    labelled_sets = sets.join(
        connected_components(_links(likely_pairs, sets, min_percent)), "node", "left"
    )
    members = labelled_sets.withColumn("component", coalesce("component", "node")).drop(
        "segments"
    )
    members = settle(members, "members")
    remaining_pairs = settle(
        _cross_group_candidate_pairs(postings, members, min_percent), "pairs"
    )
    if remaining_pairs.isEmpty():
        return members
    component_edges = _links(remaining_pairs, sets, min_percent).select(
        "a_component", "b_component"
    )
    return settle(
        relabel_components(
            members, connected_components(component_edges.toDF("a", "b"))
        ),
        "members",
    )


def _build_prefix_postings(sets: DataFrame, min_percent: int) -> DataFrame:
    """Build an inverted index of the prefix shingles that can be a similar pair's first overlap.

    Only the suffix from that shingle onward can overlap, which bounds the other set's size by
    ``reach``. ``partner`` is the set in the same posting list with the highest ratio of ``reach``
    to ``size``, or null if that set is not a possible match.
    """
    prefix_length = expr(f"int(shared - ({min_percent} * size + 99) DIV 100 + 1)")
    prefix = posexplode(F.slice(flatten("segments.shingles"), 1, prefix_length))
    max_match_size = expr(
        f"{100 + min_percent} * (shared - place) DIV {min_percent} - size"
    )
    prefix_shingles = sets.select(
        "node", "size", "shared", prefix.alias("place", "shingle")
    )
    postings = prefix_shingles.select(
        "shingle", "node", "size", max_match_size.alias("reach")
    )

    slack_ratio = (col("reach") / col("size")).alias("spare")
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("count"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max(struct(slack_ratio, "node", "size", "reach")).alias("best"),
    )
    shingle_stats = settle(
        shingle_stats.filter("count > 1 AND least_size <= most_reach"), "lists"
    )
    postings_with_stats = salted_join(
        postings,
        shingle_stats,
        ["shingle"],
        build_salt_bucket_count(shingle_stats, ["shingle"]),
        "node",
    )
    is_valid_partner = expr(
        "node <> best.node AND size <= best.reach AND best.size <= reach"
    )
    candidate_postings = postings_with_stats.filter(
        "size <= most_reach AND least_size <= reach"
    ).select(
        *postings.columns, when(is_valid_partner, col("best.node")).alias("partner")
    )
    return settle(candidate_postings, "postings")


def _cross_group_candidate_pairs(
    postings: DataFrame, members: DataFrame, min_percent: int
) -> DataFrame:
    """Return all candidate pairs of sets that belong to different components.

    One side of each pair is always outside the largest component on the shared shingle, so the
    members of a large component are never joined with each other.
    """
    node_attrs = members.select("node", "component", "shared", "parity")
    postings = settle(postings.drop("partner").join(node_attrs, "node"), "postings")
    shingle_stats = (
        postings.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("count"),
            count("*").alias("groups"),
            max_by("component", "count").alias("largest"),
        )
    )
    shingle_stats = settle(shingle_stats.filter("groups > 1"), "lists")
    salt_buckets = build_salt_bucket_count(shingle_stats, ["shingle"])
    postings_with_stats = settle(
        salted_join(postings, shingle_stats, ["shingle"], salt_buckets, "node"),
        "postings",
    )
    other = struct("size", "reach", *node_attrs.columns).alias("other")
    minority_postings = postings_with_stats.filter("component <> largest").select(
        "shingle", other
    )
    # Each differing parity bit implies a stored shingle that only one of the two sets contains.
    hamming_terms = [
        f"bit_count(parity[{i}] ^ other.parity[{i}])" for i in range(_PARITY_WORDS)
    ]
    max_overlap = f"((shared + other.shared - {' - '.join(hamming_terms)}) DIV 2)"
    return (
        salted_join(
            postings_with_stats, minority_postings, ["shingle"], salt_buckets, "node"
        )
        .filter("component = largest OR component < other.component")
        .filter("size <= other.reach AND other.size <= reach")
        .filter(
            f"{100 + min_percent} * {max_overlap} >= {min_percent} * (size + other.size)"
        )
        .select("other.node", "node", "other.component", "component")
        .toDF("a", "b", "a_component", "b_component")
        .distinct()
    )


def _links(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Sum each ``(a, b)`` pair's per-fragment overlaps and keep those that meet the threshold."""
    degrees = (
        pairs.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    salt_buckets = build_salt_bucket_count(degrees, ["node"])
    segments = sets.select("node", "size", inline("segments"))
    a_segments = segments.toDF("node", "a_size", "fragment", "a_shingles")
    pairs_with_a = salted_join(
        pairs.withColumn("node", col("a")), a_segments, ["node"], salt_buckets, "b"
    )
    pairs_with_a = pairs_with_a.withColumn("node", col("b"))
    segment_pairs = salted_join(
        pairs_with_a, segments, ["node", "fragment"], salt_buckets, "a"
    )
    overlaps = segment_pairs.groupBy(*pairs.columns).agg(
        F.sum(size(array_intersect("a_shingles", "shingles"))).alias("overlap"),
        F.max(col("a_size") + col("size")).alias("sizes"),
    )
    return overlaps.filter(f"100 * overlap >= {min_percent} * (sizes - overlap)")


def _join_set_attributes(
    profiles: DataFrame, set_attrs: DataFrame, salt_buckets: Column | None
) -> DataFrame:
    """Join ``set_attrs`` to ``profiles`` on ``set_key``.

    Most documents are not match candidates, so they bypass the join and get null attributes.
    """
    candidates = salted_join(
        profiles.filter(_is_link_candidate()),
        set_attrs,
        ["set_key"],
        salt_buckets,
        "row",
    )
    return candidates.unionByName(
        profiles.filter(~_is_link_candidate()), allowMissingColumns=True
    )


def _build_memberships(profiles: DataFrame, members: DataFrame) -> DataFrame:
    component_stats = members.groupBy("component").agg(
        F.min("first").alias("first"),
        F.sum("copies").alias("documents"),
        count("*").alias("count"),
    )
    component_stats = settle(component_stats, "components")
    set_components = members.select("set_key", "component")
    set_attrs = salted_join(
        set_components,
        component_stats,
        ["component"],
        build_salt_bucket_count(component_stats, ["component"]),
        "set_key",
    )
    salt_buckets = build_salt_bucket_count(members, ["set_key"], "copies")
    return _join_set_attributes(profiles, set_attrs, salt_buckets).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("documents", lit(1)).alias("component_size"),
        "text_hash",
        (coalesce("first.row", "row") == col("row")).alias("is_first"),
    )
