"""Near-duplicate detection by an exact Jaccard join of word shingles, with prefix filtering under multiple orderings.

If two sets meet the threshold, their prefixes share a token under *any* global token ordering. Candidate pairs are
generated under the ascending-frequency ordering and must also share a prefix token under each additional ordering
before their sets are compared (Rong et al., 2013). The candidate join itself checks fixed-size signatures of those
prefixes and two upper bounds on the overlap, so pruned pairs are never shuffled. No filter produces false negatives.

Identical sets are collapsed into one node, so exact duplicates are never paired. Grouping also avoids all-pairs
comparison within large near-duplicate clusters: each node is first compared with a few pivots, which connects dense
clusters in linear time, and after that only pairs in different components need to be checked.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    arrays_overlap,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
    zip_with,
)

from shardfit.llm.arrays import (
    WordBatch,
    to_list_array,
    find_duplicate_candidates,
    run_start_mask,
    splitmix64_hash,
    span_indices,
    string_hashes,
    from_binary_array,
)
from shardfit.llm.components import connected_components, with_roots
from shardfit.llm.documents import (
    KEY_COLUMNS,
    NULL_RANK,
    left_join_by_key,
    select_keyed_texts,
    anti_join_by_key,
)
from shardfit.llm.repeats import EntrySpec, find_repeats
from shardfit.llm.rolling import RollingHash
from shardfit.llm.staging import skew_join, require_positive, self_cleaning, staged

_SHINGLE_DTYPE = np.dtype([("hash", "<u8")])
_TOKENS_TYPE = pa.list_(pa.int64())

# Per-set signature columns used by the candidate join; see :func:`_compute_filters`.
_SIGNATURE_COLUMNS = ("shared", "prefix_bits", "token_bits", "part_sizes")
_PREFIX_BITMAP_WORDS = 16
_TOKEN_BITMAP_WORDS = 16
_NUM_PARTS = 32

# Number of pivots each node is compared with before the exhaustive search.
_NUM_PIVOTS = 2

# Posting lists are split into blocks of about this many nodes to spread pair generation across tasks.
_BLOCK_NODES = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    ``orders`` is the number of token orderings used for prefix filtering, and ``waves`` is the number of passes used to
    count shingles (see :mod:`~shardfit.llm.repeats`). Both affect performance only, never the result.
    """

    width: int = 5
    percent: int = 75
    orders: int = 3
    waves: int = 2

    def __post_init__(self) -> None:
        require_positive(
            width=self.width, percent=self.percent, orders=self.orders, waves=self.waves
        )
        if self.percent > 100:
            raise ValueError(f"percent must be at most 100, got {self.percent}")

    def least_overlap(self, size: int) -> int:
        return -(-size * self.percent // 100)


class Join(NamedTuple):
    """The result of a Jaccard join, as links between equivalence classes of documents with identical shingle sets.

    :param members: the documents with their ``class_id``, which is null for documents that cannot have any link.
    :param links: one row per linked pair of classes, with ``class_a``, ``class_b`` and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame

    def with_link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other rows each row is linked to, including its duplicates."""
        class_sizes = staged(
            self.members.select("class_id").dropna().groupBy("class_id").count()
        )
        directed_edges = self.links.selectExpr(
            "stack(2, class_a, class_b, class_b, class_a) AS (class_id, partner)"
        )
        linked_class_sizes = class_sizes.union(
            skew_join(directed_edges, class_sizes, "class_id").select(
                "partner", "count"
            )
        )
        link_counts = linked_class_sizes.groupBy("class_id").agg(
            (F.sum("count") - 1).alias("n_links")
        )
        wrapped = self.members.drop("n_links").select(
            "class_id", struct("*").alias("row")
        )
        n_links = coalesce("n_links", lit(0)).alias("n_links")
        return skew_join(wrapped, link_counts, "class_id", "left").select(
            "row.*", n_links
        )


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> Join:
    """Find all pairs that meet the similarity threshold. See :func:`find_near_duplicate_groups` for edge cases.

    ``n`` near duplicates of one text produce about ``n^2 / 2`` links, so that function is much cheaper if only the
    groups are needed.
    """
    members, nodes, sets = _build_index(docs, similarity)
    pairs = _pairs_across_components(
        _build_postings(sets, similarity).withColumn("root", col("node")),
        sets,
        similarity,
    )
    classes = members.join(nodes, "set_id").select(
        *KEY_COLUMNS, col("node").alias("class_id")
    )
    return Join(
        left_join_by_key(docs, classes),
        _verified(pairs, sets, similarity).toDF("class_a", "class_b", "similarity"),
    )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` (distinct shingle count) and ``component_id`` (smallest ``doc_id`` in the connected component).

    ASCII letters are lowercased and text is split on ASCII whitespace. Shingles are compared by 64-bit hash. A text
    shorter than the shingle width yields one shingle; a text that is null or has no words yields none and never
    matches. The similarity threshold is inclusive. Duplicate rows get the same result. Documents with a null id are
    grouped as usual, but non-null ids take precedence as ``component_id``. Other columns are preserved, and empty input
    gives empty output.
    """
    component_id = nullif(col("leader.doc_rank"), lit(NULL_RANK)).alias("component_id")
    grouped = left_join_by_key(
        docs,
        _find_representatives(docs, similarity).select(
            *KEY_COLUMNS, "n_shingles", component_id
        ),
    )
    return grouped.withColumn(
        "component_id", coalesce("component_id", col("doc_id").cast("long"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest document key in each group from :func:`find_near_duplicate_groups`.

    Rows with the same id and text are deduplicated, using a hash of their other columns as the tie-breaker.
    """
    duplicates = _find_representatives(docs, similarity).where(
        col("leader") != struct(*KEY_COLUMNS)
    )
    return anti_join_by_key(docs, duplicates, once=True)


def _build_index(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialise each document's ``set_id``, the ``set_id`` to ``node`` mapping, and each node's tokens and filters."""
    members = staged(_find_shared_shingles(select_keyed_texts(docs), similarity))
    candidates = members.where(col("set_id").isNotNull())
    distinct_sets = candidates.select(
        "set_id", col("n_shingles").alias("size"), "tokens"
    ).dropDuplicates(["set_id"])
    nodes = staged(distinct_sets.withColumn("node", monotonically_increasing_id()))
    return (
        members.drop("tokens"),
        nodes.select("set_id", "node"),
        staged(_with_filters(nodes, similarity)),
    )


@self_cleaning
def _find_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``n_shingles`` and ``leader`` for each document key.

    ``leader`` is the smallest key in the document's component, or null if the document cannot have any link.
    """
    members, nodes, sets = _build_index(docs, similarity)
    postings = _build_postings(sets, similarity)
    pivot_components = connected_components(
        _verified(_pivot_pairs(postings), sets, similarity).select("a", "b")
    )
    cross_component_pairs = _pairs_across_components(
        with_roots(postings, pivot_components), sets, similarity
    )
    cross_component_edges = _verified(cross_component_pairs, sets, similarity).select(
        "a", "b"
    )
    clustered = members.join(
        with_roots(
            nodes, connected_components(pivot_components.union(cross_component_edges))
        ),
        "set_id",
    )
    representatives = clustered.groupBy("root").agg(
        F.min(struct(*KEY_COLUMNS)).alias("leader")
    )
    singletons = members.where(col("set_id").isNull()).select(
        *KEY_COLUMNS, "n_shingles"
    )
    return (
        skew_join(clustered, representatives, "root")
        .select(*KEY_COLUMNS, "n_shingles", "leader")
        .unionByName(singletons, True)
    )


def _find_shared_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Reduce each set to the ``tokens`` shared with other documents, since only those can be in an intersection.

    Identical sets get the same ``set_id``. It is null if too few tokens remain to meet the threshold, which is the case
    for most documents.
    """
    hasher = RollingHash()

    def hash_shingles(text_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch.of(pc.ascii_lower(text_array))
        counts = np.maximum(words.counts - similarity.width + 1, words.counts > 0)
        doc_indices = np.repeat(np.arange(len(counts)), counts)
        starts = span_indices(words.offsets[:-1], counts)
        stops = np.minimum(
            starts + similarity.width, np.repeat(words.offsets[1:], counts)
        )
        hashes = hasher.of_ranges(
            string_hashes(words.vocabulary)[0].take(words.codes), starts, stops
        )
        duplicate_indices = find_duplicate_candidates(hashes)
        duplicate_indices = duplicate_indices[
            np.argsort(hashes[duplicate_indices], kind="stable")
        ]
        duplicate_indices = duplicate_indices[
            ~run_start_mask(hashes[duplicate_indices], doc_indices[duplicate_indices])
        ]
        return np.delete(doc_indices, duplicate_indices), np.delete(
            hashes, duplicate_indices
        ).view(_SHINGLE_DTYPE)

    entry_spec = EntrySpec(
        hash_shingles,
        _SHINGLE_DTYPE,
        identity=("hash",),
        reported=("hash",),
        per_byte=1 / 6,
    )
    repeats = find_repeats(texts, entry_spec, waves=similarity.waves)
    size = col("n_entries")
    num_shared = length("repeats") / _SHINGLE_DTYPE.itemsize
    is_candidate = (size > 0) & (100 * num_shared >= similarity.percent * size)
    # A set with a unique token cannot equal any other set, so the document key serves as its id.
    set_id = when(num_shared == size, sha2("repeats", 256)).otherwise(
        concat_ws(" ", *KEY_COLUMNS)
    )
    columns = {
        "n_shingles": size,
        "set_id": when(is_candidate, set_id),
        "tokens": when(is_candidate, col("repeats")),
    }
    return repeats.withColumns(columns).select(*KEY_COLUMNS, *columns)


def _with_filters(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each node's signatures and its prefix under every token ordering.

    Tokens unique to one node sort first in every ordering and never match, so they only shorten the prefixes. Shared
    tokens are annotated with their frequency and ``company``, a hash of the set of nodes that contain them.
    """

    @arrow_udf(
        "prefixes array<array<long>>, prefix_bits array<long>, token_bits array<long>, part_sizes array<int>"
    )
    def compute_filters_udf(entries: pa.Array, sizes: pa.Array) -> pa.Array:
        rows = zip(entries, sizes.to_pylist(), strict=True)
        filters = [
            _compute_filters(*map(np.asarray, row.values.flatten()), size, similarity)
            for row, size in rows
        ]
        columns = map(
            pa.array,
            zip(*filters, strict=True),
            (pa.list_(_TOKENS_TYPE), _TOKENS_TYPE, _TOKENS_TYPE, pa.list_(pa.int32())),
        )
        return pa.StructArray.from_arrays(
            list(columns), ["prefixes", *_SIGNATURE_COLUMNS[1:]]
        )

    @arrow_udf("array<long>")
    def unpack_tokens(tokens: pa.Array) -> pa.Array:
        return to_list_array(*from_binary_array(tokens, np.int64))

    occurrences = nodes.select(
        "node", "size", explode(unpack_tokens("tokens")).alias("token")
    )
    frequencies = occurrences.groupBy("token").agg(
        count("*").alias("count"), _node_set_hash().alias("company")
    )
    shared_tokens = skew_join(
        occurrences, frequencies.where(col("count") > 1), "token"
    ).repartition("node")
    sets = shared_tokens.groupBy("node", "size").agg(
        collect_list(struct("token", "count", "company")).alias("entries")
    )
    num_shared = F.size("entries").cast("long").alias("shared")
    sets = sets.where(100 * num_shared >= similarity.percent * col("size")).withColumn(
        "of", compute_filters_udf("entries", "size")
    )
    return sets.select(
        "node", "size", num_shared, col("entries.token").alias("tokens"), "of.*"
    )


def _node_set_hash() -> Column:
    return bit_xor(xxhash64("node"))


def _compute_filters(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    node_set_hashes: np.ndarray,
    size: int,
    similarity: SimilarityConfig,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Return a set's prefixes, a bitmap per additional prefix, its token parity bitmap, and token counts per hash bucket.

    Each additional ordering is an independent pseudorandom permutation. Tokens that occur in the same set of nodes,
    such as the shingles of a shared paragraph, stay adjacent in every ordering. Otherwise some of them would appear in
    every prefix, and the ordering would prune nothing.
    """
    prefix_length = len(tokens) - similarity.least_overlap(size) + 1
    sort_keys = [
        frequencies,
        *(
            splitmix64_hash(node_set_hashes, seed)
            for seed in range(1, similarity.orders)
        ),
    ]
    prefix_indices = np.array(
        [
            np.lexsort((tokens, node_set_hashes, sort_key))[:prefix_length]
            for sort_key in sort_keys
        ]
    )
    prefix_bits = np.zeros((len(prefix_indices) - 1, 64 * _PREFIX_BITMAP_WORDS), bool)
    np.put_along_axis(
        prefix_bits,
        node_set_hashes[prefix_indices[1:]] % (64 * _PREFIX_BITMAP_WORDS),
        True,
        axis=1,
    )
    parities = (
        np.bincount(
            splitmix64_hash(tokens).view(np.int64) % (64 * _TOKEN_BITMAP_WORDS),
            minlength=64 * _TOKEN_BITMAP_WORDS,
        )
        & 1
    )
    bucket_sizes = np.bincount(
        (node_set_hashes >> 32) % _NUM_PARTS, minlength=_NUM_PARTS
    ).astype(np.int32)
    return (
        list(tokens[prefix_indices]),
        np.packbits(prefix_bits).view(np.int64),
        np.packbits(parities).view(np.int64),
        bucket_sizes,
    )


def _share_all_prefixes(similarity: SimilarityConfig) -> Column:
    """Build a predicate that is false only if a node and ``other`` have disjoint prefixes under an additional ordering."""
    conditions = [
        f"prefix_bits[{k}] & other_prefix_bits[{k}] != 0"
        for k in range((similarity.orders - 1) * _PREFIX_BITMAP_WORDS)
    ]
    return expr(
        " AND ".join(
            f"({' OR '.join(group)})"
            for group in batched(conditions, _PREFIX_BITMAP_WORDS)
        )
        or "true"
    )


def _can_overlap_enough(similarity: SimilarityConfig) -> Column:
    """Build a predicate that checks two upper bounds on the overlap with the ``other`` node against the threshold.

    Each differing parity bit implies a token that is in only one set (Sandes et al., 2020), a bound that is effective
    for sets of up to about 1,500 tokens. The overlap within each hash bucket is also at most the smaller of the two
    bucket sizes. Tokens that occur in the same set of nodes share a bucket, so this second bound stays tight for long
    texts assembled from shared blocks.
    """
    hamming_distance = expr(
        " + ".join(
            f"bit_count(token_bits[{k}] ^ other_token_bits[{k}])"
            for k in range(_TOKEN_BITMAP_WORDS)
        )
    )
    min_bucket_sizes = zip_with(
        "part_sizes", "other_part_sizes", lambda left, right: least(left, right)
    )
    bucket_bound = aggregate(
        min_bucket_sizes, lit(0).cast("long"), lambda acc, size: acc + size
    )
    bitmap_bound = (col("shared") + col("other_shared") - hamming_distance) / 2
    threshold = similarity.percent * (col("size") + col("other.size"))
    return ((100 + similarity.percent) * bitmap_bound >= threshold) & (
        (100 + similarity.percent) * bucket_bound >= threshold
    )


def _build_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index with one row per node and token in its frequency-ordered prefix.

    A pair's overlap is at most the number of tokens from its first common token onwards. ``reach`` is the maximum size
    of the other set for which that bound still meets the threshold.
    """
    prefix = col("prefixes")[0]
    percent = similarity.percent
    tokens = sets.select(
        "node", "size", F.size(prefix).alias("length"), prefix.alias("prefix")
    )
    tokens = tokens.select(
        "node", "size", "length", posexplode("prefix").alias("at", "token")
    )
    max_overlap = col("length") - col("at") - 1 + ceil(col("size") * percent / 100)
    max_other_size = floor(max_overlap * (100 + percent) / percent) - col("size")
    return tokens.select("token", "node", "size", max_other_size.alias("reach"))


def _passes_positional_filter(other: str) -> Column:
    return (col("size") <= col(f"{other}.reach")) & (
        col(f"{other}.size") <= col("reach")
    )


def _pivot_pairs(postings: DataFrame) -> DataFrame:
    """Pair each node with the pivots of its most frequent prefix tokens.

    A token's pivot is the node in whose prefix it appears earliest, which makes that node central to the cluster.
    """
    pivot_candidate = struct(
        (col("reach") / col("size")).alias("slack"), "node", "size", "reach"
    )
    pivots = postings.groupBy("token").agg(
        F.max(pivot_candidate).alias("pivot"), count("*").alias("crowd")
    )
    candidates = skew_join(postings, pivots.where(col("crowd") > 1), "token")
    candidates = candidates.where(
        (col("node") != col("pivot.node")) & _passes_positional_filter("pivot")
    )
    pairs = candidates.groupBy(
        col("node").alias("a"), col("pivot.node").alias("b")
    ).agg(F.sum("crowd").alias("weight"))
    pivot_rank = row_number().over(Window.partitionBy("a").orderBy(desc("weight"), "b"))
    return (
        pairs.withColumn("choice", pivot_rank)
        .where(col("choice") <= _NUM_PIVOTS)
        .select("a", "b")
    )


def _pairs_across_components(
    postings: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs from different components that share a prefix token and pass the signature filters.

    The probe side of the join excludes each token's largest component, so that component is never joined with itself.
    Tokens with identical posting lists would generate the same pairs, so they are merged under one join key.
    """
    size_bounds = [F.min("size").alias("size"), F.max("reach").alias("reach")]
    node_aggs = [count("*").alias("nodes"), _node_set_hash().alias("company")]
    component_stats = postings.groupBy("token", "root").agg(*node_aggs, *size_bounds)
    token_stats = component_stats.groupBy("token").agg(
        count("*").alias("components"),
        bit_xor("company").alias("company"),
        max_by("root", struct("nodes", "root")).alias("largest"),
        ceil(F.sum("nodes") / _BLOCK_NODES).alias("blocks"),
        struct(*size_bounds).alias("best"),
    )
    shared_postings = skew_join(
        postings, token_stats.where(col("components") > 1), "token"
    ).where(_passes_positional_filter("best"))
    grouped = shared_postings.repartition("node").groupBy(
        "node", "root", "size", "company", "largest", "blocks"
    )
    shared_postings = staged(
        grouped.agg(F.max("reach").alias("reach")).join(
            sets.select("node", *_SIGNATURE_COLUMNS), "node"
        )
    )
    probe_side = shared_postings.where(col("root") != col("largest"))
    probe_side = probe_side.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    index_side = shared_postings.select(
        "company",
        pmod(xxhash64("node"), col("blocks")).alias("block"),
        struct("node", "root", "size", "reach").alias("other"),
        *(col(name).alias(f"other_{name}") for name in _SIGNATURE_COLUMNS),
    )
    is_canonical_pair = (col("other.root") == col("largest")) | (
        col("other.root") < col("root")
    )
    candidates = probe_side.join(index_side, ["company", "block"]).where(
        is_canonical_pair & _passes_positional_filter("other")
    )
    candidates = candidates.where(
        _share_all_prefixes(similarity) & _can_overlap_enough(similarity)
    )
    return candidates.select(
        least("node", "other.node").alias("a"),
        greatest("node", "other.node").alias("b"),
    ).distinct()


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that pass the prefix filter under every additional ordering and meet the exact Jaccard threshold."""

    def join_both_sides(df: DataFrame, value: Column) -> DataFrame:
        for side in ("a", "b"):
            df = df.join(
                sets.select(col("node").alias(side), value.alias(f"of_{side}")), side
            )
        return df

    filtered = join_both_sides(pairs, F.slice("prefixes", 2, similarity.orders - 1))
    filtered = filtered.where(
        forall(
            zip_with("of_a", "of_b", arrays_overlap), lambda has_overlap: has_overlap
        )
    )
    pairs_with_tokens = join_both_sides(
        filtered.select("a", "b"), struct("size", "tokens")
    )
    overlap = F.size(array_intersect("of_a.tokens", "of_b.tokens")).cast("long")
    total_size = col("of_a.size") + col("of_b.size")
    matches = pairs_with_tokens.where(
        (100 + similarity.percent) * overlap >= similarity.percent * total_size
    )
    return matches.select(
        "a", "b", (overlap / (total_size - overlap)).alias("similarity")
    )
