"""Exact near-duplicate clustering by the Jaccard similarity of word shingles, using a token-group matrix.

A *token* is the 64-bit hash of a shingle. Identical texts are deduplicated into one *node*, and nodes with too many
unique tokens to match any other node are pruned first. For the remaining nodes:

1. Similar nodes are partitioned into *groups*. A node joins a leader only through a verified link, so each group is
   connected and pairs within it never need to be compared.
2. The matrix stores each group's token union, one row per token and group.
3. A node's overlap with a union is an upper bound on its overlap with every member of that group.
4. Only groups whose bound meets the threshold are probed, a batch of members at a time, until a match is found.
"""

from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyferry.llm import arrays
from keyferry.llm.components import find_roots, with_component_id
from keyferry.llm.frames import (
    join_distinct_texts,
    hash_fraction,
    map_texts,
    text_digest,
    join_lookup,
)
from keyferry.storage.scratch import Workspace, materialize

# These three constants only tune performance; they do not affect the result.
_LEADERS_TRIED = 8
_MEMBERS_OPENED_FIRST = 32
_SCREEN_MARGIN = 1.4


def with_jaccard_components(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in each connected component of similar texts.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text of fewer than ``shingle_words`` words
    is one shingle. Null or blank texts have no shingles and match nothing, not even their duplicates. The threshold
    is inclusive. Rows with a null or duplicate ``doc_id`` are compared by text like any other, and ``component_id``
    is null only if all ids in the component are null.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1] and shingle_words positive")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    with Workspace(docs.sparkSession) as workspace:
        nodes = workspace.keep(
            _build_nodes(
                docs, shingle_words, min(1.0, _SCREEN_MARGIN * (1 - threshold))
            )
        )
        texts = join_distinct_texts(
            docs, workspace.keep(_prune_by_unique_tokens(nodes, min_jaccard))
        )
        full_sets = workspace.keep(
            texts.select(
                "node", "size", _shingle_column(shingle_words).tokens.alias("tokens")
            )
        )
        sets = workspace.keep(_get_shared_tokens(workspace, full_sets, min_jaccard))
        groups = find_roots(
            workspace,
            _verify_pairs(_pair_with_leaders(workspace, sets), sets, min_jaccard),
        )
        links = groups.union(
            _find_cross_group_links(workspace, sets, groups, min_jaccard)
        )
        labelled = with_component_id(workspace, nodes.filter("size > 0"), links)
        components = materialize(
            labelled.selectExpr("digest", "size AS n_shingles", "component_id")
        )
    defaults = {
        "n_shingles": F.coalesce("n_shingles", F.lit(0)),
        "component_id": F.coalesce("component_id", "doc_id"),
    }
    return join_lookup(docs, text_digest(), components).withColumns(defaults)


def _shingle_column(words: int, share: float = 1.0) -> Column:
    kernel = partial(_compute_shingle_sets, words=words, share=share)
    return map_texts(
        kernel, "struct<size: bigint, tokens: array<bigint>>", F.col("text")
    )


def _compute_shingle_sets(
    texts: pa.BinaryArray, words: int, share: float
) -> pa.StructArray:
    """Return each text's distinct token count and its sorted tokens in the lowest ``share`` of the hash range."""
    data, offsets = arrays.flatten_bytes(texts, terminator=b" ")
    starts, ends = arrays.find_word_spans(data)
    word_counts = np.diff(np.searchsorted(starts, offsets))
    padded_offsets = arrays.lengths_to_offsets(word_counts + words - 1)
    word_hashes = np.zeros(padded_offsets[-1] + words, np.uint64)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    word_hashes[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = (
        arrays.hash_spans(lowercased, starts, ends)
    )
    shingles = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(words):
        shingles = (shingles ^ (shingles >> 29)) * arrays.GOLDEN + word_hashes[
            shift : shift + len(shingles)
        ]
    counts = np.maximum(word_counts - words + 1, word_counts > 0)
    tokens = shingles[arrays.concat_ranges(padded_offsets[:-1], counts)]
    token_offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(token_offsets.tolist()):
        tokens[start:end].sort()
    distinct_idx = arrays.run_offsets(arrays.parent_indices(token_offsets), tokens)[:-1]
    sampled_idx = distinct_idx[
        tokens[distinct_idx] <= min(int(share * 2**64), 2**64 - 1)
    ]
    return arrays.to_struct_array(
        size=np.diff(np.searchsorted(distinct_idx, token_offsets)),
        tokens=arrays.to_list_array(
            np.searchsorted(sampled_idx, token_offsets),
            tokens[sampled_idx].view(np.int64),
        ),
    )


def _meets_ratio(part: str, share: Fraction, total: str) -> Column:
    """Check ``part >= share * total`` using integer arithmetic."""
    return F.expr(f"{share.denominator}L * ({part}) >= {share.numerator}L * ({total})")


def _meets_jaccard_threshold(
    overlap: str, size: str, other_size: str, min_jaccard: Fraction
) -> Column:
    """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
    return _meets_ratio(
        overlap, min_jaccard / (1 + min_jaccard), f"{size} + {other_size}"
    )


def _build_nodes(docs: DataFrame, words: int, share: float) -> DataFrame:
    texts = docs.select(
        text_digest().alias("digest"),
        "doc_id",
        _shingle_column(words, share).alias("set"),
    )
    nodes = texts.groupBy("digest").agg(
        F.min("doc_id").alias("label"), F.first("set").alias("set")
    )
    return nodes.select(
        F.monotonically_increasing_id().alias("node"), "digest", "label", "set.*"
    )


def _prune_by_unique_tokens(nodes: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Keep the nodes that can still meet the threshold after excluding tokens found in no other node.

    Unique tokens are counted in only part of the hash range. This undercounts them, so no node is wrongly pruned.
    """
    tokens = nodes.select("node", F.explode("tokens").alias("token"))
    doc_freqs = tokens.groupBy("token").agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    )
    unique_counts = (
        doc_freqs.filter("holders = 1").groupBy("node").agg(F.count("*").alias("own"))
    )
    node_stats = (
        nodes.filter("size > 0")
        .select("node", "digest", "size")
        .join(unique_counts, "node", "left")
        .fillna({"own": 0})
    )
    return node_stats.filter(_meets_ratio("size - own", min_jaccard, "size"))


def _get_shared_tokens(
    workspace: Workspace, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return each node's shared tokens, rarest first, and its mean log document frequency as ``typical``."""
    postings = sets.select("node", "size", F.explode("tokens").alias("token"))
    doc_freqs = workspace.keep(
        postings.groupBy("token")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    by_node = (
        postings.join(doc_freqs, "token").repartition("node").groupBy("node", "size")
    )
    shared = by_node.agg(
        F.sort_array(F.collect_list(F.struct("holders", "token"))).token.alias(
            "tokens"
        ),
        (F.sum(F.ln("holders")) / F.col("size")).alias("typical"),
    )
    return shared.filter(_meets_ratio("size(tokens)", min_jaccard, "size"))


def _pair_with_leaders(workspace: Workspace, sets: DataFrame) -> DataFrame:
    """Pair each node with the leaders of a few of its tokens.

    A token's leader is the node containing it with the highest ``typical`` score. Rare tokens find a node's nearest
    neighbours, while common tokens find the centre of a large cluster.
    """
    probe_tokens = F.array_compact(
        F.array(*(F.get("tokens", 2**i - 1) for i in range(_LEADERS_TRIED)))
    )
    probes = sets.select("node", F.explode(probe_tokens).alias("token"))
    leaders = (
        _explode_tokens(sets)
        .groupBy("token")
        .agg(F.max_by("node", "typical").alias("other"))
    )
    leaders = leaders.join(probes.select("token").distinct(), "token")
    return (
        probes.join(workspace.keep(leaders), "token")
        .filter("node != other")
        .select("node", "other")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Keep the ``pairs`` whose ``node`` and ``other`` meet the Jaccard threshold."""
    other_sets = sets.selectExpr(
        "node AS other", "size AS other_size", "tokens AS other_tokens"
    )
    joined = pairs.join(sets.select("node", "size", "tokens"), "node").join(
        other_sets, "other"
    )
    size_filter = _meets_ratio(
        "least(size, other_size)", min_jaccard, "greatest(size, other_size)"
    )
    overlap_filter = _meets_jaccard_threshold(
        "size(array_intersect(tokens, other_tokens))", "size", "other_size", min_jaccard
    )
    return joined.filter(size_filter & overlap_filter).select(pairs.columns)


def _find_cross_group_links(
    workspace: Workspace, sets: DataFrame, groups: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return a (``home``, ``target``) edge for every two groups connected by a pair of similar nodes."""
    grouped = sets.join(groups, "node", "left").selectExpr(
        "node", "coalesce(root, node) AS home", "size", "tokens"
    )
    grouped = workspace.keep(grouped)
    group_stats = workspace.keep(
        grouped.groupBy("home").agg(
            F.count("*").alias("members"), F.min("size").alias("smallest")
        )
    )
    matrix = workspace.keep(
        _build_group_token_matrix(_explode_tokens(grouped), min_jaccard)
    )
    pending = workspace.keep(
        _filter_by_overlap_bound(
            grouped.join(
                _find_candidate_group_pairs(matrix, group_stats, min_jaccard), "home"
            ),
            matrix,
            min_jaccard,
        )
    )

    prefix_tokens = _explode_tokens(grouped).filter(
        _meets_ratio("remaining", min_jaccard, "size")
    )
    member_rank = F.greatest(hash_fraction("node") * F.col("members"), F.lit(1))
    batched_members = prefix_tokens.join(group_stats, "home").withColumn(
        "turn", F.floor(F.log(float(_MEMBERS_OPENED_FIRST), member_rank))
    )
    links = pending.select("home", "target").limit(0)
    for batch_idx in count():
        if pending.isEmpty():
            return links
        pairs = _opened(
            pending.join(prefix_tokens, ["node", "home"]),
            batched_members.filter(F.col("turn") == batch_idx),
            min_jaccard,
        )
        new_links = workspace.keep(
            _verify_pairs(pairs, sets, min_jaccard).select("home", "target").distinct()
        )
        links = links.union(new_links)
        unfinished = pending.filter(
            F.col("members") >= _MEMBERS_OPENED_FIRST ** (batch_idx + 1)
        )
        pending = unfinished.join(new_links, ["home", "target"], "left_anti")


def _explode_tokens(sets: DataFrame) -> DataFrame:
    """Explode each set to one row per token. ``remaining`` counts that token and the more frequent ones after it."""
    postings = sets.select("*", F.posexplode("tokens").alias("at", "token"))
    return postings.withColumn("remaining", F.size("tokens") - F.col("at")).drop(
        "tokens", "at"
    )


def _build_group_token_matrix(postings: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Build each group's token union, with statistics for prefix filtering.

    The overlap of two nodes is at most the ``remaining`` count at their rarest shared token. A node's prefix holds
    the tokens rare enough to be that token in a match. Each row stores the minimum size (``shortest``) and the
    maximum ``remaining`` over the members that have the token in their prefix.
    """
    in_prefix = _meets_ratio("remaining", min_jaccard, "size")
    return postings.groupBy("token", "home").agg(
        F.min(F.when(in_prefix, F.col("size"))).alias("shortest"),
        F.max(F.when(in_prefix, F.col("remaining"))).alias("remaining"),
        F.bool_or(
            _meets_jaccard_threshold("remaining", "size", "size", min_jaccard)
        ).alias("suits_the_smaller"),
    )


def _find_candidate_group_pairs(
    matrix: DataFrame, group_stats: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return pairs of groups that share a prefix token. ``target`` is the group with more members."""
    smaller = matrix.filter("suits_the_smaller").alias("a")
    larger = matrix.filter("shortest IS NOT NULL").alias("b")
    is_candidate = _meets_jaccard_threshold(
        "least(a.remaining, b.remaining)", "a.shortest", "b.shortest", min_jaccard
    )
    pairs = (
        smaller.join(larger, "token").filter(is_candidate).filter("a.home != b.home")
    )
    pairs = pairs.selectExpr(
        "least(a.home, b.home) AS one", "greatest(a.home, b.home) AS two"
    ).distinct()
    for side in ("one", "two"):
        pairs = pairs.join(
            group_stats.selectExpr(
                f"home AS {side}", f"struct(members, home, smallest) of_{side}"
            ),
            side,
        )
    ordered_pairs = pairs.selectExpr(
        "least(of_one, of_two).home AS home", "greatest(of_one, of_two) AS large"
    )
    return ordered_pairs.selectExpr(
        "home", "large.home AS target", "large.members", "large.smallest"
    )


def _filter_by_overlap_bound(
    queries: DataFrame, matrix: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Keep the (node, target group) pairs whose overlap upper bound allows a match with some group member."""
    target_tokens = matrix.selectExpr("token", "home AS target")
    matched_tokens = _explode_tokens(queries).join(
        target_tokens, ["token", "target"], "left_semi"
    )
    bounds = matched_tokens.groupBy(
        "node", "home", "size", "target", "members", "smallest"
    ).agg(F.count("*").alias("bound"))
    is_candidate = _meets_ratio(
        "bound", min_jaccard, "size"
    ) & _meets_jaccard_threshold("bound", "size", "smallest", min_jaccard)
    return bounds.filter(is_candidate).drop("size", "bound")


def _opened(queries: DataFrame, members: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Pair each query node with the members of its target group that share a prefix token with it."""
    probes = queries.filter(
        _meets_jaccard_threshold("remaining", "size", "smallest", min_jaccard)
    )
    member_tokens = members.selectExpr(
        "token",
        "home target",
        "node other",
        "size other_size",
        "remaining other_remaining",
    )
    is_candidate = _meets_jaccard_threshold(
        "least(remaining, other_remaining)", "size", "other_size", min_jaccard
    )
    return (
        probes.join(member_tokens, ["token", "target"])
        .filter(is_candidate)
        .select("node", "home", "other", "target")
        .distinct()
    )
