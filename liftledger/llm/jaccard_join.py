"""An exact Jaccard self-join on word shingles, using prefix filtering and tries.

1. Identical sets are deduplicated. A set with too many globally unique shingles cannot match another, and is pruned.
2. The remaining sets are sorted in one global order, rarest shingle first. Shingles unique to one set are only
   counted. Sets that are then equivalent, such as one template with different numbers, are deduplicated again.
3. Two similar sets share a shingle in their prefixes. Each prefix shingle maps to a bucket, and a set is replicated to
   the buckets of its prefix. A pair is counted only in the bucket of its first common shingle.
4. A task indexes a bucket's sets in a trie and probes it (``set_trie``). A large bucket is split into blocks, and
   each block's trie is probed by each later block in a separate task (``set_blocks``).
5. If link counts are not needed, each block is first compared only with itself and a few pivots. That connects a
   cluster of near-duplicates in linear time, so that blocks of the same cluster need not be compared afterwards.

Tasks return a link count per set and a spanning forest, never the pairs. Shingles are compared by a 57-bit hash.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    hash_strings,
    map_texts,
    concat_ranges,
    is_run_start,
    split_words,
)
from liftledger.llm.corpus import deduplicate_by_id, join_by_id
from liftledger.llm.set_blocks import (
    TRIE_KEY_COLUMNS,
    pair_across_components,
    find_large_buckets,
    pair_within_blocks,
)
from liftledger.llm.set_trie import OrderedSets, is_similar, find_similar_sets
from liftledger.llm.workspace import store, workspace
from liftledger.operators.components import connected_components
from liftledger.operators.joins import skew_join

_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_sets: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Link the documents whose sets of word shingles have a Jaccard similarity of at least ``percent``.

    Text is ASCII-lowercased and split on ASCII whitespace. Returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in its connected component) and, with ``count_links``, ``n_links``. A cluster of
    n distinct near-duplicates has n^2/2 links to count, whereas finding its component takes about n steps.
    ``block_sets`` is the approximate number of sets per trie; it does not affect the result.

    A text shorter than a shingle yields one shingle. A null or blank text yields none and has no links. Long texts
    are not truncated. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "percent must be from 1 to 100, and a shingle needs at least one word"
        )
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    with workspace(docs.sparkSession) as persist:
        prefiltered = _prefilter_documents(docs, shingle_words, percent)
        candidates = prefiltered.filter(
            F.col("may_link") & (F.col("doc_id") == F.col("original"))
        )
        ordered_sets = _build_ordered_sets(
            join_by_id(docs, candidates.select("doc_id", "copies")),
            shingle_words,
            percent,
        )
        linked = _find_linked_components(
            ordered_sets, percent, block_sets, count_links
        ).withColumnRenamed("doc_id", "original")
        result = skew_join(prefiltered, linked, "original").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "original").alias("component_id"),
            F.coalesce("n_links", F.col("copies") - 1).alias("n_links"),
        )
        return persist(result if count_links else result.drop("n_links"))


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int, listed_percent: int
) -> list:
    """Return each text's distinct shingle count, set digest, and shingles in the lowest ``listed_percent`` of hashes."""
    words = split_words(pc.ascii_lower(texts))
    n_words = np.bincount(words.owners, minlength=len(texts))
    # Zero-pad each text so that a short one still yields one full shingle.
    offsets = lengths_to_offsets(n_words + shingle_words)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = hash_strings(words.distinct)[
        words.codes
    ]
    rolling_hashes = padded
    for shift in range(1, shingle_words):
        rolling_hashes = rolling_hashes[:-1] * _WORD_HASH_MULTIPLIER + padded[shift:]

    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingles = rolling_hashes[concat_ranges(offsets[:-1], counts)] >> np.uint64(7)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    for text_shingles in np.split(shingles, np.cumsum(counts)[:-1]):
        text_shingles.sort()
    is_distinct = is_run_start(shingles) | is_run_start(text_indices)
    is_sampled = is_distinct & (shingles < 2**57 * listed_percent // 100)
    sizes, sample_sizes = (
        np.bincount(text_indices[mask], minlength=len(texts))
        for mask in (is_distinct, is_sampled)
    )
    digests = [
        xxhash.xxh3_128_digest(text_shingles)
        for text_shingles in np.split(shingles[is_distinct], np.cumsum(sizes)[:-1])
    ]
    return [
        sizes,
        digests,
        to_list_array(shingles[is_sampled].view(np.int64), sample_sizes),
    ]


def _shingle_documents(
    docs: DataFrame, shingle_words: int, listed_percent: int = 100
) -> DataFrame:
    shingle_fn = partial(
        _compute_shingle_sets,
        shingle_words=shingle_words,
        listed_percent=listed_percent,
    )
    passthrough_columns = [column for column in docs.columns if column != "text"]
    return store(
        map_texts(
            docs,
            shingle_fn,
            "size long, digest binary, shingles array<long>",
            passthrough_columns,
        )
    )


def _prefilter_documents(
    docs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return each document's set ``size``, number of exact ``copies``, canonical id (``original``) and ``may_link``.

    A set cannot match a different set if more than ``100 - percent`` percent of its shingles are unique to it. For a
    typical text, sampling twice that fraction of the hash range is enough to find that many.
    """
    with workspace(docs.sparkSession) as persist:
        sets = _shingle_documents(
            docs, shingle_words, min(100, 2 * (100 - percent) + 1)
        )
        by_digest = sets.filter(F.col("size") > 0).groupBy("digest")
        canonical_docs = store(
            by_digest.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        sampled_shingles = join_by_id(sets, canonical_docs, "left_semi").select(
            "doc_id", F.explode("shingles").alias("shingle")
        )
        shingle_counts = sampled_shingles.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("count")
        )
        unique_counts = (
            shingle_counts.filter(F.col("count") == 1)
            .groupBy("doc_id")
            .agg(F.count("*").alias("own"))
        )
        set_stats = canonical_docs.join(
            unique_counts, "doc_id", "left"
        ).withColumnRenamed("doc_id", "original")
        may_link = (F.col("size") > 0) & (
            100 * (F.col("size") - F.zeroifnull("own")) >= percent * F.col("size")
        )
        return persist(
            skew_join(sets, set_stats, "digest").select(
                "doc_id",
                "size",
                F.coalesce("copies", F.lit(1)).alias("copies"),
                F.coalesce("original", "doc_id").alias("original"),
                may_link.alias("may_link"),
            )
        )


def _build_ordered_sets(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Return each document's ``size``, its ``shared`` shingles as a sorted ``path``, and a digest of both (``look``).

    Documents with too few shared shingles to reach the threshold are dropped.
    """
    with workspace(docs.sparkSession) as persist:
        sets = _shingle_documents(docs, shingle_words)
        shingles = sets.select("doc_id", F.explode("shingles").alias("shingle"))
        shared_shingles = shingles.groupBy("shingle").count().filter(F.col("count") > 1)
        # Pack the log frequency into the six bits above the hash, so that a numeric sort puts the rarest first.
        sort_key = F.shiftleft(
            F.least(F.floor(2 * F.log2("count")), F.lit(63)), 57
        ) + F.col("shingle")
        by_doc = skew_join(shingles, shared_shingles, "shingle", "inner").groupBy(
            "doc_id"
        )
        paths = by_doc.agg(
            F.sort_array(F.collect_list(sort_key)).alias("path"),
            F.count("*").alias("shared"),
        )
        ordered_sets = paths.join(sets.select("doc_id", "copies", "size"), "doc_id")
        signature = F.unhex(
            F.sha2(F.concat_ws(",", "size", F.col("path").cast("array<string>")), 256)
        )
        return persist(
            ordered_sets.filter(
                100 * F.col("shared") >= percent * F.col("size")
            ).withColumn("look", signature)
        )


def _find_linked_components(
    ordered_sets: DataFrame, percent: int, block_sets: int, count_links: bool
) -> DataFrame:
    """Return the component ``root`` and ``n_links`` of each document that has links beyond its exact duplicates."""
    equivalence_classes = store(
        ordered_sets.groupBy("look").agg(
            F.min("doc_id").alias("set_id"), F.sum("copies").alias("weight")
        )
    )
    sets = ordered_sets.withColumnRenamed("doc_id", "set_id").join(
        equivalence_classes, "set_id"
    )
    sets = store(sets.select("set_id", "weight", "size", "path"))
    find_links = _find_all_links if count_links else _find_spanning_links
    matches, roots = find_links(
        _assign_buckets(sets, percent).join(sets, "set_id"), percent, block_sets
    )

    link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("outside"))
    class_results = equivalence_classes.join(link_counts, "set_id", "left").join(
        roots, "set_id", "left"
    )
    is_similar_within_class = is_similar(F.col("shared"), 2 * F.col("size"), percent)
    n_links = (
        F.when(is_similar_within_class, F.col("weight")).otherwise(F.col("copies"))
        - 1
        + F.zeroifnull("outside")
    )
    linked = skew_join(ordered_sets, class_results, "look", "inner").filter(
        is_similar_within_class | F.isnotnull("outside")
    )
    return linked.select(
        "doc_id", F.coalesce("root", "set_id").alias("root"), n_links.alias("n_links")
    )


def _prefix_length(min_overlap_ratio: tuple[int, int]) -> Column:
    """Return the length of the path prefix that must contain the first common shingle at the given overlap ratio."""
    numerator, denominator = min_overlap_ratio
    return (
        F.size("path")
        + 1
        - F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}").cast(
            "int"
        )
    )


def _assign_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each set to buckets, listing the prefix shingles that map it to each one.

    A shingle's bucket is the smallest id among the sets that have it in their prefix. A cluster of near-duplicates thus
    shares a few buckets, and its sets are replicated a few times instead of once per prefix shingle.
    """
    prefix_shingles = sets.select(
        "set_id",
        _prefix_length((2 * percent, 100 + percent)).alias("reach_if_smaller"),
        F.slice("path", 1, _prefix_length((percent, 100))).alias("prefix"),
    ).select(
        "set_id", "reach_if_smaller", F.posexplode("prefix").alias("place", "shingle")
    )
    shingle_buckets = prefix_shingles.groupBy("shingle").agg(
        F.min("set_id").alias("bucket"),
        (
            (F.count("*") > 1) & F.bool_or(F.col("place") < F.col("reach_if_smaller"))
        ).alias("can_link"),
    )
    assignments = skew_join(
        prefix_shingles, shingle_buckets.filter("can_link"), "shingle", "inner"
    )
    return store(
        assignments.groupBy("bucket", "set_id").agg(
            F.collect_list("shingle").alias("owned")
        )
    )


def _find_all_links(
    routes: DataFrame, percent: int, block_sets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``_search_links`` output with every link counted once, and each set's component ``root``."""
    matches = _search_links(pair_across_components(routes, block_sets), percent)
    return matches, _find_component_roots(matches.select("set_id", "tree_id"))


def _find_spanning_links(
    routes: DataFrame, percent: int, block_sets: int
) -> tuple[DataFrame, DataFrame]:
    """Like ``_find_all_links``, but skip comparisons between sets already known to be connected."""
    large_buckets = find_large_buckets(routes, block_sets)
    matches = _search_links(pair_within_blocks(routes, large_buckets), percent)
    roots = _find_component_roots(matches.select("set_id", "tree_id"))
    if large_buckets.isEmpty():
        return matches, roots
    large_bucket_routes = skew_join(
        routes, large_buckets.select("bucket"), "bucket", "left_semi"
    )
    cross_matches = _search_links(
        pair_across_components(large_bucket_routes, block_sets, roots), percent
    )
    return matches.union(cross_matches), _find_component_roots(
        roots.union(cross_matches.select("set_id", "tree_id"))
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links).withColumnRenamed("node", "set_id")


def _search_links(block_pairs: DataFrame, percent: int) -> DataFrame:
    """Return ``set_id``, a partial count of its ``links`` to other sets' documents, and a connected set (``tree_id``)."""

    def search_group(rows: pa.Table) -> pa.Table:
        return _search_trie(rows, percent)

    return store(
        block_pairs.groupBy(*TRIE_KEY_COLUMNS).applyInArrow(
            search_group, "set_id long, links long, tree_id long"
        )
    )


def _search_trie(rows: pa.Table, percent: int) -> pa.Table:
    ids, weights, sizes, blocks = (
        rows[name].to_numpy() for name in ("set_id", "weight", "size", "block")
    )
    build_rows, probe_rows = (
        np.flatnonzero(blocks == rows[side][0].as_py())
        for side in ("stored", "probing")
    )
    link_counts = np.zeros(len(ids), np.int64)
    tree_ids = ids.copy()
    if len(build_rows) and len(probe_rows):
        vocabulary, shingle_codes = np.unique(
            pc.list_flatten(rows["path"]).to_numpy(), return_inverse=True
        )
        in_bucket = np.zeros(len(vocabulary), bool)
        in_bucket[
            np.searchsorted(vocabulary, pc.list_flatten(rows["owned"]).to_numpy())
        ] = True
        sets = OrderedSets(
            np.split(
                shingle_codes,
                np.cumsum(pc.list_value_length(rows["path"]).to_numpy())[:-1],
            ),
            sizes,
        )
        for build_index, probe_indices in find_similar_sets(
            sets.take(build_rows), sets.take(probe_rows), in_bucket, percent
        ):
            row = build_rows[build_index]
            matches = probe_rows[probe_indices]
            # A block that probes its own trie finds each pair in both directions, so keep only one.
            matches = matches[(blocks[matches] != blocks[row]) | (matches > row)]
            link_counts[row] += weights[matches].sum()
            link_counts[matches] += weights[row]
            if len(
                other_tree_ids := tree_ids[matches][tree_ids[matches] != tree_ids[row]]
            ):
                ids_to_merge = np.append(other_tree_ids, tree_ids[row])
                tree_ids[np.isin(tree_ids, ids_to_merge)] = ids_to_merge.min()
    return pa.table({"set_id": ids, "links": link_counts, "tree_id": tree_ids}).filter(
        link_counts > 0
    )
