"""Partitioning of each bucket's sets into blocks, so that no task processes more than two blocks.

The input has one row per set per ``bucket``. The output replicates that row for each task that needs it, adding the
set's ``block``, the block the task builds its trie from (``stored``) and the block that probes the trie (``probing``).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftledger.llm.workspace import store
from liftledger.operators.joins import skew_join

TRIE_KEY_COLUMNS = ("bucket", "stored", "probing")

_SHINGLES_PER_BLOCK = 500_000
_NUM_PIVOTS = 8


def find_large_buckets(bucketed_sets: DataFrame, sets_per_block: int) -> DataFrame:
    """Return the buckets that need more than one block, with their ``blocks`` and ``n_sets`` counts."""
    bucket_sizes = bucketed_sets.groupBy("bucket").agg(
        _block_count(sets_per_block), F.count("*").alias("n_sets")
    )
    return store(bucket_sizes.filter(F.col("blocks") > 1))


def pair_within_blocks(bucketed_sets: DataFrame, large_buckets: DataFrame) -> DataFrame:
    """Pair each block with itself only, replicating a few pivot sets to all blocks of a large bucket to connect them."""
    n_blocks = F.coalesce("blocks", F.lit(1))
    is_pivot = F.pmod(F.xxhash64("bucket", "set_id"), F.col("n_sets")) < _NUM_PIVOTS
    block_ids = F.when(is_pivot, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("set_id"), n_blocks))
    )
    assigned_df = skew_join(bucketed_sets, large_buckets, "bucket").select(
        *bucketed_sets.columns, F.explode(block_ids).alias("block")
    )
    return assigned_df.withColumns(
        {"stored": F.col("block"), "probing": F.col("block")}
    )


def pair_across_components(
    bucketed_sets: DataFrame, sets_per_block: int, roots: DataFrame | None = None
) -> DataFrame:
    """Pair blocks so that any two sets in a bucket are compared once.

    Pairs within the same connected component, as given by ``roots``, are skipped if it needs more than one block.
    """
    input_cols = bucketed_sets.columns
    bucketed_sets = _with_large_components(bucketed_sets, sets_per_block, roots)
    bucket_window = Window.partitionBy("bucket")
    layout = bucketed_sets.groupBy("bucket", "family").agg(_block_count(sets_per_block))
    layout = layout.withColumns(
        {
            "end": F.sum("blocks").over(bucket_window.orderBy("family")),
            "total": F.sum("blocks").over(bucket_window),
        }
    )

    # A bucket's blocks form a ring. Each set is paired with the blocks that follow its family's range, and only sets
    # outside any large component (empty family) wrap around into their own range.
    n_replicas = F.col("total") - F.when(F.col("family") == "", 0).otherwise(
        F.col("blocks")
    )
    assigned_df = skew_join(
        bucketed_sets, layout.filter(n_replicas > 0), ["bucket", "family"], "inner"
    )
    assigned_df = assigned_df.withColumn(
        "visited", F.explode(F.sequence("end", F.col("end") + n_replicas - 1))
    )
    block = F.col("end") - 1 - F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    other_block = F.col("visited") % F.col("total")
    pair_cols = F.least(block, other_block).alias("stored"), F.greatest(
        block, other_block
    ).alias("probing")
    return assigned_df.select(*input_cols, block.alias("block"), *pair_cols)


def _with_large_components(
    bucketed_sets: DataFrame, sets_per_block: int, roots: DataFrame | None
) -> DataFrame:
    """Add ``family``: the set's root if its component needs several blocks in the bucket, otherwise an empty string."""
    if roots is None:
        return bucketed_sets.withColumn("family", F.lit(""))
    sets_with_roots = bucketed_sets.join(roots, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    large_components = (
        sets_with_roots.groupBy("bucket", "root")
        .agg(_block_count(sets_per_block))
        .filter(F.col("blocks") > 1)
    )
    component_labels = store(
        large_components.select(
            "bucket", "root", F.col("root").cast("string").alias("family")
        )
    )
    return skew_join(sets_with_roots, component_labels, ["bucket", "root"]).fillna(
        {"family": ""}
    )


def _block_count(sets_per_block: int) -> Column:
    required_blocks = F.ceil(
        F.greatest(F.count("*") / sets_per_block, F.sum("size") / _SHINGLES_PER_BLOCK)
    )
    return F.least(required_blocks, F.count("*")).alias("blocks")
