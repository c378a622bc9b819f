"""Exact deduplication by deterministic block naming, using only DataFrame operations.

Texts are split into fixed-size blocks. Sorting assigns each block an integer rank (the ``name`` column) that is shared
only by equal blocks. Adjacent ranks are then paired and ranked the same way, level by level, until one rank remains
per text (Karp, Miller and Rosenberg, STOC 1972). Hashes are used only for partitioning, so a hash collision cannot
produce a false duplicate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftledger.llm.batches import text_or_empty
from liftledger.llm.corpus import deduplicate_by_id
from liftledger.llm.workspace import store, workspace
from liftledger.operators.joins import skew_join, union_all

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Approximate number of rows per salt bucket when sorting a hot value.
_ROWS_PER_SHARE = 256
# Maximum hot keys per partition. Any key beyond this limit holds less than a quarter of an average task's rows.
_HOT_KEYS_PER_PARTITION = 4


def find_exact_duplicates(docs: DataFrame, block_chars: int = 2048) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (the digest of the text without
    whitespace) per document. Each group keeps the text with the most code points, breaking ties by smallest id.

    Null, empty and blank texts form one group. Very long texts only add ranking levels. Rows with a null id are
    dropped, and rows with the same id count once.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    with workspace(docs.sparkSession) as persist_result:
        blocks = _rank_values(_split_into_blocks(docs, block_chars))
        doc_metadata = blocks.filter(F.col("position") == 0).select("doc_id", "facts.*")
        ranked_docs = store(
            _get_document_ranks(blocks.drop("facts")).join(doc_metadata, "doc_id")
        )
        groups = ranked_docs.groupBy("n_blocks", "name").agg(
            F.min(F.struct(-F.col("code_points"), "doc_id"))["doc_id"].alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        joined_df = skew_join(ranked_docs, groups, ["n_blocks", "name"], "inner")
        return persist_result(
            joined_df.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")
        )


def _split_into_blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    """Return one row per block. The first block carries the text's metadata in ``facts`` to avoid a second scan."""
    stripped_df = docs.select(
        "doc_id",
        F.length(text_or_empty()).alias("code_points"),
        F.regexp_replace(text_or_empty(), _WHITESPACE_PATTERN, "").alias("bare"),
    )
    split_df = stripped_df.select(
        "doc_id",
        F.struct("code_points", F.sha2("bare", 256).alias("text_sha256")).alias(
            "facts"
        ),
        F.regexp_extract_all("bare", F.lit(rf"(?s).{{1,{block_chars}}}|\A\z"), 0).alias(
            "blocks"
        ),
    )
    counted_df = split_df.withColumn("n_blocks", F.size("blocks"))
    exploded_df = counted_df.select(
        "doc_id",
        "facts",
        "n_blocks",
        F.posexplode_outer("blocks").alias("position", "value"),
    )
    return exploded_df.withColumn(
        "facts", F.when(F.col("position") == 0, F.col("facts"))
    )


def _get_document_ranks(names: DataFrame) -> DataFrame:
    """Return each document's final rank. Texts with equal block counts finish at the same level, so are comparable."""
    max_blocks = names.agg(F.max("n_blocks")).first()[0] or 1
    completed_dfs = []
    for level in range((max_blocks - 1).bit_length()):
        is_complete = F.col("n_blocks") <= 2**level
        completed_dfs.append(names.filter(is_complete))
        names = _rank_values(_pair_adjacent_ranks(names.filter(~is_complete)))
    return union_all([*completed_dfs, names]).select("doc_id", "n_blocks", "name")


def _pair_adjacent_ranks(names: DataFrame) -> DataFrame:
    """Pair each rank at an even position with the next one, or with null at the end of the text."""
    left, right = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    )
    grouped_pairs = names.groupBy(
        "doc_id", "n_blocks", F.shiftright("position", 1).alias("position")
    )
    return grouped_pairs.agg(F.array(left, right).alias("value"))


def _rank_values(rows: DataFrame) -> DataFrame:
    """Replace each ``value`` with its rank, ``name``: the id of its first row after partitioning and sorting."""
    bucket_columns = ["route", "share", "value"]
    sorted_df = (
        _salt_hot_values(rows)
        .repartition("route", "share")
        .sortWithinPartitions(*bucket_columns)
    )
    indexed_df = sorted_df.withColumn("place", F.monotonically_increasing_id())
    ranked_df = indexed_df.withColumn(
        "name", F.min("place").over(Window.partitionBy(*bucket_columns))
    )

    # A hot value now has one rank per salt bucket. Keep the value on one row per bucket to find its minimum rank.
    is_representative = F.col("shares").isNotNull() & (F.col("place") == F.col("name"))
    other_columns = [column for column in rows.columns if column != "value"]
    ranked_df = store(
        ranked_df.select(
            *other_columns,
            "name",
            F.when(is_representative, F.col("value")).alias("value"),
        )
    )
    bucket_ranks = ranked_df.filter(F.col("value").isNotNull()).select("value", "name")
    if bucket_ranks.isEmpty():
        return ranked_df.drop("value")
    rank_mapping = skew_join(
        bucket_ranks,
        bucket_ranks.groupBy("value").agg(F.min("name").alias("agreed")),
        "value",
    ).drop("value")
    return store(
        skew_join(ranked_df, rank_mapping, "name").select(
            *other_columns, F.coalesce("agreed", "name").alias("name")
        )
    )


def _salt_hot_values(rows: DataFrame) -> DataFrame:
    """Add the value hash (``route``), the salt (``share``) and, for hot values, the salt bucket count (``shares``)."""
    hashed_df = rows.withColumn("route", F.xxhash64("value"))
    max_hot_keys = _HOT_KEYS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    frequent_keys = (
        hashed_df.groupBy("route").count().filter(F.col("count") > _ROWS_PER_SHARE)
    )
    hot_keys = frequent_keys.orderBy(F.desc("count"), "route").limit(max_hot_keys)
    bucket_counts = hot_keys.select(
        "route", F.ceil(F.col("count") / _ROWS_PER_SHARE).alias("shares")
    )
    salt = F.pmod(F.xxhash64("doc_id", "position"), F.coalesce("shares", F.lit(1)))
    return hashed_df.join(F.broadcast(bucket_counts), "route", "left").withColumn(
        "share", salt
    )
