"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

Neighbours are found in dense tiles (``edit_tiles``), and only tiles that can contain a match are built. A single edit
falls in one half of a word, so the other half is identical in both words. Words are therefore grouped by each half,
and only the remaining substring is compared. Groups too large for one tile are split recursively in the same way; those
that cannot be split further are divided into blocks and compared pairwise. Each edit is counted once, in the substring
where the two words first differ.

Tasks return a neighbour count and the best neighbour per word, never the individual pairs.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.llm.batches import text_or_empty
from liftledger.llm.edit_tiles import near_counts
from liftledger.llm.workspace import store, workspace
from liftledger.operators.joins import skew_join, union_all
from liftledger.operators.ordered import add_global_row_number

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"
_MAX_TILE_WIDTH = 32
# Grouping keys (the text shared by a group's words) longer than this are replaced by their SHA-256 hash.
_MAX_CONTEXT_LENGTH = 64


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing A to Z.

    Null or empty texts yield no words, long texts are not truncated, and duplicate rows are not deduplicated.
    """
    matches = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{letters}{{{min_length},}}"), 0
    )
    exploded = docs.select("doc_id", F.explode(matches).alias("word"))
    # translate() is slow, so skip it for words with no uppercase characters.
    word = F.col("word")
    lowercased = F.when(F.lower(word) == word, word).otherwise(
        F.translate(word, ascii_uppercase, ascii_lowercase)
    )
    return exploded.withColumn("word", lowercased)


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return the count ``n`` of each distinct ``word`` that meets ``min_length`` and ``min_count``."""
    long_words = occurrences.filter(F.length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_variants(
    counts: DataFrame, ratio: int = 10, block_words: int = 512
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each ``word``, given its count ``n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's ``form`` is its
    most frequent neighbour, with ties broken by code-point order, provided that neighbour is at least ``ratio`` times
    as frequent; otherwise it is null. Its ``root`` is the last word in the chain of forms. ``block_words`` is the
    approximate number of words on each side of a tile and does not affect the result.

    Null words and null or non-positive counts are ignored, and counts for duplicate words are summed. Long words are
    not truncated. Empty input gives an empty result, and other columns are ignored.
    """
    if ratio <= 1 or block_words < 1:
        raise ValueError(
            "a form must be more frequent than its variant, and a block needs at least one word"
        )
    with workspace(counts.sparkSession) as persist_result:
        valid_counts = counts.filter(F.isnotnull("word") & (F.col("n") > 0))
        totals = store(valid_counts.groupBy("word").agg(F.sum("n").alias("n")))
        words = add_global_row_number(totals, [F.desc("n"), "word"], "rank")

        tile_results = _build_tiles(
            _build_candidate_groups(words, block_words)
        ).mapInArrow(near_counts, "rank long, n_near long, nearest long")
        neighbours = tile_results.groupBy("rank").agg(
            F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest")
        )
        neighbours = skew_join(
            neighbours,
            words.selectExpr("rank AS nearest", "word AS form", "n AS form_n"),
            "nearest",
        )
        meets_ratio = F.col("form_n") >= ratio * F.col("n")
        forms = words.join(neighbours, "rank", "left").select(
            "word",
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            *(
                F.when(meets_ratio, F.col(name)).alias(name)
                for name in ("form", "form_n")
            ),
        )
        forms = store(forms)
        with_roots = forms.join(_resolve_roots(forms), "word", "left").withColumn(
            "root", F.coalesce("root", "word")
        )
        return persist_result(
            with_roots.select("word", "form", "root", "n", "n_near", "form_n")
        )


def _build_candidate_groups(words: DataFrame, block_words: int) -> DataFrame:
    """Return the substrings to compare, each with its grouping key ``context`` and its group's number of ``blocks``.

    Each word is emitted twice: once as the shorter or equal-length side of a pair, and once as the longer side.
    ``width`` is the length in code points of the shorter side's substring.
    """
    length = F.length("word")
    pending = words.select(
        "rank",
        F.col("word").alias("piece"),
        F.explode(F.array(length, length - 1)).alias("width"),
    )
    pending = pending.filter(F.col("width") >= 0).selectExpr(
        "*", "concat(width, ':') AS context", "true AS is_last"
    )
    finished = []
    while True:
        substrings = _split_in_half(pending)
        has_shorter = F.bool_or(F.length("piece") == F.col("width"))
        groups = substrings.groupBy("context").agg(
            F.count("*").alias("size"), has_shorter.alias("has_shorter")
        )
        num_blocks = F.ceil(F.col("size") / block_words).alias("blocks")
        groups = groups.filter("size > 1 AND has_shorter").select("context", num_blocks)
        substrings = store(skew_join(substrings, groups, "context", "inner"))
        needs_split = (F.col("width") > _MAX_TILE_WIDTH) | (
            (F.col("blocks") > 1) & (F.col("width") > 1)
        )
        finished.append(substrings.filter(~needs_split))
        pending = substrings.filter(needs_split)
        if pending.isEmpty():
            return union_all(finished)


def _split_in_half(substrings: DataFrame) -> DataFrame:
    """Split each substring into its two halves, appending the opposite half to each one's grouping key."""
    substring = F.col("piece")
    head_width = F.shiftright("width", 1)
    tail_width = F.col("width") - head_width

    def build_half(
        marker: str,
        shared_text: Column,
        remainder: Column,
        width: Column,
        is_last: Column,
    ) -> Column:
        context = F.concat("context", F.lit(marker), shared_text)
        context = F.when(
            F.length(context) > _MAX_CONTEXT_LENGTH, F.sha2(context, 256)
        ).otherwise(context)
        return F.struct(
            context.alias("context"),
            remainder.alias("piece"),
            width.alias("width"),
            is_last.alias("is_last"),
        )

    first_half = build_half(
        "<",
        F.right(substring, tail_width),
        F.left(substring, F.length(substring) - tail_width),
        head_width,
        F.lit(False),
    )
    second_half = build_half(
        ">",
        F.left(substring, head_width),
        F.substr(substring, head_width + 1),
        tail_width,
        F.col("is_last"),
    )
    return substrings.select("rank", F.inline(F.array(first_half, second_half))).filter(
        "width > 0 OR is_last"
    )


def _build_tiles(substrings: DataFrame) -> DataFrame:
    """Return one row per pair of blocks within a group, in the input format of ``near_counts``."""
    replicated = (
        substrings.withColumn("block", F.pmod(F.xxhash64("rank"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
        )
    )
    member = F.struct(
        (F.col("block") != F.col("left")).cast("int").alias("side"), "rank", "piece"
    )
    tiles = replicated.repartition("context", "left", "right").groupBy(
        "context", "left", "right", "width", "is_last"
    )
    tiles = tiles.agg(F.sort_array(F.collect_list(member)).alias("members"))
    return tiles.select(
        "width",
        "is_last",
        (F.col("left") == F.col("right")).alias("diagonal"),
        "members",
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a form, using pointer jumping.

    Few iterations are needed: each one doubles the hops covered, and word counts grow geometrically with each hop.
    """
    links = forms.selectExpr("word", "form AS root").dropna()
    while True:
        joined = store(
            skew_join(
                links, links.selectExpr("word AS root", "root AS further"), "root"
            )
        )
        links = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter(F.isnotnull("further")).isEmpty():
            return links
