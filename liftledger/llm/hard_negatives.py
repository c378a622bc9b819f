"""Mine hard negatives for contrastive training: rows with a different label that score just below an anchor's positive.

Rows are materialized once with their one-bit codes (``bit_codes``). Anchors and rows are both partitioned into blocks,
and each task processes one block of each, so neither side is collected or broadcast. Within a task, popcounts give
score bounds for every pair. The top few estimates are scored exactly to set a threshold, then only the rows whose
bounds reach it. Final scores are integer inner products, so the result is exact.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from liftledger.llm.batches import concat_ranges
from liftledger.llm.bit_codes import (
    BitCodes,
    encode,
    estimate_inner_products,
    compute_error_bounds,
    random_rotation,
)
from liftledger.llm.workspace import store, workspace
from liftledger.operators.joins import skew_join

_QUANTIZED_SCHEMA = "vec_id long, label long, is_anchor boolean, vector array<int>, bits array<long>, alignments array<float>"
# Exclusive bound on the absolute score, so that any score multiplied by 100 still fits in 64 bits.
_SCORE_BOUND = 2**55
_ANCHOR_LAYERS = 6
# Number of candidates per requested result that are scored exactly to set the pruning threshold.
_SEEDS_PER_RESULT = 3
_MAX_PAIRS_PER_BATCH = 2**17


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percents: tuple[int, int] = (30, 90),
    scale: int = 256,
    layers: int = 4,
    block_rows: int = 8192,
) -> DataFrame:
    """For each anchor and each of its top same-label rows, find the top rows of other labels in a lower score band.

    ``rows`` has an integer ``vec_id`` and ``label``, and an ``embedding``. Each component x is quantized to
    floor(scale * x), and the score is the inner product with the anchor. Rows rank by descending score, then ascending
    id. A negative's score must lie within the ``percents`` range of the positive's score, so a positive scoring below
    zero has no negatives. Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id`` and both scores.
    Neither the number of code ``layers`` nor ``block_rows`` affects the result.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Duplicate ids keep the row
    with the greatest label and vector. Shorter vectors, including empty ones, are zero-padded. Empty input gives empty
    output. Other columns are used only by ``is_anchor``. A vector whose norm could overflow the scores raises an error.
    """
    if (
        min(positives, negatives, layers, block_rows) < 1
        or not 0 <= percents[0] <= percents[1] <= 100
    ):
        raise ValueError(
            "all counts must be positive, and the percents must rise from 0 to 100 at most"
        )
    with workspace(rows.sparkSession) as persist_result:
        valid_df = _filter_valid_rows(rows, is_anchor)
        rotation = random_rotation(
            valid_df.agg(F.max(F.size("embedding"))).first()[0] or 1
        )
        quantize = partial(_quantize_batches, turn=rotation, scale=scale, layers=layers)
        quantized_df = store(
            valid_df.mapInArrow(quantize, f"{_QUANTIZED_SCHEMA}, residual double")
        )
        anchors = store(
            quantized_df.filter("is_anchor").select("vec_id", "label", "vector")
        )
        search = partial(
            _search_top_k, rows=quantized_df, turn=rotation, block_rows=block_rows
        )

        full_range = F.array(
            _score_band(F.col("vec_id"), F.lit(-_SCORE_BOUND), F.lit(_SCORE_BOUND))
        )
        positives_df = search(
            anchors.withColumn("bands", full_range), same_label=True, count=positives
        )
        positives_df = store(
            positives_df.selectExpr(
                "anchor_id", "row_id AS positive_id", "score AS positive_score"
            )
        )

        scaled_low, scaled_high = (
            F.col("positive_score") * percent for percent in percents
        )
        band = _score_band(
            F.col("positive_id"),
            -_floor_div_100(-scaled_low),
            _floor_div_100(scaled_high),
        )
        bands = positives_df.groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.collect_list(band).alias("bands")
        )
        negatives_df = search(
            anchors.join(bands, "vec_id"), same_label=False, count=negatives
        )
        negatives_df = negatives_df.withColumnsRenamed(
            {"band": "positive_id", "row_id": "negative_id", "score": "negative_score"}
        )
        triplets = negatives_df.join(positives_df, ["anchor_id", "positive_id"])
        return persist_result(
            triplets.select(
                *positives_df.columns[:2],
                "rank",
                "negative_id",
                "positive_score",
                "negative_score",
            )
        )


def _filter_valid_rows(rows: DataFrame, is_anchor: Column) -> DataFrame:
    column_types = {"vec_id": "long", "label": "long", "embedding": "array<double>"}
    rows = rows.select(
        *(F.col(name).cast(data_type) for name, data_type in column_types.items()),
        is_anchor.alias("is_anchor"),
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null, so both are filtered out.
    rows = rows.dropna(subset=list(column_types)).filter(
        F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    )
    if rows.groupBy("vec_id").count().filter(F.col("count") > 1).isEmpty():
        return rows
    deduplicated_df = rows.groupBy("vec_id").agg(
        F.max(F.struct("label", "embedding", "is_anchor")).alias("row")
    )
    return deduplicated_df.select("vec_id", "row.*")


def _quantize_batches(
    batches: Iterator[pa.RecordBatch], turn: np.ndarray, scale: int, layers: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sizes = pc.list_value_length(batch["embedding"]).to_numpy()
        vectors = np.zeros((len(batch), len(turn)))
        vectors[np.arange(len(turn)) < sizes[:, None]] = np.floor(
            scale * batch["embedding"].flatten().to_numpy()
        )
        if np.square(vectors).sum(axis=1).max() >= _SCORE_BOUND:
            raise ValueError(
                "a vector is too long for exact scores; choose a smaller scale"
            )
        bits, alignments, residual = encode(vectors @ turn, layers)
        matrices = {
            "vector": vectors.astype(np.int32),
            "bits": bits.view(np.int64),
            "alignments": alignments,
        }
        quantized = batch.drop_columns("embedding")
        for name, matrix in matrices.items():
            offsets = np.arange(0, matrix.size + 1, matrix[0].size, dtype=np.int32)
            quantized = quantized.append_column(
                name, pa.ListArray.from_arrays(offsets, matrix.ravel())
            )
        yield quantized.append_column("residual", pa.array(residual))


def _score_band(band_id: Column, low: Column, high: Column) -> Column:
    """Build a struct for an inclusive score range in which to search for an anchor's top rows."""
    return F.struct(band_id.alias("band"), low.alias("low"), high.alias("high"))


def _floor_div_100(value: Column) -> Column:
    """Floor-divide by 100 using integer arithmetic only."""
    return F.call_function("div", value - F.pmod(value, F.lit(100)), F.lit(100))


def _search_top_k(
    anchors: DataFrame,
    rows: DataFrame,
    turn: np.ndarray,
    block_rows: int,
    same_label: bool,
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows per anchor and band, from its own label if ``same_label``, else from all others."""
    scope = F.col("label") if same_label else F.lit(0).cast("long")
    rows = rows.withColumn("scope", scope)
    block_counts = rows.groupBy("scope").agg(
        F.ceil(F.count_if("is_anchor") / block_rows).alias("anchor_blocks"),
        F.ceil(F.count("*") / block_rows).alias("row_blocks"),
    )
    block_counts = store(block_counts)

    def group_by_tile(
        df: DataFrame, hash_column: str, explode_column: str
    ) -> GroupedData:
        if same_label:
            tiles = skew_join(df, block_counts, "scope", "inner")
        else:
            totals = block_counts.first() or dict.fromkeys(block_counts.columns, 0)
            tiles = df.withColumns(
                {name: F.lit(totals[name]) for name in block_counts.columns[1:]}
            )
        tiles = tiles.filter(F.col("anchor_blocks") > 0)
        tiles = tiles.withColumn(
            hash_column, F.pmod(F.xxhash64("vec_id"), F.col(f"{hash_column}s"))
        )
        tiles = tiles.withColumn(
            explode_column,
            F.explode(
                F.sequence(F.lit(0).cast("long"), F.col(f"{explode_column}s") - 1)
            ),
        )
        return tiles.drop("anchor_blocks", "row_blocks").groupBy(
            "scope", "anchor_block", "row_block"
        )

    def search_tile(tile_anchors: pa.Table, tile_rows: pa.Table) -> pa.Table:
        return _search_tile(tile_anchors, tile_rows, turn, same_label, count)

    tiles = group_by_tile(
        anchors.withColumn("scope", scope), "anchor_block", "row_block"
    )
    tiles = tiles.cogroup(group_by_tile(rows, "row_block", "anchor_block"))
    candidates = tiles.applyInArrow(
        search_tile, "anchor_id long, band long, row_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "row_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= count)


class VectorBlock(NamedTuple):
    """A block of vectors within one task, with their ids, labels, norms and bit codes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    codes: BitCodes


def _column_to_matrix(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy().reshape(len(table), -1)


def _build_block(table: pa.Table, codes: BitCodes) -> VectorBlock:
    vectors = _column_to_matrix(table, "vector").astype(np.int64)
    return VectorBlock(
        table["vec_id"].to_numpy(),
        table["label"].to_numpy(),
        vectors,
        np.linalg.norm(vectors, axis=1),
        codes,
    )


def _search_tile(
    anchors: pa.Table, rows: pa.Table, turn: np.ndarray, same_label: bool, count: int
) -> pa.Table:
    results = [np.zeros((4, 0), np.int64)]
    if len(rows):
        alignments = _column_to_matrix(rows, "alignments")
        bits = (
            _column_to_matrix(rows, "bits")
            .view(np.uint64)
            .reshape(*alignments.shape, -1)
        )
        candidates = _build_block(
            rows, BitCodes(bits, alignments, rows["residual"].to_numpy())
        )
        batch_size = max(1, _MAX_PAIRS_PER_BATCH // len(rows))
        for batch in (
            anchors.slice(start, batch_size)
            for start in range(0, len(anchors), batch_size)
        ):
            queries = _build_block(
                batch,
                encode(
                    _column_to_matrix(batch, "vector") @ turn,
                    _ANCHOR_LAYERS,
                    halving=True,
                ),
            )
            results += _select_top_rows(
                queries, batch["bands"].to_pylist(), candidates, same_label, count
            )
    return pa.table(list(np.hstack(results)), ["anchor_id", "band", "row_id", "score"])


def _select_top_rows(
    anchors: VectorBlock, bands: list, rows: VectorBlock, same_label: bool, count: int
) -> Iterator[np.ndarray]:
    estimates = estimate_inner_products(anchors.codes, rows.codes)
    error_bounds = compute_error_bounds(
        anchors.codes, anchors.lengths, rows.codes, rows.lengths
    )
    for anchor_idx, (anchor_id, vector) in enumerate(
        zip(anchors.ids, anchors.vectors, strict=True)
    ):
        band_ids, lows, highs = np.array(
            [list(band.values()) for band in bands[anchor_idx]]
        ).T
        eligible = np.flatnonzero(
            ((rows.labels == anchors.labels[anchor_idx]) == same_label)
            & (rows.ids != anchor_id)
        )
        score_fn = partial(_compute_exact_scores, rows.vectors, eligible, vector)
        candidates = prune_candidates(
            estimates[anchor_idx, eligible],
            error_bounds[anchor_idx, eligible],
            lows,
            highs,
            count,
            score_fn,
        )
        ids = rows.ids[eligible[candidates]]
        scores = score_fn(candidates)
        order = np.lexsort((ids, -scores))
        # In descending score order each band is a contiguous range; take up to ``count`` rows from its start.
        negated_scores = -scores[order]
        starts = np.searchsorted(negated_scores, -highs)
        sizes = (np.searchsorted(negated_scores, -lows, "right") - starts).clip(
            0, count
        )
        top_indices = order[concat_ranges(starts, sizes)]
        yield np.stack(
            [
                np.full(len(top_indices), anchor_id),
                np.repeat(band_ids, sizes),
                ids[top_indices],
                scores[top_indices],
            ]
        )


def _compute_exact_scores(
    vectors: np.ndarray, eligible: np.ndarray, anchor: np.ndarray, chosen: np.ndarray
) -> np.ndarray:
    return vectors[eligible[chosen]] @ anchor


def prune_candidates(
    estimates: np.ndarray,
    error_bounds: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    count: int,
    score_fn: Callable,
) -> np.ndarray:
    """Return the indices of rows whose score bounds could place them in the top ``count`` of any band.

    Rows whose estimates lie just below a band's upper limit are scored first with ``score_fn``. If ``count`` of those
    exact scores fall within the band, all lower-scoring rows can be pruned for that band.
    """
    order = np.argsort(estimates)
    ends = np.searchsorted(estimates[order], highs, "right")
    sizes = np.minimum(ends, _SEEDS_PER_RESULT * count)
    seed_scores = np.sort(
        score_fn(np.unique(order[concat_ranges(ends - sizes, sizes)]))
    )
    thresholds = np.append(np.full(count, -_SCORE_BOUND), seed_scores)[
        np.searchsorted(seed_scores, highs, "right")
    ]
    thresholds = np.maximum(thresholds, lows)[:, None]
    is_valid_band = (lows <= highs)[:, None]
    return np.flatnonzero(
        (
            is_valid_band
            & (estimates + error_bounds >= thresholds)
            & (estimates - error_bounds <= highs[:, None])
        ).any(axis=0)
    )
