"""A segmented scan that runs sequentially dependent steps in parallel slices.

Steps share key-value state, whose entries are called cells. A component that is too large for one task is
range-partitioned into slices. Each slice runs speculatively from a guessed initial state and reports the values it
read and wrote. An as-of join over the writes reconstructs the state before each slice. Only slices with stale reads
are rerun, until none remain, at which point the result equals that of a serial run.

Where later steps overwrite earlier values, a wrong initial state soon stops mattering, so the scan usually converges
in a few passes. In the worst case each pass finalizes one slice, which is as slow as a serial run but keeps tasks small.
"""

import json
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftledger.limits import SMALL_GROUP_ROWS
from liftledger.operators.joins import union_all
from liftledger.operators.ordered import as_of_join
from liftledger.operators.walks import COMPONENT
from liftledger.sources.scratch import materialize

CELL, VALUE, GUESS = "cell", "value", "guess"
_SLICE_ID = "_slice"
_TRACE_SCHEMA = f"{_SLICE_ID} long, {CELL} string, seen string, left string"
_BATCH_ROWS = 10_000


class StateStore:
    """Key-value store of one slice's JSON state that tracks reads and writes. Unset keys read as None."""

    def __init__(self) -> None:
        self.given, self._seen, self._left = {}, {}, {}

    def __getitem__(self, key: str) -> Any:
        if key in self._left:
            return self._left[key]
        return json.loads(self._seen.setdefault(key, self.given.get(key) or "null"))

    def __setitem__(self, key: str, value: Any) -> None:
        self._left[key] = value

    def trace(self) -> Iterator[dict]:
        for key in self.given.keys() | self._seen.keys() | self._left.keys():
            written_json = (
                json.dumps(self._left[key], sort_keys=True)
                if key in self._left
                else None
            )
            yield {CELL: key, "seen": self._seen.get(key), "left": written_json}


StepFunction = Callable[[dict[str, Any], StateStore], dict[str, Any] | None]


def scan_components(
    steps: DataFrame,
    initial_state: DataFrame | None,
    order: str,
    take: StepFunction,
    schema: str,
    may_be_hot: bool = True,
) -> DataFrame:
    """Apply ``take`` to the steps of each component, as if sequentially, and return the resulting rows.

    Args:
        steps: rows with a component id (``circle``), a unique ``order``, a ``cell`` that the step reads, and a
            ``guess`` of that cell's JSON, or null. The last two are only hints that reduce the number of passes.
            Steps of different components must not share any cell.
        initial_state: the ``circle``, ``cell`` and JSON ``value`` of the cells that are set before the first step.
        take: processes one step. It must depend only on the step and the state, and must not mutate values in place.
    """
    steps = materialize(steps) if may_be_hot else steps
    if initial_state is None:
        initial_state = steps.select(COMPONENT, CELL, F.col(GUESS).alias(VALUE)).limit(
            0
        )
    scan_fn = partial(
        _scan_slices, order=order, take=take, schema=f"{schema}, {_TRACE_SCHEMA}"
    )
    hot_components = _find_hot_components(steps) if may_be_hot else []
    is_hot = F.col(COMPONENT).isin(hot_components)

    small_components = (
        union_all([initial_state, steps])
        .filter(~is_hot)
        .withColumn(_SLICE_ID, F.col(COMPONENT))
    )
    results = [scan_fn(small_components.repartition(_SLICE_ID), traced=False)]
    if hot_components:
        results.append(
            _scan_in_slices(
                steps.filter(is_hot),
                materialize(initial_state.filter(is_hot)),
                order,
                scan_fn,
            )
        )
    return (
        union_all(results)
        .filter(F.isnull(CELL))
        .select(StructType.fromDDL(schema).names)
    )


def _find_hot_components(steps: DataFrame) -> list[int]:
    """Return the ids of skewed components. Each exceeds the average partition size, so there are fewer than partitions."""
    spark = steps.sparkSession
    threshold = max(
        SMALL_GROUP_ROWS.value(spark),
        steps.count() // int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return [
        component_id
        for component_id, _ in steps.groupBy(COMPONENT)
        .count()
        .filter(F.col("count") > threshold)
        .collect()
    ]


def _scan_in_slices(
    steps: DataFrame,
    initial_state: DataFrame,
    order: str,
    scan_fn: Callable[..., DataFrame],
) -> DataFrame:
    n_slices = int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled, so materialize the slice ids before anything depends on them.
    range_partitioned = steps.repartitionByRange(n_slices, COMPONENT, order)
    sliced_steps = materialize(
        range_partitioned.withColumn(_SLICE_ID, F.spark_partition_id().cast("bigint"))
    )
    initial_state = initial_state.select(
        CELL, F.lit(0).cast("bigint").alias(_SLICE_ID), VALUE
    )

    # A cell has at most two rows per slice, so the join key can't be skewed.
    input_state = as_of_join(
        sliced_steps.groupBy(_SLICE_ID, CELL).agg(F.max(GUESS).alias(GUESS)),
        initial_state,
        [CELL],
        _SLICE_ID,
        may_be_hot=False,
    )
    input_state, stale_ids, passes = (
        input_state.withColumn(VALUE, F.coalesce(VALUE, GUESS)),
        set(range(n_slices)),
        [],
    )
    while stale_ids:
        rows = union_all(
            [input_state.select(_SLICE_ID, CELL, VALUE), sliced_steps]
        ).filter(F.col(_SLICE_ID).isin(stale_ids))
        latest_output = scan_fn(
            rows.repartitionById(n_slices, F.col(_SLICE_ID).cast("int")), traced=True
        )
        passes = [
            *(
                (output, valid_ids - stale_ids)
                for output, valid_ids in passes
                if valid_ids - stale_ids
            ),
            (latest_output, stale_ids),
        ]
        results = union_all(
            output.filter(F.col(_SLICE_ID).isin(valid_ids))
            for output, valid_ids in passes
        )

        traces = results.filter(F.isnotnull(CELL))
        writes = traces.select(
            CELL, (F.col(_SLICE_ID) + 1).alias(_SLICE_ID), F.col("left").alias(VALUE)
        ).dropna()
        reads = traces.select(_SLICE_ID, CELL, "seen")
        input_state = materialize(
            as_of_join(
                reads,
                initial_state.unionByName(writes),
                [CELL],
                _SLICE_ID,
                may_be_hot=False,
            )
        )
        stale_reads = input_state.filter(
            F.col("seen") != F.coalesce(VALUE, F.lit("null"))
        )
        stale_ids = {
            slice_id
            for (slice_id,) in stale_reads.select(_SLICE_ID).distinct().collect()
        }
    return results


def _scan_slices(
    rows: DataFrame, order: str, take: StepFunction, schema: str, traced: bool
) -> DataFrame:
    """Process the steps of each slice in order. Input state rows have a null ``order``, so they sort first."""
    # Pickle these modules by value so that executors don't need the package installed.
    for module in (__name__, take.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_slice(slice_rows: Iterator[dict]) -> Iterator[dict]:
        state = StateStore()
        for row in slice_rows:
            if row[order] is None:
                state.given[row[CELL]] = row[VALUE]
            elif result := take(row, state):
                yield result
        if traced:
            yield from state.trace()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(_SLICE_ID),
        )
        results = (
            result | {_SLICE_ID: slice_id}
            for slice_id, slice_rows in slices
            for result in process_slice(slice_rows)
        )
        while batch_rows := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return materialize(
        rows.sortWithinPartitions(_SLICE_ID, order).mapInArrow(
            process_partition, schema
        )
    )
