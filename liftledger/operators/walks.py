"""Sequential processing of dependent steps, parallelized across independent connected components.

This is a last resort for cases that joins and window functions can't resolve. Steps stream through a task in order,
so it holds the state of only one component at a time.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftledger.operators.components import connected_components
from liftledger.operators.joins import skew_join
from liftledger.sources.scratch import materialize

COMPONENT = "circle"
_BATCH_ROWS = 10_000

StepIterator = Iterator[dict[str, Any]]


def spoke_node_id(*cols: Column | str) -> Column:
    """Hash columns to a non-negative node id. A collision only merges two components and doesn't affect results."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 1)


def hub_node_id(*cols: Column | str) -> Column:
    """Like ``spoke_node_id``, for keys that many steps contend for. Hub ids are lower, so star graphs need no passes."""
    return F.bitwise_not(spoke_node_id(*cols))


def assign_components(steps: DataFrame, node: Column, edges: DataFrame) -> DataFrame:
    """Add ``circle``, the connected component of each step's node in ``edges``, a two-column edge list."""
    with_roots = skew_join(
        steps.withColumn("node", node), connected_components(edges), "node"
    )
    return with_roots.withColumn(COMPONENT, F.coalesce("root", "node")).drop(
        "node", "root"
    )


def process_components(
    steps: DataFrame,
    order: Sequence[str],
    process_fn: Callable[..., StepIterator],
    schema: str,
    **kwargs: Any,
) -> DataFrame:
    """Apply ``process_fn`` to the ordered steps of each component and return the rows it yields."""
    # Pickle the function's module by value so that executors don't need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[process_fn.__module__])
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        components = groupby(
            (step for batch in batches for step in batch.to_pylist()),
            itemgetter(COMPONENT),
        )
        results = (
            result
            for _, component_steps in components
            for result in process_fn(component_steps, **kwargs)
        )
        while batch_rows := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return materialize(
        steps.repartition(COMPONENT)
        .sortWithinPartitions(COMPONENT, *order)
        .mapInArrow(process_partition, schema)
    )
