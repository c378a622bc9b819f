"""Spark configuration that forces small inputs through the code paths used for large or skewed data."""

import re

from liftledger import limits

LARGE_SCALE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    limits.SMALL_GROUP_ROWS.key: "0",
    limits.SALTED_TABLE_BYTES.key: "0",
    limits.FILTERED_TABLE_BYTES.key: "0",
}

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|SinglePartition, REPARTITION"
)
