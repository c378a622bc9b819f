"""Corpus preparation for language model training: deduplication, filtering, tokenization and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. They select only the columns they
need, so extra columns never cause name collisions. Null text is treated as empty, and empty input produces empty
output.

Per-document operators return one row per input row, even if its ``doc_id`` is null or duplicated.
Cross-document operators require unique ids, so they first apply ``corpus.deduplicate_by_id``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
