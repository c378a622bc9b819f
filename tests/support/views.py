"""Query the three views using their reference SQL."""

from liftledger.reference_sql import load_reference_sql
from tests.support.compare import run_sql


def query_view_rows(view_name, data_dir):
    return run_sql(load_reference_sql()[view_name], data_dir).to_pylist()
