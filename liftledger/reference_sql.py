"""Reference SQL for the jobs' results, in DuckDB's dialect over views named after the tables.

Each query is named after its job and stored in the ``sql`` directory next to it. The queries favour clarity over
scalability, and the tests compare the Spark jobs against them.
"""

from pathlib import Path


def load_reference_sql(package_dir: Path = Path(__file__).parent) -> dict[str, str]:
    """Load the reference queries under a package, keyed by job name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(package_dir.rglob("sql/*.sql"))
    }
