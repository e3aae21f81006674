"""End-to-end jobs and reports over the tables of one folder.

Every function here takes a SparkSession and the folder holding the tables
(``log_events.parquet`` and friends) plus keyword parameters, and returns a
DataFrame; the few that write output say where.
"""

import os as _os

_HERE = _os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what a job returns, from ``<name>.sql`` beside the jobs.

    The SQL runs over the tables registered as views under their names and
    serves as an independent statement of the job's result in tests.
    """
    with open(_os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
