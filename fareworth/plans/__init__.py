"""Runnable jobs: each function takes (spark, data_dir), reads the booking-app
tables of that folder and returns the job's result as a DataFrame.

Reference SQL for DuckDB, used by the tests, sits beside the jobs as ``*.sql``
files named for what they compute.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB reference query stored next to the jobs as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
