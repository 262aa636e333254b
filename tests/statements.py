"""Reference SQL statements for the jobs that define one."""

from importlib import import_module
from importlib.util import find_spec

from featuresweep.cli import discover_jobs
from tests.compare import assert_same_table, run_sql

JOBS = discover_jobs()
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(module := f"{job.__module__}_sql")
    and (statement := getattr(import_module(module), name.upper(), None))
}


def assert_matches_sql(job_name: str, result_df, input_dir: str) -> None:
    """Assert that a job's result matches its reference SQL run on the tables in `input_dir`."""
    assert_same_table(result_df.toArrow(), run_sql(STATEMENTS[job_name], input_dir))
