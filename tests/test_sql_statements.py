"""Tests that each job with a reference SQL statement exactly matches DuckDB's result."""

import pytest

from tests.statements import JOBS, STATEMENTS, assert_matches_sql

# Without a trained model, these jobs return candidates with null scores; their SQL returns no rows.
JOBS_REQUIRING_TRAINING_ROWS = {"block_ablation"}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql(spark, sample_dir, odd_dir, empty_dir, side_by_side, name):
    def check_job(name):
        for input_dir in [sample_dir, odd_dir] + (
            [] if name in JOBS_REQUIRING_TRAINING_ROWS else [empty_dir]
        ):
            assert_matches_sql(name, JOBS[name](spark, input_dir), input_dir)

    side_by_side(check_job)


@pytest.mark.parametrize(
    "name",
    [
        "bayes_refit_predict",
        "best_by_metric",
        "design_matrix",
        "extend_app_vocabulary",
        "fold_auc",
        "stratified_folds",
        "write_sweep_report",
    ],
)
def test_job_matches_sql_with_large_table_plans(
    spark, odd_dir, as_if_large, side_by_side, name
):
    side_by_side(
        lambda name: assert_matches_sql(name, JOBS[name](spark, odd_dir), odd_dir)
    )
