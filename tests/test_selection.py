"""Tests for parameter grids, metrics and model selection against hand-computed results."""

from datetime import datetime

import pytest

from featuresweep.operators import grids, metrics, selection
from featuresweep.plans import searches
from featuresweep.sources.tables import create_literal_dataframe
from tests.tables import write_tables

NOW = datetime(2024, 3, 1)


def write_search_tables(path, grid: dict, fits: list[tuple], n_folds: int = 1) -> str:
    """Write one search space and its fit log. Fits are (candidate, fold, holdout size, score)."""
    log = [(fit_id, 1, *fit, 1.0, NOW) for fit_id, fit in enumerate(fits)]
    search_space = (1, "auc", n_folds, NOW, [list(grid.items())])
    return write_tables(path, {"search_spaces": [search_space], "fit_log": log})


def test_stored_and_in_memory_grids_have_same_candidate_order(spark, tmp_path):
    grid = {"b": ["1", "2"], "a": ["x", "y"]}
    expected = ["a=x, b=1", "a=x, b=2", "a=y, b=1", "a=y, b=2"]
    assert [
        grids.format_params(params) for params in grids.expand_grids(grid)
    ] == expected
    candidates_df = searches.param_grid(spark, write_search_tables(tmp_path, grid, []))
    assert [row.params for row in sorted(candidates_df.collect())] == expected


def test_best_candidate_resolves_params_without_expanding_large_grid(spark, tmp_path):
    grid = dict.fromkeys("abcdefghi", list("0123456789"))
    input_dir = write_search_tables(
        tmp_path, grid, [(5, 0, 1, 0.1), (987_654_321, 0, 1, 0.2)]
    )
    best = searches.best_candidate(spark, input_dir).first()
    assert best.params == "a=9, b=8, c=7, d=6, e=5, f=4, g=3, h=2, i=1"


def test_tie_tolerance_is_measured_from_global_best_score(spark):
    mean_scores = {
        0: 1 - 1.5e-9,
        1: 1 - 0.8e-9,
        2: 1 - 0.7e-9,
        5000: 1.0,
        5001: 1.0,
        9000: 0.0,
    }
    rows = [("run", *candidate) for candidate in mean_scores.items()]
    summary_df = create_literal_dataframe(
        spark, rows, "run string, candidate_no int, mean_score double"
    )
    (best,) = selection.select_best_candidates(summary_df, ["run"]).collect()
    assert (best.candidate_no, best.candidates) == (1, 6)


def test_cv_summary_and_report_with_two_folds(spark, tmp_path):
    input_dir = write_search_tables(
        tmp_path, {"depth": ["3"]}, [(0, 0, 3, -1.0), (0, 1, 1, -2.0)], 2
    )
    assert searches.cv_summary(spark, input_dir).first()[2:] == (2, -1.5, 0.5, -1.25)
    for _ in range(2):
        report_df = searches.write_sweep_report(
            spark, input_dir, str(tmp_path / "new" / "folder")
        )
        assert sorted(report_df.collect()) == [
            (1, 0, "metric =  auc"),
            (1, 1, "mean: -1.50000, std: 0.50000, params: {depth=3}"),
        ]


def test_log_loss_clips_zero_probability(spark):
    cases = [("plain", 0.5), ("plain", 0.25), ("plain", 0.8), ("miss", 0.0)]
    rows = [(case, 1, [1 - p, p]) for case, p in cases]
    predictions_df = create_literal_dataframe(
        spark, rows, "kind string, true_class int, probs array<double>"
    )
    scores = dict(metrics.neg_log_loss(predictions_df, ["kind"]).collect())
    assert scores == pytest.approx({"plain": -0.767528, "miss": -34.538776})
