import math

import pytest

from profilelens.jobs.grid_search import run_grid_search
from profilelens.limits import MAX_TRAINING_ROWS
from profilelens.models.training import Learner, TrainingSet
from profilelens.operators.features import Vectorizer
from profilelens.plans.inputs import QueryInputs
from profilelens.plans.labels import account_grouped_split, train_test_split
from tests import plain
from tests.support import assert_rows


@pytest.fixture(scope="module")
def examples(spark, tiny):
    return QueryInputs(spark, tiny).split_examples()


def compute_split_accuracies(rows, predictions):
    correct_by_split = {"train": [], "test": []}
    for row, prediction in zip(rows, predictions):
        correct_by_split[row.side].append(row.gender == prediction)
    return [sum(correct) / len(correct) for correct in correct_by_split.values()]


def test_fit_parallelism_depends_on_capped_training_row_count(
    spark, examples, monkeypatch, setting
):
    n_train = examples.training_set().n_rows
    cores = spark.sparkContext.defaultParallelism
    bytes_per_core = math.ceil(2 * n_train * 3002 * 4 / cores)
    monkeypatch.setattr(
        "profilelens.models.training._MAX_BYTES_PER_CORE", bytes_per_core
    )
    assert examples.fits_at_once == 2
    setting(MAX_TRAINING_ROWS.setting, n_train // 2)
    assert examples.fits_at_once == 4


def check_sweep(result_df, tables, grid, min_accuracy):
    """Check common sweep invariants and return rows sorted by their leading parameter columns."""
    rows = sorted(result_df.collect())
    n_trusted = len(plain.trusted(tables))
    assert [row[: len(grid[0])] for row in rows] == grid
    for row in rows:
        assert row.n_trusted == row.n_train + row.n_test == n_trusted
        assert abs(row.n_train - 0.7 * n_trusted) <= 2 * math.sqrt(n_trusted)
        assert min_accuracy <= row.accuracy <= 0.95
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.accuracy)
    ]
    return rows


def test_resumed_grid_search_reuses_split_and_results(
    spark, tiny, tmp_path, monkeypatch
):
    posts_df = QueryInputs(spark, tiny).trusted()
    vectorizer = Vectorizer.merged([])
    learners = [
        Learner(max_depth=depth, max_bins=bins) for bins in (2, 4) for depth in (1, 3)
    ]
    expected = run_grid_search(
        posts_df, vectorizer, str(tmp_path / "unbroken"), learners
    ).collect()
    original_fit = TrainingSet.fit
    fitted_bins = []
    failing_bins = {4}

    def mock_fit(training_set, learner):
        if learner.max_bins in failing_bins:
            raise InterruptedError
        fitted_bins.append(learner.max_bins)
        return original_fit(training_set, learner)

    monkeypatch.setattr(TrainingSet, "fit", mock_fit)
    job_dir = str(tmp_path / "stopped")
    with pytest.raises(InterruptedError):
        run_grid_search(posts_df, vectorizer, job_dir, learners)
    failing_bins.clear()
    for _ in range(2):
        assert_rows(
            run_grid_search(posts_df.limit(10), vectorizer, job_dir, learners), expected
        )
    assert fitted_bins == [2, 4]
