"""Resumable grid search over tree hyperparameters that persists completed results."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from profilelens.models.families import SCORE_SCHEMA, group_families, score_family
from profilelens.models.training import (
    EXAMPLE_KEYS,
    HYPERPARAMETER_NAMES,
    Examples,
    Learner,
)
from profilelens.models.tuning import mark_best, run_trials
from profilelens.operators.features import Vectorizer
from profilelens.operators.splits import assign_train_test_split
from profilelens.sources.parts import PartTable

DEPTH_BINS_GRID = tuple(
    Learner(max_depth=depth, max_bins=bins)
    for depth in (4, 8, 12)
    for bins in (2, 4, 6, 8)
)


def run_grid_search(
    posts_df: DataFrame,
    vectorizer: Vectorizer,
    state_dir: str,
    learners: Sequence[Learner] = DEPTH_BINS_GRID,
) -> DataFrame:
    """Evaluate the learners that have no result in `state_dir` and return all stored results.

    The first run persists each post's train/test split and term counts, so results stay comparable
    even if the posts change before the search resumes. Each result is written as it completes.
    """
    spark = posts_df.sparkSession
    results_table = PartTable(spark, f"{state_dir}/results", SCORE_SCHEMA)
    completed = {
        Learner(*params)
        for params in results_table.read().select(*HYPERPARAMETER_NAMES).collect()
    }
    pending = [learner for learner in learners if learner not in completed]
    if pending:
        term_counts_df = vectorizer.count(
            assign_train_test_split(posts_df), EXAMPLE_KEYS
        )
        examples_table = PartTable(
            spark, f"{state_dir}/examples", term_counts_df.schema
        )
        examples_table.add("counted", term_counts_df)
        examples = Examples.from_counts(examples_table.read(), vectorizer)
        training_set = examples.training_set()

        def evaluate_and_save(family: Sequence[Learner]) -> None:
            results_table.add(
                uuid.uuid4().hex, score_family(training_set, examples.rows, family)
            )

        run_trials(examples, evaluate_and_save, group_families(pending))
    return mark_best(results_table.read(), HYPERPARAMETER_NAMES)
