import math
from collections import Counter

import pytest

from profilelens.jobs import experiments
from profilelens.models.classifier import Classifier
from profilelens.models.training import FINAL_TREE, Learner
from profilelens.operators.features import Vectorizer
from profilelens.plans import export
from profilelens.plans.inputs import QueryInputs
from tests import plain
from tests.support import assert_rows, select_columns, write_tables


def accuracy(rows, split, prediction_col="predicted_gender"):
    matches = [row[prediction_col] == row.gender for row in rows if row.side == split]
    return sum(matches) / len(matches)


def check_predictions(rows, tables, *prediction_cols):
    trusted_rows = select_columns(plain.trusted(tables), "unit_id", "gender")
    assert sorted(select_columns(rows, "unit_id", "gender")) == sorted(trusted_rows)
    train_labels = {row.gender for row in rows if row.side == "train"}
    assert {row[column] for row in rows for column in prediction_cols} <= train_labels


@pytest.mark.parametrize("learner", [FINAL_TREE, Learner(n_trees=4)])
def test_classifier_save_and_load_preserves_predictions(
    spark, awkward, tmp_path, learner
):
    inputs = QueryInputs(spark, awkward)
    model_dir = str(tmp_path)
    vectorizer = Vectorizer.per_field(
        inputs.stop_words(), stem_first=True, drop_empty=True
    )
    classifier = Classifier.train(inputs.trusted(), vectorizer, learner)
    assert not Classifier.is_saved(spark, model_dir)
    classifier.save(spark, model_dir)
    expected = classifier.predict(inputs.feed("text"), ["post_id"]).collect()
    assert_rows(
        Classifier.load(spark, model_dir).predict(inputs.feed("text"), ["post_id"]),
        expected,
    )
    with pytest.raises(FileExistsError):
        classifier.save(spark, model_dir)


def test_merged_text_sweep_job(spark, sample):
    rows = export.merged_text_sweep_job(spark, sample).collect()
    forest_configs = [("forest", n_trees, 5) for n_trees in range(10, 101, 10)]
    assert sorted(row[:3] for row in rows) == forest_configs + [
        ("tree", 1, d) for d in range(5, 31, 5)
    ]
    records = plain.export(sample)
    n_trusted = sum(map(plain.is_trusted, records))
    for row in rows:
        assert (row.n_read, row.n_trusted) == (len(records), n_trusted)
        assert row.n_train + row.n_test == n_trusted
        assert 0.43 <= row.accuracy == row.weighted_recall <= 0.85
        assert row.test_error == pytest.approx(1 - row.accuracy)
        assert row.accuracy_pct == math.floor(100 * row.accuracy + 0.5)


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_field_features_training_job(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = export.field_features_training_job(spark, tables).collect()
    label_counts = Counter(
        row["gender"] for row in plain.export(tables, True) if plain.is_trusted(row)
    )
    assert {row.n_trusted for row in rows} == {label_counts.total()}
    for model, min_accuracy in (("tree", 0.55), ("forest", 0.7)):
        cells = [row for row in rows if row.model == model]
        assert (
            sum((Counter({row.actual: row.n_rows}) for row in cells), Counter())
            == label_counts
        )
        test_cells = [row for row in cells if row.side == "test"]
        n_correct = sum(row.n_rows for row in test_cells if row.actual == row.predicted)
        assert {row.accuracy for row in test_cells} == {
            n_correct / sum(row.n_rows for row in test_cells)
        }
        assert folder == "awkward" or min_accuracy <= test_cells[0].accuracy < 0.95


def test_duplicate_records_are_split_independently(spark, tmp_path):
    record = {"file_name": "a", "raw_record": ",,male,1,a profile,,,,,,,a post"}
    tables = write_tables(
        tmp_path, export_records=[{**record, "record_id": n} for n in range(900)]
    )
    metrics = export.merged_text_sweep_job(spark, tables).first()
    assert metrics.n_trusted == 900 and abs(metrics.n_train - 630) <= 60


def test_export_jobs_are_independent_of_partitioning(spark, tiny, setting):
    path = QueryInputs(spark, tiny).csv_export()
    tree = Learner()
    forest = Learner(n_trees=3)

    def run_jobs():
        sweep_df = experiments.sweep_merged_text(spark, path, [], [forest])
        return sweep_df, experiments.train_on_fields(spark, path, [], tree, forest)

    baseline = [result_df.collect() for result_df in run_jobs()]
    setting("spark.sql.files.openCostInBytes", "1")
    setting("spark.sql.files.minPartitionNum", "13")
    setting("spark.sql.shuffle.partitions", "3")
    for result_df, expected in zip(run_jobs(), baseline):
        assert_rows(result_df, expected)
