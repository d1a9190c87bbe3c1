import numpy as np
import pytest
from profilelens.operators.evaluation import threshold_curves
from profilelens.operators.terms import MERGED_FIELD, SEPARATE_FIELDS
from profilelens.plans.features import stage_previews
from profilelens.sources.tables import create_small_dataframe
from tests import plain
from tests.support import assert_rows


def test_previews_show_first_posts_after_each_stage(spark, tables, capsys):
    posts = sorted(plain.trusted(tables), key=lambda post: post["unit_id"])
    expected = []
    genders = [post["gender"] for post in posts]
    label_order = sorted(
        set(genders), key=lambda gender: (-genders.count(gender), gender)
    )
    cleaned_columns = ("clean_text", "clean_description", "emoticon", "merged_text")
    for post, features in zip(
        posts[:20], plain.features(posts, plain.load_stop_words(tables))
    ):
        texts = [
            plain.cleaned(post, field) for field in (*SEPARATE_FIELDS, MERGED_FIELD)
        ]
        trusted_columns = post.keys() - {"unit_id", "golden", "gender_gold"}
        stages = {
            "trusted": {name: post[name] for name in trusted_columns},
            "labelled": {"label": label_order.index(post["gender"])},
            "cleaned": dict(zip(cleaned_columns, texts)),
            "features": {"slots": ",".join(map(str, sorted(features)))},
        }
        for stage, values in stages.items():
            for name, value in values.items():
                preview = str(value) if len(str(value)) <= 20 else value[:17] + "..."
                preview = None if value is None else preview
                expected.append((stage, post["unit_id"], name, preview, len(posts)))
    assert_rows(stage_previews(spark, tables, show=True), expected)
    assert "clean_description" in capsys.readouterr().out


def test_threshold_curves_count_ties_as_half_and_skip_absent_labels(spark):
    label_scores = [("a", 0.9), ("a", 0.5000001), ("b", 0.5), ("b", 0.1), ("b", 0.1)]
    rows = [
        (gender, candidate, score)
        for gender, score in label_scores
        for candidate in "ac"
    ]
    scores_df = create_small_dataframe(
        spark, rows, "gender string, candidate string, probability double"
    )
    expected = [
        (0.9, 1, 0, 2, 3, 1.0, 0.5),
        (0.5, 2, 1, 2, 3, 2 / 3, 1.0),
        (0.1, 2, 3, 2, 3, 0.4, 1.0),
    ]
    assert_rows(threshold_curves(scores_df), [("a", *row, 5.5 / 6) for row in expected])
