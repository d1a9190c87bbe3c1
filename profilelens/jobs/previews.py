"""Preview the same sample of posts at each pipeline stage, from trusted rows to features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelens.functions.vectors import vector_entries
from profilelens.operators.features import Vectorizer
from profilelens.operators.labels import encode_labels, index_labels

# Maps each cleaned preview column to its source text field.
_CLEANED_COLUMN_FIELDS = {
    "clean_text": "text",
    "clean_description": "description",
    "emoticon": "emoticon",
    "merged_text": "merged",
}
STAGE_COLUMNS = {
    "trusted": (
        "gender",
        "gender_confidence",
        "text",
        "retweet_count",
        "link_color",
        "sidebar_color",
        "description",
        "fav_number",
        "name",
    ),
    "labelled": ("label",),
    "cleaned": tuple(_CLEANED_COLUMN_FIELDS),
    "features": ("slots",),
}


def preview_stages(
    posts_df: DataFrame,
    stop_words: Sequence[str],
    n_rows: int = 20,
    max_width: int = 20,
) -> DataFrame:
    """Return the `shown` value per `stage` and `column_name` for the lowest-id trusted posts.

    The label index and document frequencies are fitted on all `n_trusted` posts. Values longer
    than `max_width` characters are truncated to that length, including a trailing "...".
    """
    vectorizer = Vectorizer.per_field(stop_words)
    featurizer = vectorizer.fit_idf(vectorizer.count(posts_df))
    sample_df = encode_labels(
        posts_df.orderBy("unit_id").limit(n_rows), index_labels(posts_df)
    )
    nonzero_entries = F.filter(
        vector_entries(F.col("features")), lambda entry: entry["value"] != 0
    )
    derived_columns = {
        name: vectorizer.recipe.cleaned(field)
        for name, field in _CLEANED_COLUMN_FIELDS.items()
    }
    derived_columns["slots"] = F.array_join(
        nonzero_entries["slot"].cast("array<string>"), ","
    )
    cells = [
        F.struct(F.lit(stage), F.lit(name), F.col(name).cast("string").alias("value"))
        for stage, column_names in STAGE_COLUMNS.items()
        for name in column_names
    ]
    truncated = F.concat(F.substring("value", 1, max_width - 3), F.lit("..."))
    return (
        featurizer.transform(sample_df, sample_df.columns)
        .withColumns(derived_columns)
        .select(
            "unit_id", F.inline(F.array(*cells)).alias("stage", "column_name", "value")
        )
        .select(
            "stage",
            "unit_id",
            "column_name",
            F.when(F.length("value") > max_width, truncated)
            .otherwise(F.col("value"))
            .alias("shown"),
            F.lit(featurizer.n_docs).cast("bigint").alias("n_trusted"),
        )
    )


def print_previews(previews_df: DataFrame) -> None:
    """Print one table per stage, with a row per post."""
    previews_pdf = previews_df.toPandas()
    for stage, column_names in STAGE_COLUMNS.items():
        stage_pdf = previews_pdf[previews_pdf.stage == stage]
        pivoted_pdf = stage_pdf.pivot(
            index="unit_id", columns="column_name", values="shown"
        )
        print(f"{stage}\n{pivoted_pdf.reindex(columns=column_names).to_string()}\n")
