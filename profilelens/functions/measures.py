"""Formulas shared by the feature, tree and evaluation operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def inverse_document_frequency(doc_freq: Column, n_docs: Column) -> Column:
    """Compute the smoothed IDF used by Spark ML: ``ln((n_docs + 1) / (doc_freq + 1))``."""
    return F.ln((n_docs + 1) / (doc_freq + 1))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if `denominator` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def to_rounded_percent(fraction: Column) -> Column:
    """Convert a fraction to an integer percentage, rounding half up.

    Rounding to 12 decimals first removes floating-point error: 0.285 * 100 is 28.499999999999996.
    """
    return F.round(F.round(fraction * 100, 12)).cast("int")


def exact_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two counts as decimals, so sums of the products don't overflow or lose precision."""
    left_col, right_col = (
        F.col(col) if isinstance(col, str) else col for col in (left, right)
    )
    return left_col.cast("decimal(18,0)") * right_col.cast("decimal(18,0)")


def gini_gain() -> Column:
    """Compute the decrease in Gini impurity from splitting `n_side` rows off `n_total` rows.

    With s a label's row count on that side and t its total count, each row needs three sums over
    labels: `side_squares` = sum(s * s), `products` = sum(s * t) and `total_squares` = sum(t * t).
    """
    side_squares = F.col("side_squares")
    total_squares = F.col("total_squares")
    other_squares = total_squares - F.col("products") - F.col("products") + side_squares
    n_side = F.col("n_side")
    n_total = F.col("n_total")
    split_score = side_squares.cast("double") / n_side + safe_divide(
        other_squares.cast("double"), n_total - n_side
    )
    return (split_score - total_squares.cast("double") / n_total) / n_total
