"""Logging of small summary tables for job monitoring."""

import logging

import pandas as pd
from pyspark.sql import DataFrame, Row

log = logging.getLogger(__name__)

_CELL_WIDTH = 24


def log_summary(title: str, summary_df: DataFrame) -> list[Row]:
    """Collect, log and return a summary. Its row count must not grow with the input size."""
    rows = summary_df.collect()
    table = pd.DataFrame(rows, columns=summary_df.columns)
    log.info("%s\n%s", title, table.to_string(index=False, max_colwidth=_CELL_WIDTH))
    return rows
