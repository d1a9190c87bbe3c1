"""Column profiling: count, mean, standard deviation, minimum and maximum."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from profilelens.functions.quoting import quote_identifier, sql_string

_METRIC_TYPES = {
    "n_values": "bigint",
    "mean": "double",
    "stddev": "double",
    "min_number": "double",
    "max_number": "double",
    "min_text": "string",
    "max_text": "string",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute one row of summary statistics per column in a single scan.

    Unlike `DataFrame.describe`, numeric results stay numeric, numeric-looking strings stay strings,
    and NaN and infinite values are treated as missing.
    """
    profiles = F.array(*map(_profile_column, df.schema.fields))
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def _profile_column(field: StructField) -> Column:
    column = quote_identifier(field.name)
    if isinstance(field.dataType, NumericType):
        finite = f"if(abs(double({column})) < double('inf'), double({column}), NULL)"
        agg_exprs = {
            "n_values": f"count({finite})",
            "mean": f"avg({finite})",
            "stddev": f"stddev_samp({finite})",
            "min_number": f"min({finite})",
            "max_number": f"max({finite})",
        }
    else:
        agg_exprs = {
            "n_values": f"count({column})",
            "min_text": f"min(string({column}))",
            "max_text": f"max(string({column}))",
        }
    metrics = [
        f"{dtype}({agg_exprs.get(name, 'NULL')}) AS {name}"
        for name, dtype in _METRIC_TYPES.items()
    ]
    return F.expr(
        f"struct({sql_string(field.name)} AS column_name, {', '.join(metrics)})"
    )
