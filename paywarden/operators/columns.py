"""Column helper that prevents an expensive expression from being evaluated several times per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters can read without re-evaluating its expression.

    Predicate pushdown moves a filter below a projection by inlining each column's expression, so a
    filter on ten parsed fields would parse every row ten times. A generator blocks this pushdown.
    The generator takes a plain column, because column pruning breaks generators that read nested fields.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
