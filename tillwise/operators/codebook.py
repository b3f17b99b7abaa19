"""Label encoding for string columns. The mapping is stored as a table because store cardinality is unbounded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwise.operators.ordering import with_preceding_totals
from tillwise.session import stored

SCHEMA = "column_name string, label string, code int"
UNSEEN_CODE = -1


def fit_codebook(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each column's distinct non-null values in code point order, using a single scan."""
    labels = df.unpivot([], list(columns), "column_name", "label").dropna().distinct()
    indexed_labels = with_preceding_totals(
        labels, ["label"], ["column_name"], sums={"code": lit(1)}
    )
    return stored(
        indexed_labels.withColumn("code", col("code").cast("int")), "codebook"
    )


def encode(
    df: DataFrame, codebook: DataFrame, code_columns: Mapping[str, str]
) -> DataFrame:
    """Add an encoded column for each ``input_col: output_col`` pair. Null and unseen values get ``UNSEEN_CODE``."""
    for input_col, output_col in code_columns.items():
        codes = codebook.filter(col("column_name") == input_col)
        df = df.join(
            codes.select(col("label").alias(input_col), col("code").alias(output_col)),
            input_col,
            "left",
        )
    return df.fillna(UNSEEN_CODE, list(code_columns.values()))
