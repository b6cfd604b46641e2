"""Infer semantic and filter types for columns, which may differ from their Spark types.

The *semantic type* (NUMBER, DATE, BOOLEAN, STRING) determines how a chart scales a column and is
inferred from all values. The *filter type* (number, date, boolean, string) determines which
operators a table offers and is inferred from the first few values only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from gridspark.functions.columns import TEMPORAL_TYPES, column, first_match, union_all
from gridspark.functions.dates import parse_date_text
from gridspark.functions.numbers import is_number_text

NUMBER = "NUMBER"
DATE = "DATE"
BOOLEAN = "BOOLEAN"
STRING = "STRING"

# A string column supports date filters if any sampled value starts with one of these patterns.
DATE_LIKE_PATTERNS = (
    r"\d{4}-\d{2}-\d{2}",
    r"\d{1,2}/\d{1,2}/\d{4}",
    r"\d{1,2}-\d{1,2}-\d{4}",
    r"[A-Za-z]{3,9} \d{1,2},? \d{4}",
)
DATE_SAMPLE_SIZE = 5


def to_semantic_type(dtype: DataType) -> str:
    """Map a Spark type to a semantic type without inspecting any values."""
    if isinstance(dtype, NumericType):
        return NUMBER
    if isinstance(dtype, TEMPORAL_TYPES):
        return DATE
    return BOOLEAN if isinstance(dtype, BooleanType) else STRING


def profile_text(df: DataFrame, keys: Sequence[str], text: Column) -> DataFrame:
    """Count the non-empty, numeric and date values in each group and infer its `semantic_type`."""
    value_count = F.col("value_count")
    semantic_type = first_match(
        [
            (value_count == 0, STRING),
            (F.col("number_count") == value_count, NUMBER),
            (F.col("date_count") == value_count, DATE),
        ],
        STRING,
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.count_if(text != "").alias("value_count"),
            F.count_if(is_number_text(text)).alias("number_count"),
            F.count(parse_date_text(text)).alias("date_count"),
        )
        .withColumn("semantic_type", semantic_type)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the `profile_text` metrics for every column, keyed by `position` and `column_name`.

    String columns are unpivoted so that the parsing expressions appear only once in the plan.
    Other columns are only counted: their type comes from `to_semantic_type`, or is STRING if they
    are entirely null. Each column is read once.
    """
    dtypes = [field.dataType for field in df.schema]
    string_indices = [
        index for index, dtype in enumerate(dtypes) if isinstance(dtype, StringType)
    ]
    other_indices = [
        index for index in range(len(dtypes)) if index not in string_indices
    ]
    position, profile_dfs = F.col("position"), []
    if string_indices:
        string_values = F.array(
            *(column(df.columns[index]) for index in string_indices)
        )
        unpivoted_df = df.select(F.posexplode(string_values).alias("position", "text"))
        placeholder_df = df.sparkSession.range(
            len(string_indices), numPartitions=1
        ).toDF("position")
        string_profile_df = profile_text(
            union_all([unpivoted_df, placeholder_df]), ["position"], F.col("text")
        )
        profile_dfs.append(
            string_profile_df.withColumn("position", F.lit(string_indices)[position])
        )
    if other_indices:
        counts = F.array(
            *(F.count(column(df.columns[index])) for index in other_indices)
        )
        semantic_type = F.lit(
            [to_semantic_type(dtypes[index]) for index in other_indices]
        )[position]
        counts_df = df.agg(counts.alias("counts")).select(F.posexplode("counts"))
        profile_exprs = {
            "position": F.lit(other_indices)[position],
            "semantic_type": F.when(F.col("value_count") > 0, semantic_type).otherwise(
                STRING
            ),
        }
        profile_dfs.append(
            counts_df.toDF("position", "value_count").withColumns(profile_exprs)
        )
    return union_all(profile_dfs).select(
        F.lit(df.columns)[position].alias("column_name"), "*"
    )


def semantic_schema(df: DataFrame) -> dict[str, str]:
    """Return the semantic type of each column, in column order."""
    if not df.columns:
        return {}
    semantic_types = dict(
        profile_columns(df).select("column_name", "semantic_type").collect()
    )
    return {name: semantic_types[name] for name in df.columns}


def default_measure(schema: Mapping[str, str]) -> str | None:
    """Choose a new chart's measure, preferring numbers, then strings, then dates. IDs rank last."""
    type_priority = (NUMBER, STRING, DATE)
    return min(
        (
            name
            for name, semantic_type in schema.items()
            if semantic_type in type_priority
        ),
        key=lambda name: (
            name.lower().endswith("id"),
            type_priority.index(schema[name]),
        ),
        default=None,
    )


def filter_types(
    df: DataFrame, row_order: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the `column_name` and `filter_type` of each of `columns` (default: all columns).

    Each string column requires a top-k scan of only that column and `row_order`. Without a row
    order, the sample is whichever values the source returns first.
    """
    fields = [df.schema[name] for name in columns or df.columns]
    string_columns = [
        field.name for field in fields if isinstance(field.dataType, StringType)
    ]
    non_string_fields = [field for field in fields if field.name not in string_columns]
    type_dfs = [_infer_text_filter_type(df, name, row_order) for name in string_columns]
    if non_string_fields:
        column_names = F.lit([field.name for field in non_string_fields])
        type_names = F.lit(
            [to_semantic_type(field.dataType).lower() for field in non_string_fields]
        )
        static_types = F.explode(F.map_from_arrays(column_names, type_names)).alias(
            "column_name", "filter_type"
        )
        type_dfs.append(df.sparkSession.range(1, numPartitions=1).select(static_types))
    return union_all(type_dfs)


def find_date_text_columns(
    df: DataFrame, row_order: Sequence[str], columns: Sequence[str]
) -> set[str]:
    """Return the string columns in `columns` whose inferred filter type is date."""
    string_columns = [
        field.name
        for field in df.schema
        if field.name in columns and isinstance(field.dataType, StringType)
    ]
    if not string_columns:
        return set()
    return {
        name
        for name, filter_type in filter_types(df, row_order, string_columns).collect()
        if filter_type == "date"
    }


def _infer_text_filter_type(
    df: DataFrame, column_name: str, row_order: Sequence[str]
) -> DataFrame:
    text = column(column_name)
    non_null_df = df.filter(text.isNotNull())
    if row_order:
        non_null_df = non_null_df.orderBy(*map(column, row_order))
    looks_like_date = F.bool_or(text.rlike(rf"\A(?:{'|'.join(DATE_LIKE_PATTERNS)})"))
    return non_null_df.limit(DATE_SAMPLE_SIZE).agg(
        F.lit(column_name).alias("column_name"),
        F.when(looks_like_date, "date").otherwise("string").alias("filter_type"),
    )
