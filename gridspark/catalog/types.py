"""Map engine-specific type names to semantic types and Spark types."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.columns import first_match, lookup
from gridspark.operators.inference import BOOLEAN, DATE, NUMBER, STRING

COLUMN_KEY = ["connector_id", "table_schema", "table_name", "column_name"]


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


_NUMERIC_TYPE_PATTERN = "int|decimal|numeric|real|double|float"
_NON_NUMERIC_TYPE_RULES = {"date|time": DATE, "bool": BOOLEAN}
_EXACT_TYPE_RULES = {
    _anchor_pattern(
        "number|decimal|numeric|bignumeric|bigdecimal|int|int64|integer|bigint|smallint|tinyint"
        "|byteint|float|float4|float8|float64|double|double precision|real"
    ): NUMBER,
    _anchor_pattern(
        "date|time|datetime|timestamp|timestamp_ltz|timestamp_ntz|timestamp_tz"
    ): DATE,
    _anchor_pattern("bool|boolean"): BOOLEAN,
}

# Maps type name patterns to semantic types for each engine. The first match takes precedence.
SEMANTIC_TYPES = {
    "postgres": {f"{_NUMERIC_TYPE_PATTERN}|serial": NUMBER, **_NON_NUMERIC_TYPE_RULES},
    "motherduck": {_NUMERIC_TYPE_PATTERN: NUMBER, **_NON_NUMERIC_TYPE_RULES},
    "databricks": {
        f"{_NUMERIC_TYPE_PATTERN}|byte|short|long": NUMBER,
        **_NON_NUMERIC_TYPE_RULES,
    },
    "snowflake": _EXACT_TYPE_RULES,
    "bigquery": _EXACT_TYPE_RULES,
    "clickhouse": {
        _anchor_pattern("(?:int|uint|float|decimal)[0-9]*"): NUMBER,
        "date|time": DATE,
        _anchor_pattern("bool|boolean"): BOOLEAN,
    },
}

# Engines that reuse another engine's type rules.
_ENGINE_ALIASES = {"mysql": "postgres", "redshift": "postgres"}

# Engines that return booleans as 0 and 1.
NUMERIC_BOOLEAN_ENGINES = ("clickhouse", "databricks")

# Maps type name patterns to the Spark type used on read, for each engine.
READ_TYPES = {
    "postgres": {
        "json|uuid": "string",
        "bytea|blob": "binary",
        r"(?<!\w)(?:smallint|integer|bigint|int[248]?|(?:small|big)?serial)(?!\w)": "bigint",
        "numeric|decimal|double|real|float": "double",
        "bool": "boolean",
    },
    "databricks": {
        _anchor_pattern("boolean"): "boolean",
        _anchor_pattern("tinyint|byte"): "tinyint",
        _anchor_pattern("smallint|short"): "smallint",
        _anchor_pattern("int|integer"): "int",
        _anchor_pattern("bigint|long"): "bigint",
        _anchor_pattern("float|real|float4"): "float",
        _anchor_pattern("double|float8"): "double",
        _anchor_pattern("date"): "date",
        _anchor_pattern("time"): "time",
        _anchor_pattern("timestamp(?:_ntz|_ltz|_tz)?"): "timestamp",
        _anchor_pattern("binary|varbinary"): "binary",
        r"\A(?:decimal|numeric)": "decimal(38,18)",
        "": "string",
    },
}

_CLICKHOUSE_WRAPPERS = r"(?i)nullable\(|lowcardinality\(|\)"
_SIZED_DECIMAL_PATTERN = r"(?i)\Adecimal\(0*([0-9]+) *, *0*([0-9]+)\)\z"


def semantic_type(engine: Column, type_name: Column) -> Column:
    """Classify a type name as NUMBER, DATE, BOOLEAN or STRING; null if it is null or empty."""
    unwrapped_type = F.regexp_replace(type_name, _CLICKHOUSE_WRAPPERS, "")
    type_names = {
        name: unwrapped_type if name == "clickhouse" else type_name
        for name in SEMANTIC_TYPES
    }
    engine_cases = [
        (engine == name, _match_type_rules(type_names[name], rules))
        for name, rules in SEMANTIC_TYPES.items()
    ]
    return F.when(type_name != "", F.coalesce(first_match(engine_cases), F.lit(STRING)))


def result_type(engine: Column, type_name: Column) -> Column:
    """Classify a query result column as NUMBER, DATE or STRING for charting."""
    base_type = F.regexp_replace(type_name, r"\([\d\s,]*\)", "")
    type_col = semantic_type(
        F.coalesce(lookup(engine, _ENGINE_ALIASES), engine), base_type
    )
    boolean_result_type = F.when(
        engine.isin(*NUMERIC_BOOLEAN_ENGINES), NUMBER
    ).otherwise(STRING)
    return F.coalesce(
        F.replace(type_col, F.lit(BOOLEAN), boolean_result_type), F.lit(STRING)
    )


def read_type(engine: Column, type_name: Column) -> Column:
    """Return the Spark type to read a column as, or null if it should be inferred from the data."""
    source_type = F.coalesce(type_name, F.lit(""))
    is_sized_decimal = (engine == "databricks") & source_type.rlike(
        _SIZED_DECIMAL_PATTERN
    )
    engine_cases = [
        (engine == name, _match_type_rules(source_type, rules))
        for name, rules in READ_TYPES.items()
    ]
    return first_match(
        [
            (
                is_sized_decimal,
                F.regexp_replace(source_type, _SIZED_DECIMAL_PATTERN, "decimal($1,$2)"),
            ),
            *engine_cases,
        ]
    )


def get_jdbc_read_type(engine: str, type_name: str) -> str | None:
    """Return the `read_type` for the unparameterized type name of a JDBC result column."""
    for pattern, dtype in READ_TYPES.get(engine, {}).items():
        if re.search(pattern.replace(r"\z", r"\Z"), type_name, re.IGNORECASE):
            return dtype
    return None


def with_semantic_types(columns_df: DataFrame, connectors_df: DataFrame) -> DataFrame:
    """Return the `semantic_type` of each catalog column from a supported engine."""
    type_col = semantic_type(F.col("engine"), F.col("data_type")).alias("semantic_type")
    return _join_supported_engines(columns_df, connectors_df, SEMANTIC_TYPES).select(
        *COLUMN_KEY, type_col
    )


def with_result_types(columns_df: DataFrame, connectors_df: DataFrame) -> DataFrame:
    """Return the `result_type` of each catalog column from a supported engine."""
    type_col = result_type(F.col("engine"), F.col("data_type")).alias("result_type")
    supported_df = _join_supported_engines(
        columns_df, connectors_df, SEMANTIC_TYPES | _ENGINE_ALIASES
    )
    return supported_df.select(*COLUMN_KEY, type_col)


def with_read_types(columns_df: DataFrame, connectors_df: DataFrame) -> DataFrame:
    """Return the `read_type` of each catalog column whose engine requires one."""
    type_col = read_type(F.col("engine"), F.col("data_type")).alias("read_type")
    return _join_supported_engines(columns_df, connectors_df, READ_TYPES).select(
        *COLUMN_KEY, type_col
    )


def _join_supported_engines(
    columns_df: DataFrame, connectors_df: DataFrame, rules: Mapping
) -> DataFrame:
    engines_df = connectors_df.filter(F.col("engine").isin(*rules)).select(
        "connector_id", "engine"
    )
    return (
        columns_df.select(*COLUMN_KEY, "data_type")
        .join(engines_df, "connector_id")
        .distinct()
    )


def _match_type_rules(type_name: Column, rules: Mapping[str, str]) -> Column:
    return first_match(
        (type_name.rlike(f"(?i){pattern}"), target_type)
        for pattern, target_type in rules.items()
    )
