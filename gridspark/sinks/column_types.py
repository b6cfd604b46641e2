"""Column type mappings used when a save creates a warehouse table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StructType,
    TimeType,
    TimestampNTZType,
    TimestampType,
)

from gridspark.functions.columns import lookup

_INTEGERS = ("int8", "int16", "int32", "int64")
_FLOATS = ("float32", "float64")
_DECIMAL = "decimal(#)"
_OTHER = "other"

_STANDARD = {
    "int8": "SMALLINT",
    "int16": "SMALLINT",
    "int32": "INTEGER",
    "int64": "BIGINT",
    "float32": "REAL",
    "float64": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "datetime": "TIMESTAMP",
    "time": "TIME",
    "binary": "BLOB",
    _DECIMAL: "DECIMAL(#)",
}

# Maps DataFrame types to column types per engine. '#' is a placeholder for precision and scale.
COLUMN_TYPES = {
    "postgres": {
        **_STANDARD,
        "datetime": "TIMESTAMP WITH TIME ZONE",
        "binary": "BYTEA",
        "list": "JSONB",
        "struct": "JSONB",
        _OTHER: "TEXT",
    },
    "bigquery": {
        **dict.fromkeys(_INTEGERS, "INT64"),
        **dict.fromkeys(_FLOATS, "FLOAT64"),
        "boolean": "BOOL",
        "date": "DATE",
        "datetime": "TIMESTAMP",
        _OTHER: "STRING",
    },
    "snowflake": {
        **dict.fromkeys(_INTEGERS, "NUMBER"),
        **dict.fromkeys(_FLOATS, "FLOAT"),
        "boolean": "BOOLEAN",
        "date": "DATE",
        "datetime": "TIMESTAMP",
        _OTHER: "VARCHAR",
    },
    "clickhouse": {
        "int8": "Int16",
        "int16": "Int16",
        "int32": "Int32",
        "int64": "Int64",
        "float32": "Float32",
        "float64": "Float64",
        "boolean": "UInt8",
        "date": "Date",
        "datetime": "DateTime",
        _OTHER: "String",
    },
    "databricks": {
        **dict.fromkeys(_INTEGERS, "BIGINT"),
        **dict.fromkeys(_FLOATS, "DOUBLE"),
        "boolean": "BOOLEAN",
        "date": "DATE",
        "datetime": "TIMESTAMP",
        "time": "TIMESTAMP",
        "binary": "BINARY",
        _DECIMAL: "DECIMAL(38, 18)",
        _OTHER: "STRING",
    },
    "motherduck": {**_STANDARD, _OTHER: "VARCHAR"},
    "mysql": {
        **_STANDARD,
        "datetime": "DATETIME(6)",
        "binary": "LONGBLOB",
        _OTHER: "LONGTEXT",
    },
    "redshift": {**_STANDARD, "binary": "VARBYTE", _OTHER: "VARCHAR(MAX)"},
    "derby": {**_STANDARD, _OTHER: "CLOB"},
}

_FRAME_TYPES = {
    ByteType: "int8",
    ShortType: "int16",
    IntegerType: "int32",
    LongType: "int64",
    FloatType: "float32",
    DoubleType: "float64",
    TimestampType: "datetime",
    TimestampNTZType: "datetime",
    TimeType: "time",
    ArrayType: "list",
    MapType: "struct",
    StructType: "struct",
}


def column_type(engine: str, dtype: DataType) -> str:
    """Map a Spark data type to the engine's column type."""
    type_map = COLUMN_TYPES[engine]
    if isinstance(dtype, DecimalType):
        return type_map.get(_DECIMAL, type_map[_OTHER]).replace(
            "#", f"{dtype.precision},{dtype.scale}"
        )
    return type_map.get(
        _FRAME_TYPES.get(type(dtype), dtype.typeName()), type_map[_OTHER]
    )


def column_type_of(engine: Column, type_name: Column) -> Column:
    """`column_type` for columns of engines and of type names like `int32` or `decimal(9,2)`."""
    flat_type_map = {
        f"{engine_name} {source_type}": target_type
        for engine_name, type_map in COLUMN_TYPES.items()
        for source_type, target_type in type_map.items()
    }
    precision_scale = F.regexp_extract(type_name, r"\Adecimal\(([0-9]+,[0-9]+)\)\z", 1)
    source_type = F.when(precision_scale != "", _DECIMAL).when(
        type_name != _DECIMAL, type_name
    )
    mapped_type = lookup(F.concat(engine, F.lit(" "), source_type), flat_type_map)
    fallback_type = lookup(
        engine,
        {
            engine_name: type_map[_OTHER]
            for engine_name, type_map in COLUMN_TYPES.items()
        },
    )
    return F.coalesce(
        F.replace(mapped_type, F.lit("#"), precision_scale), fallback_type
    )
