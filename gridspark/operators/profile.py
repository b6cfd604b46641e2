"""Column metadata and summary statistics for DESCRIBE and SUMMARIZE."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StructField,
    StructType,
)

from gridspark.functions.columns import (
    FLOAT_TYPES,
    NESTED_TYPES,
    column,
    null_if_non_finite,
)
from gridspark.functions.json_text import as_text, to_json

# Cell SQL type names that differ from Spark's.
_TYPE_NAMES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "binary": "BLOB",
    "timestamp_ntz": "TIMESTAMP",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def type_name(dtype: DataType) -> str:
    if isinstance(dtype, ArrayType):
        return f"{type_name(dtype.elementType)}[]"
    if isinstance(dtype, MapType):
        return f"MAP({type_name(dtype.keyType)}, {type_name(dtype.valueType)})"
    if isinstance(dtype, StructType):
        return (
            f"STRUCT({', '.join(f'{f.name} {type_name(f.dataType)}' for f in dtype)})"
        )
    return _TYPE_NAMES.get(dtype.simpleString(), dtype.simpleString().upper())


def describe(df: DataFrame) -> DataFrame:
    """Return one row per column with its name and type, without scanning the data."""
    null_columns = [
        F.lit(None).cast("string").alias(name) for name in ("key", "default", "extra")
    ]
    nullable = F.lit("YES").alias("null")
    rows = [
        F.struct(*_name_and_type_columns(field), nullable, *null_columns)
        for field in df.schema
    ]
    return df.sparkSession.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def summarize(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, using a single scan and fixed-size sketches.

    `min`, `max`, `avg`, `std` and the quartiles are strings; all but `min` and `max` apply only to
    numeric columns. Quartiles ignore non-finite values and have a rank error of at most 0.01%.
    """
    stats_df = df.agg(
        F.count("*").alias("rows"),
        *(
            _build_statistics(field).alias(f"c{index}")
            for index, field in enumerate(df.schema)
        ),
    )
    rows = []
    for index, field in enumerate(df.schema):
        stats, row_count = F.col(f"c{index}"), F.col("rows")
        null_percentage = F.try_divide(
            (row_count - stats["filled"]).cast("decimal(20,0)") * 100, row_count
        )
        rows.append(
            F.struct(
                *_name_and_type_columns(field),
                *(
                    stats[name].alias(name)
                    for name in ("min", "max", "approx_unique", "avg", "std")
                ),
                *(
                    F.get(stats["quartiles"], i).alias(name)
                    for i, name in enumerate(_QUARTILES)
                ),
                row_count.alias("count"),
                null_percentage.cast("decimal(9,2)").alias("null_percentage"),
            )
        )
    return stats_df.select(F.inline(F.array(*rows)))


def _name_and_type_columns(field: StructField) -> list[Column]:
    sql_type = type_name(field.dataType)
    return [
        F.lit(field.name).alias("column_name"),
        F.lit(sql_type).alias("column_type"),
    ]


def _build_statistics(field: StructField) -> Column:
    value, dtype = column(field.name), field.dataType
    if isinstance(dtype, NESTED_TYPES):
        value = to_json(value)
    elif isinstance(dtype, BinaryType):
        value = as_text(value, dtype)
    mean = stddev = quartiles = F.lit(None)
    if isinstance(dtype, NumericType):
        finite_value = (
            null_if_non_finite(value) if isinstance(dtype, FLOAT_TYPES) else value
        )
        mean = F.avg(value.cast("double"))
        stddev = F.stddev_samp(value)
        quartiles = F.approx_percentile(finite_value, list(_QUARTILES.values()))
    sketch = F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
    )
    stats = {"min": F.min(value), "max": F.max(value), "avg": mean, "std": stddev}
    return F.struct(
        *(statistic.cast("string").alias(name) for name, statistic in stats.items()),
        quartiles.cast("array<string>").alias("quartiles"),
        F.hll_sketch_estimate(sketch).alias("approx_unique"),
        F.count(value).alias("filled"),
    )
