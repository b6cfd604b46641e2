"""Read a warehouse's information schema into DataFrames for the catalog jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.sources.warehouse import Warehouse

_TABLE_FIELDS = ("table_schema", "table_name", "table_type", "description")
_COLUMN_FIELDS = (
    "table_schema",
    "table_name",
    "column_name",
    "ordinal_position",
    "data_type",
    "is_nullable",
    "description",
)


def _build_information_schema_queries(
    table_comment: str = "''",
    column_comment: str = "''",
    data_type: str = "data_type",
    schema: str = "INFORMATION_SCHEMA",
) -> tuple[str, str]:
    return (
        f"""SELECT table_schema, table_name, table_type, {table_comment} AS remark
            FROM {schema}.TABLES""",
        f"""SELECT table_schema, table_name, column_name, ordinal_position, {data_type},
                   is_nullable, {column_comment} AS remark
            FROM {schema}.COLUMNS""",
    )


_POSTGRES_TABLE_OID = "to_regclass(format('%I.%I', table_schema, table_name))"

# (tables query, columns query) for each engine.
CATALOG_QUERIES = {
    "postgres": _build_information_schema_queries(
        f"obj_description({_POSTGRES_TABLE_OID}, 'pg_class')",
        f"col_description({_POSTGRES_TABLE_OID}, ordinal_position)",
        "udt_name",
    ),
    "bigquery": _build_information_schema_queries(
        schema="`region-{region}`.INFORMATION_SCHEMA"
    ),
    "snowflake": _build_information_schema_queries("comment", "comment"),
    "databricks": _build_information_schema_queries(
        "comment", "comment", "full_data_type"
    ),
    "motherduck": _build_information_schema_queries("table_comment", "column_comment"),
    "mysql": _build_information_schema_queries("table_comment", "column_comment"),
    "redshift": _build_information_schema_queries(),
    "clickhouse": (
        "SELECT database, name, engine, comment FROM system.tables",
        """SELECT database, table, name, position, type,
                  if(type LIKE '%Nullable(%', 'YES', 'NO') AS nullable, comment
           FROM system.columns""",
    ),
    "derby": (
        """SELECT schemaname, tablename,
                  TRIM(CASE tabletype WHEN 'V' THEN 'VIEW' ELSE 'BASE TABLE' END) AS kind,
                  '' AS remark
           FROM sys.systables JOIN sys.sysschemas USING (schemaid) WHERE tabletype <> 'S'""",
        """SELECT schemaname, tablename, columnname, columnnumber,
                  CAST(columndatatype AS VARCHAR(128)) AS kind,
                  CASE WHEN CAST(columndatatype AS VARCHAR(128)) LIKE '%NOT NULL'
                       THEN 'NO' ELSE 'YES' END AS nullable,
                  '' AS remark
           FROM sys.systables JOIN sys.sysschemas USING (schemaid)
           JOIN sys.syscolumns ON referenceid = tableid WHERE tabletype <> 'S'""",
    ),
}


def fetch_catalog(
    spark: SparkSession, warehouse: Warehouse, connector_id: str, region: str = "us"
) -> tuple[DataFrame, DataFrame]:
    """Fetch table and column metadata with one query each. `region` applies only to BigQuery."""
    tables_df, columns_df = (
        warehouse.read_query(spark, query.format(region=region))
        .toDF(*fields)
        .select(F.lit(connector_id).alias("connector_id"), *fields)
        for query, fields in zip(
            CATALOG_QUERIES[warehouse.engine_name], (_TABLE_FIELDS, _COLUMN_FIELDS)
        )
    )
    type_conversions = {
        "ordinal_position": F.col("ordinal_position").cast("int"),
        "is_nullable": F.col("is_nullable") == "YES",
    }
    return tables_df, columns_df.withColumns(type_conversions)
