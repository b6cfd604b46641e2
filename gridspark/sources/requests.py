"""Prepare cell requests in bulk from their JSON payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.columns import prevent_inlining, first_match, null_if_empty
from gridspark.functions.json_text import parse_nested_object, parse_object
from gridspark.functions.paths import strip_trailing_slashes
from gridspark.functions.templates import render_template_column
from gridspark.operators.joins import join_lookup
from gridspark.sources.datasource import DATABASE_TABLE, FILE, FRAME

MAX_PREVIEW_BYTES = 100 * 1024 * 1024


def prepare_queries(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Derive `rendered_sql` and `cache_key` from `datasource`, `query_text` and `variables`.

    The cache key matches `cache.cache_key` and is empty for DataFrame sources, which are never
    cached. A request without a valid datasource gets an error code in `problem` instead.
    """
    source = F.col("source")
    error_code = first_match(
        [
            (source.isNull() | (F.size(source) == 0), "no_datasource"),
            (source["source_type"].isNull(), "no_source_type"),
        ]
    )
    rendered_sql = render_template_column(
        F.coalesce("query_text", F.lit("")), F.col("variables")
    )
    digest = F.sha2(F.concat("rendered_sql", "datasource"), 256)
    return (
        _with_parsed_source(requests)
        .withColumn("variables", parse_object(F.col("variables")))
        .withColumn("problem", error_code)
        .withColumn("rendered_sql", F.when(F.col("problem").isNull(), rendered_sql))
        .withColumn(
            "cache_key", F.when(source["source_type"] == FRAME, "").otherwise(digest)
        )
        .select(*keys, "problem", "rendered_sql", "cache_key")
    )


def build_preview_statements(
    requests: DataFrame, connectors: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Build a preview `statement` for each DataFrame or table datasource in its SQL dialect.

    It is null if a required identifier is missing. Snowflake's database comes from the connector.
    """
    source = F.col("source")
    database = F.col("database")
    table = F.col("table")
    engine = database["database_type"]
    schema = table["schema_name"]
    name = table["table_name"]
    catalog = F.coalesce(
        null_if_empty(table["catalog_name"]), database["database_name"]
    )
    relation = first_match(
        [
            (
                source["source_type"] == FRAME,
                parse_nested_object(source["dataframe_info"])["df_name"],
            ),
            (engine == "bigquery", _qualified_name(schema, name)),
            (engine == "databricks", _qualified_name(catalog, schema, name)),
            (engine == "postgres", _quoted(schema, name)),
            (
                engine == "clickhouse",
                F.coalesce(_quoted(null_if_empty(schema), name), _quoted(name)),
            ),
            (engine == "snowflake", _quoted(F.col("database_name"), schema, name)),
            (engine.isNotNull(), _quoted(database["database_name"], schema, name)),
        ]
    )
    statement = F.concat(F.lit("SELECT * FROM "), relation, F.lit(f" LIMIT {limit:d};"))
    return (
        _with_parsed_source(requests)
        .filter(source["source_type"].isin(FRAME, DATABASE_TABLE))
        .withColumn("database", parse_nested_object(source["database_info"]))
        .withColumn("table", parse_nested_object(source["database_table_info"]))
        .withColumn("connector_id", database["database_connector_id"])
        .join(
            connectors.select("connector_id", "database_name"), "connector_id", "left"
        )
        .select(
            *keys,
            source["source_type"].alias("source_type"),
            statement.alias("statement"),
        )
    )


def resolve_objects(
    requests: DataFrame, connectors: DataFrame, objects: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Resolve each object store datasource's `object_key` and `url`, and look it up in `objects`.

    An object is `previewable` if it was `found` and is smaller than `MAX_PREVIEW_BYTES`.
    """
    source = F.col("source")
    file = F.col("file")
    store = F.col("store")
    path = F.btrim(
        F.coalesce(null_if_empty(file["file_id"]), file["file_name"]), F.lit("/")
    )
    prefix = strip_trailing_slashes(F.col("path_prefix"))
    object_path = F.concat(
        F.lit("/"), F.concat_ws("/", null_if_empty(prefix), null_if_empty(path))
    )
    resolved_df = (
        _with_parsed_source(requests)
        .filter(source["source_type"] == FILE)
        .withColumn("file", prevent_inlining(parse_nested_object(source["file_info"])))
        .withColumn(
            "store", prevent_inlining(parse_nested_object(file["connector_info"]))
        )
        .filter(store["connector_type"] == "s3bucket")
        .withColumn("connector_id", store["connector_id"])
        .join(connectors.filter(F.col("bucket_name").isNotNull()), "connector_id")
        .select(
            *keys,
            "connector_id",
            F.concat("bucket_name", object_path).alias("object_key"),
            F.concat(_bucket_url(), object_path).alias("url"),
        )
    )
    listing_df = objects.groupBy("connector_id", "object_key").agg(
        F.lit(True).alias("found"), F.max("size_bytes").alias("size_bytes")
    )
    found = F.coalesce("found", F.lit(False))
    return join_lookup(resolved_df, listing_df, ["connector_id", "object_key"]).select(
        *keys,
        "object_key",
        "url",
        found.alias("found"),
        "size_bytes",
        (found & (F.coalesce("size_bytes", F.lit(0)) < MAX_PREVIEW_BYTES)).alias(
            "previewable"
        ),
    )


def _with_parsed_source(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "source", prevent_inlining(parse_object(F.col("datasource")))
    )


def _qualified_name(first: Column, *rest: Column) -> Column:
    """Join identifiers with dots, returning null if any of them is null."""
    return F.concat(first, *(F.concat(F.lit("."), name) for name in rest))


def _quoted(*names: Column) -> Column:
    quote = F.lit('"')
    return _qualified_name(
        *(F.concat(quote, F.replace(name, quote, F.lit('""')), quote) for name in names)
    )


def _bucket_url() -> Column:
    """Build the bucket URL: virtual-hosted-style, unless the store uses path-style access."""
    endpoint = strip_trailing_slashes(F.col("endpoint_url"))
    scheme = F.regexp_extract(endpoint, r"(?s)\A.*?://", 0)
    virtual_hosted_url = F.concat(
        scheme, "bucket_name", F.lit("."), F.substr(endpoint, F.length(scheme) + 1)
    )
    path_style_url = F.concat(endpoint, F.lit("/"), "bucket_name")
    return first_match(
        [
            (~F.col("virtual_hosted"), path_style_url),
            (scheme != "", virtual_hosted_url),
        ],
        endpoint,
    )
