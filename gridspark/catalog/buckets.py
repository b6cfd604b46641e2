"""Build directory trees and media type summaries from object store listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions import paths
from gridspark.functions.columns import lookup

FILE, DIRECTORY = "file", "directory"

# Media types by file extension.
MEDIA_TYPES = {
    "arrow": "application/vnd.apache.arrow.file",
    "avro": "application/avro",
    "csv": "text/csv",
    "feather": "application/vnd.apache.arrow.file",
    "geojson": "application/geo+json",
    "gpkg": "application/geopackage+sqlite3",
    "json": "application/json",
    "kml": "application/vnd.google-earth.kml+xml",
    "kmz": "application/vnd.google-earth.kmz",
    "parquet": "application/vnd.apache.parquet",
    "pdf": "application/pdf",
    "png": "image/png",
    "shp": "application/x-shapefile",
    "tsv": "text/tab-separated-values",
    "txt": "text/plain",
    "xlsx": "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
}


def infer_media_type(path: Column) -> Column:
    """Infer the media type from the extension, ignoring one trailing `.gz`; null if unknown."""
    return lookup(
        paths.extension(F.regexp_replace(path, r"(?i)\.gz\z", "")), MEDIA_TYPES
    )


def build_bucket_tree(objects_df: DataFrame, connectors_df: DataFrame) -> DataFrame:
    """Return the files under each store's prefix and their ancestor directories, with stable ids.

    `node_id` is the UUIDv5 of the path, namespaced by connector id. Each key is exploded into its
    ancestors, and partial aggregation deduplicates shared directories before the shuffle.
    """
    stores_df = connectors_df.filter(F.col("bucket_name").isNotNull())
    path_in_bucket = paths.remove_prefix(
        F.col("object_key"), F.concat("bucket_name", F.lit("/"))
    )
    relative_path = paths.remove_prefix(
        F.col("full"), paths.strip_trailing_slashes(F.col("path_prefix"))
    )
    is_file = (F.col("depth") == F.col("deepest")) & ~F.col("object_key").endswith("/")
    path = F.col("path")
    connector_id = F.col("connector_id")
    return (
        objects_df.join(stores_df, "connector_id")
        .withColumn("full", path_in_bucket)
        .withColumn("full", paths.remove_empty_segments(relative_path))
        .withColumn(
            "deepest",
            F.when(F.col("full") != "", paths.segment_count(F.col("full")) - 1),
        )
        .withColumn("depth", F.explode(F.sequence(F.lit(0), "deepest")))
        .groupBy(
            connector_id,
            paths.leading_segments(F.col("full"), F.col("depth") + 1).alias("path"),
            F.when(is_file, FILE).otherwise(DIRECTORY).alias("node_type"),
            "depth",
        )
        .agg(
            *(
                F.max(F.when(is_file, F.col(name))).alias(name)
                for name in ("size_bytes", "modified_at")
            )
        )
        .select(
            connector_id,
            path,
            "node_type",
            paths.last_segment(path).alias("name"),
            "depth",
            paths.uuid5(connector_id, path).alias("node_id"),
            paths.uuid5(connector_id, paths.parent_path(path)).alias("parent_id"),
            "size_bytes",
            "modified_at",
        )
    )


def summarize_media_types(objects_df: DataFrame) -> DataFrame:
    """Aggregate file count, total bytes and last modified time by store and media type.

    An explicit `content_type` takes precedence over the inferred type.
    """
    mime_type = F.coalesce("content_type", infer_media_type(F.col("object_key")))
    return (
        objects_df.filter(~F.col("object_key").endswith("/"))
        .distinct()
        .groupBy("connector_id", mime_type.alias("mime_type"))
        .agg(
            F.count("*").alias("file_count"),
            F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )
