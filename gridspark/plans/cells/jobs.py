"""Batch jobs for KPI, text and prompt cells, JSON serialization and log redaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.dates import truncate_to_month
from gridspark.functions.json_text import json_safe, row_as_json
from gridspark.functions.redaction import redact
from gridspark.operators import kpi
from gridspark.operators.text import (
    TEMPLATE_FIELDS,
    frames_as_json,
    render_cells,
    with_rendered_templates,
)
from gridspark.plans.inputs import load
from gridspark.sources.requests import (
    prepare_queries,
    build_preview_statements,
    resolve_objects,
)

REVIEW_SYSTEM_PROMPT = "You review {{ category }} entries{{ missing }}."
REVIEW_USER_PROMPT = "Check {{ quantity }} x {{label}} for {{ amount }}, due {{ due_date }}. Note: {{ note }}"

_RUN_KEYS = ["run_id"]


def kpi_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted value or error for each KPI cell request."""
    return kpi.evaluate_values(
        _load_cell_runs(spark, data_dir, ["kpi"], "settings", "variables"), _RUN_KEYS
    )


def kpi_cell_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the comparison for each KPI cell request that has one enabled."""
    return kpi.evaluate_comparisons(
        _load_cell_runs(spark, data_dir, ["kpi"], "settings", "variables"), _RUN_KEYS
    )


def kpi_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each account's December 2024 total and compare it with November's."""
    event_time = F.col("happened_at")
    current = F.col("main_value")
    previous = F.col("compare_value")
    december_total, november_total = (
        F.coalesce(F.sum(F.when(in_month, F.col("amount"))), F.lit(0))
        for in_month in (event_time >= "2024-12-01", event_time < "2024-12-01")
    )
    return (
        load(spark, data_dir, "frame_rows")
        .filter(
            F.col("account_id").isNotNull()
            & (event_time >= "2024-11-01")
            & (event_time < "2025-01-01")
        )
        .groupBy("account_id")
        .agg(december_total.alias("main_value"), november_total.alias("compare_value"))
        .withColumns(
            {
                "formatted_value": kpi.format_total(current),
                "absolute_change": current - previous,
                "relative_change": F.try_divide(
                    (current - previous).cast("double"), previous.cast("double")
                ),
                "direction": kpi.change_direction(current - previous),
            }
        )
    )


def text_and_prompt_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render HTML for text cells, and system and user messages for prompt cells."""
    cells_df = _load_cell_runs(
        spark, data_dir, list(TEMPLATE_FIELDS), "cell_kind", "settings", "variables"
    )
    return render_cells(cells_df, _RUN_KEYS)


def prompt_rows(
    spark: SparkSession,
    data_dir: str,
    system: str = REVIEW_SYSTEM_PROMPT,
    user: str = REVIEW_USER_PROMPT,
) -> DataFrame:
    """Render system and user prompts for each entry, using its columns as template variables."""
    templates = {"system_prompt": system, "user_prompt": user}
    return with_rendered_templates(
        load(spark, data_dir, "frame_rows"), templates
    ).select("row_id", *templates)


def canvas_json_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each entry as strictly valid JSON, alongside the values converted to be JSON-safe."""
    entries_df = load(spark, data_dir, "frame_rows")
    cols_to_convert = ["amount", "ratio", "happened_at", "due_date", "digest"]
    schema = entries_df.select(
        *cols_to_convert, "is_active", "tags", "meta", "note"
    ).schema
    return entries_df.select(
        "row_id",
        *(
            json_safe(F.col(name), schema[name].dataType).alias(name)
            for name in cols_to_convert
        ),
        row_as_json(schema).alias("row_json"),
    )


def frame_as_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each account's monthly summary as one JSON string for use in templates."""
    monthly_df = (
        load(spark, data_dir, "frame_rows")
        .filter(F.col("account_id").isNotNull() & F.col("happened_at").isNotNull())
        .groupBy("account_id", truncate_to_month(F.col("happened_at")).alias("month"))
        .agg(F.count("*").alias("rows"), F.sum("amount").alias("total"))
    )
    return frames_as_json(monthly_df, ["account_id"], "month").select(
        "account_id", F.col("row_count").cast("int").alias("month_count"), "frame_json"
    )


def redact_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate log messages, redact secrets and flag the messages that changed."""
    return (
        load(spark, data_dir, "log_messages")
        .select("log_id", F.coalesce("message", F.lit("")).alias("message"))
        .distinct()
        .withColumn("redacted", redact(F.col("message")))
        .select(
            "log_id",
            "redacted",
            (F.col("redacted") != F.col("message")).alias("changed"),
        )
    )


def query_cache_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rendered SQL and result cache key for each SQL cell request."""
    return prepare_queries(
        _load_cell_runs(
            spark, data_dir, ["sql"], "datasource", "query_text", "variables"
        ),
        _RUN_KEYS,
    )


def source_scan_statements(
    spark: SparkSession, data_dir: str, limit: int = 1
) -> DataFrame:
    """Build the preview query for each table cell's DataFrame or warehouse table."""
    requests_df = _load_cell_runs(spark, data_dir, ["table"], "datasource")
    return build_preview_statements(
        requests_df, load(spark, data_dir, "connectors"), _RUN_KEYS, limit
    )


def object_path_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested object's path and check whether it exists and can be previewed."""
    requests_df = (
        load(spark, data_dir, "cell_runs")
        .select(*_RUN_KEYS, "datasource")
        .dropna()
        .distinct()
    )
    connectors_df, objects_df = (
        load(spark, data_dir, name) for name in ("connectors", "bucket_objects")
    )
    return resolve_objects(requests_df, connectors_df, objects_df, _RUN_KEYS)


def _load_cell_runs(
    spark: SparkSession, data_dir: str, cell_kinds: list[str], *columns: str
) -> DataFrame:
    """Load and deduplicate the requests for `cell_kinds`, since some are delivered twice."""
    runs_df = load(spark, data_dir, "cell_runs").filter(
        F.col("cell_kind").isin(cell_kinds)
    )
    return runs_df.select(*_RUN_KEYS, *columns).distinct()
