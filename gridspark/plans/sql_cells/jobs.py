"""SQL cells over the billing entries, the order tables and the event log.

The queries are written for large, skewed tables: they aggregate before joining and avoid window
functions over the raw rows of any account or user that is too large for a single task.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.notebook import Notebook
from gridspark.operators.hierarchy import roll_up
from gridspark.operators.table import POSITION
from gridspark.operators.windows import find_skewed_keys
from gridspark.plans.inputs import ENTRIES, load, open_notebook
from gridspark.sources.datasource import file_source, frame_source
from gridspark.sql.statements import SPARK

ACCOUNT_TOTALS_SQL = """
    WITH totals AS (
        SELECT account_id, count(*) AS row_count, sum(amount) AS total_amount
        FROM frame_rows
        WHERE happened_at >= TIMESTAMP '{{ since }}'
        GROUP BY account_id
    )
    SELECT account_id, account_name, row_count, total_amount
    FROM totals JOIN accounts USING (account_id)
    WHERE tier <> '{{ skip_tier }}'
"""

# The following statements use the DuckDB dialect and run unmodified on DuckDB.
STALE_CELLS_SQL = """
    WITH runs AS (
        SELECT DISTINCT * EXCLUDE (datasource, query_text, settings, variables)
        FROM 'cell_runs.parquet'
    ),
    queries AS (FROM runs SELECT report_id, requested_at WHERE cell_kind = 'sql'),
    latest AS (
        FROM runs
        WHERE cell_kind <> 'sql'
        QUALIFY row_number() OVER (
            PARTITION BY report_id, cell_kind, requested_at::DATE
            ORDER BY requested_at DESC, run_id DESC
        ) = 1
    ),
    ages AS (
        SELECT shown.report_id,
               strftime(shown.requested_at, '%Y-%m') AS "month",
               shown.cell_kind,
               date_diff('day', ran.requested_at, shown.requested_at) AS days
        FROM latest shown ASOF JOIN queries ran
          ON shown.report_id = ran.report_id AND shown.requested_at >= ran.requested_at
    )
    PIVOT ages ON cell_kind IN ('kpi', 'prompt', 'table', 'text')
    USING max(days) AS days
    GROUP BY report_id, "month"
"""

JSON_PROPERTIES_SQL = """
    WITH objects AS (
        SELECT row_id,
               if(json_valid(props) AND regexp_matches(props, '^\\s*[{]'), props, NULL) AS doc
        FROM frame_rows
    )
    SELECT row_id, doc IS NOT NULL AS is_object,
           if(json_type(doc, 'plan') = 'VARCHAR', doc ->> 'plan', NULL) AS plan,
           if(json_type(doc, '$.device.os') = 'VARCHAR', doc ->> '$.device.os', NULL) AS os,
           try_cast(regexp_extract(doc -> '$.device.build', '^-?[0-9]+$') AS BIGINT) AS build,
           try_cast(regexp_extract(doc -> 'seats', '^-?[0-9]+$') AS BIGINT) AS seats,
           if(json_type(doc, 'flags') = 'ARRAY', json_array_length(doc, 'flags'), NULL)
               AS flag_count,
           if(json_type(doc, '$.flags[0]') = 'VARCHAR', doc ->> '$.flags[0]', NULL) AS first_flag
    FROM objects
"""

COMMON_EXPRESSIONS_SQL = """
    SELECT row_id,
           due_date - happened_at::DATE AS days_to_due,
           amount / quantity AS unit_price,
           time_bucket(INTERVAL '14 days', happened_at) AS fortnight,
           epoch_ms(time_bucket(INTERVAL '14 days', happened_at)) AS fortnight_ms,
           strftime(happened_at, '%Y-%W') AS week_label,
           len(tags) AS tag_count,
           tags[2:3] AS middle_tags,
           CASE WHEN json_valid(props) THEN json_extract(props, '$.seats') END AS seats_json,
           left(label, -5) AS label_stem,
           label SIMILAR TO '[a-z]+ [a-z]+ [A-Z]-[0-9]+' AS is_coded
    FROM frame_rows
"""

LEDGER_CELLS = [
    """CREATE TABLE ledger AS FROM frame_rows WHERE entry_id IS NOT NULL
       QUALIFY row_number() OVER (
           PARTITION BY entry_id ORDER BY loaded_at DESC, row_id DESC
       ) = 1""",
    """CREATE VIEW channels AS
           SELECT channel, count(*) AS row_count, sum(amount) AS total_amount
           FROM ledger GROUP BY channel;
       CREATE TABLE first_channels AS FROM channels""",
    "INSERT INTO ledger FROM frame_rows WHERE entry_id IS NULL",
    """DELETE FROM ledger WHERE amount < 0;
       UPDATE ledger SET amount = -amount WHERE NOT is_active""",
    "SELECT 'copy' AS origin, * FROM first_channels UNION ALL SELECT 'view', * FROM channels",
]


def sql_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of paying accounts with 2+ entries since March, largest total first."""
    settings = {
        "filters": [{"column": "row_count", "operator": "gte", "value": "2"}],
        "sort": {"column": "total_amount", "direction": "desc"},
    }
    variables = {"since": "2024-03-01", "skip_tier": "free"}
    notebook = open_notebook(spark, data_dir, "frame_rows", "accounts")
    cell = notebook.sql(
        ACCOUNT_TOTALS_SQL,
        ENTRIES,
        variables,
        settings,
        name="account_totals",
        materialise=True,
    )
    return cell.page.select(
        F.col(POSITION).alias("position"),
        *cell.frame.columns,
        F.lit(cell.total_rows).cast("bigint").alias("total_rows"),
    )


def sql_source_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum staleness of non-SQL cells per report and month.

    Staleness is the number of days since the report's last query when the cell was shown.
    """
    return (
        open_notebook(spark, data_dir)
        .sql(STALE_CELLS_SQL, file_source("cell_runs.parquet"))
        .frame
    )


def sql_everyday_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date, ratio, list, JSON and string columns for each entry with DuckDB semantics."""
    notebook = open_notebook(spark, data_dir, "frame_rows", spread=True)
    return notebook.sql(COMMON_EXPRESSIONS_SQL, ENTRIES).frame


def sql_session_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel totals from an initial snapshot and from a view that reflects later DML."""
    notebook = open_notebook(spark, data_dir, "frame_rows")
    return [notebook.sql(cell, ENTRIES) for cell in LEDGER_CELLS][-1].frame


def sql_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: type, null rate, min, max, distinct count, mean, stddev, quartiles."""
    query = """
        SELECT column_name, column_type, "count" AS row_count, null_percentage,
               "min" AS min_value, "max" AS max_value, approx_unique,
               "avg"::DOUBLE AS mean_value, std::DOUBLE AS std_value, COLUMNS('^q')::DOUBLE
        FROM (SUMMARIZE frame_rows)
    """
    return (
        open_notebook(spark, data_dir, "frame_rows", spread=True)
        .sql(query, ENTRIES)
        .frame
    )


def sql_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with net price and size band in place of the pricing details."""
    query = """
        SELECT * EXCLUDE (l_discount, l_tax, l_linestatus, l_suppkey),
               l_extendedprice * (1 - coalesce(l_discount, 0)) * (1 + coalesce(l_tax, 0))
                   AS net_price,
               CASE WHEN l_quantity IS NULL THEN 'unknown'
                    WHEN l_quantity < 10 THEN 'small'
                    WHEN l_quantity < 30 THEN 'medium'
                    ELSE 'large' END AS size_band
        FROM lineitem
    """
    return _run_query(spark, data_dir, query, "lineitem")


def sql_grouped_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts and open totals for customers with five or more orders since 1997."""
    query = """
        SELECT o_custkey,
               count(*) AS order_count,
               count(*) FILTER (WHERE o_orderpriority = '1-URGENT') AS urgent_count,
               count(DISTINCT o_orderpriority) AS priority_count,
               count(DISTINCT o_orderdate::DATE) AS day_count,
               sum(o_totalprice) FILTER (WHERE o_orderstatus = 'O') AS open_total
        FROM orders
        WHERE o_orderdate >= TIMESTAMP_NTZ '1997-01-01'
        GROUP BY o_custkey
        HAVING count(*) >= 5
    """
    return _run_query(spark, data_dir, query, "orders")


def sql_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by region, nation and year, pre-aggregating before the joins."""
    query = """
        WITH by_order AS (
            SELECT l_orderkey, count(*) AS lines, sum(l_extendedprice * (1 - l_discount)) AS revenue
            FROM lineitem
            GROUP BY ALL
        ),
        by_customer AS (
            SELECT o_custkey, year(o_orderdate) AS order_year,
                   sum(lines) AS lines, sum(revenue) AS revenue
            FROM by_order JOIN orders ON l_orderkey = o_orderkey
            GROUP BY ALL
        )
        SELECT r_name, n_name, order_year,
               sum(lines) AS line_count, count(*) AS customer_count, sum(revenue) AS revenue
        FROM by_customer
        JOIN customer ON o_custkey = c_custkey
        JOIN nation ON c_nationkey = n_nationkey
        JOIN region ON n_regionkey = r_regionkey
        GROUP BY ALL
    """
    return _run_query(
        spark, data_dir, query, "lineitem", "orders", "customer", "nation", "region"
    )


def sql_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join entries to accounts, keeping unmatched rows from both sides.

    Adaptive query execution handles skew in a left join but not in a full outer join. Unmatched
    accounts therefore come from a separate anti join, against IDs deduplicated before the shuffle.
    """
    query = """
        SELECT row_id, e.account_id,
               if(a.account_id IS NULL, 'frame_only', 'both') AS match_side,
               amount, account_name, tier
        FROM frame_rows e LEFT JOIN accounts a ON e.account_id = a.account_id
        UNION ALL
        SELECT NULL, account_id, 'account_only', NULL, account_name, tier
        FROM accounts ANTI JOIN (SELECT DISTINCT account_id FROM frame_rows) USING (account_id)
    """
    return _run_query(spark, data_dir, query, "frame_rows", "accounts")


def sql_semi_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with an urgent order in 2000 and no orders after that year, in one scan."""
    query = """
        WITH lapsed AS (
            SELECT o_custkey
            FROM orders
            WHERE o_orderdate >= TIMESTAMP_NTZ '2000-01-01'
            GROUP BY ALL
            HAVING bool_or(o_orderpriority = '1-URGENT')
               AND max(o_orderdate) < TIMESTAMP_NTZ '2001-01-01'
        )
        SELECT c_custkey, c_name, c_mktsegment
        FROM customer SEMI JOIN lapsed ON c_custkey = o_custkey
    """
    return _run_query(spark, data_dir, query, "customer", "orders")


def sql_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the same user's events in the 24 hours after each error event.

    To avoid a pairwise self-join, markers for both range boundaries are added to the user's
    timeline. A running sum counts the events after each marker; the difference is the range count.
    """
    query = """
        WITH moments AS (
            SELECT user_id, ts, count(*) AS happenings,
                   count_if(event_type = 'purchase') AS purchases,
                   bool_or(event_type = 'error') AS has_error
            FROM events
            WHERE user_id IS NOT NULL AND ts IS NOT NULL
            GROUP BY ALL
        ),
        timeline AS (
            SELECT user_id, ts, marker, if(marker < 0, ts + INTERVAL 24 HOURS, ts) AS placed_at,
                   if(marker = 0, happenings, 0) AS happenings,
                   if(marker = 0, purchases, 0) AS purchases
            FROM (SELECT *, explode(if(has_error, array(0, 1, -1), array(0))) AS marker
                  FROM moments)
        ),
        followers AS (
            SELECT user_id, ts,
                   sum(marker * later) AS follower_count,
                   sum(marker * later_purchases) AS purchase_count,
                   min(next_ts) AS next_ts
            FROM running_window(
                timeline,
                (PARTITION BY user_id ORDER BY placed_at DESC, marker = 0),
                sum(happenings) AS later,
                sum(purchases) AS later_purchases,
                min(if(marker = 0, ts, NULL)) AS next_ts
            )
            WHERE marker <> 0
            GROUP BY ALL
        )
        SELECT event_id, e.user_id, e.ts,
               coalesce(follower_count, 0) AS follower_count,
               coalesce(purchase_count, 0) AS purchase_count,
               if(f.follower_count > 0, next_ts, NULL) AS first_follower_ts
        FROM events e
        -- Comparing structs shuffles both sides, which lets Spark split a hot moment.
        LEFT JOIN followers f ON (e.user_id, e.ts) = (f.user_id, f.ts)
        WHERE event_type = 'error'
    """
    return _run_query(spark, data_dir, query, "events")


def sql_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each credit to the same account's latest charge at or before its timestamp.

    `row_id` is the first column of the charges, so it breaks ties between equal timestamps.
    """
    query = """
        WITH entries AS (SELECT row_id, account_id, happened_at, amount FROM frame_rows)
        SELECT credit.row_id, charge.row_id AS matched_row_id,
               charge.happened_at AS matched_at, charge.amount AS matched_amount
        FROM (FROM entries WHERE amount < 0) credit
        ASOF LEFT JOIN (FROM entries WHERE amount > 0) charge
          ON credit.account_id = charge.account_id AND credit.happened_at >= charge.happened_at
    """
    return _run_query(spark, data_dir, query, "frame_rows")


def sql_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for every grouping set of `channel`, `category` and `is_active`.

    A distinct count inside CUBE would shuffle each account's rows once per grouping set, so
    accounts are counted separately. Unlike CUBE, `explode` preserves the partitioning by account,
    so only the counts are shuffled afterwards.
    """
    query = """
        WITH combinations AS (
            SELECT channel, category, is_active, count(*) AS entries, sum(amount) AS amount
            FROM frame_rows
            GROUP BY ALL
        ),
        totals AS (
            SELECT grouping_id()::INT AS grouping_mask, channel, category, is_active,
                   sum(entries) AS row_count, sum(amount)::DECIMAL(22, 2) AS total_amount
            FROM combinations
            GROUP BY CUBE (channel, category, is_active)
        ),
        by_account AS (
            SELECT /*+ REPARTITION({{ partitions }}, account_id) */
                   DISTINCT channel, category, is_active, account_id
            FROM frame_rows
            WHERE account_id IS NOT NULL
        ),
        account_counts AS (
            SELECT grouping_mask,
                   if(grouping_mask & 4 = 0, channel, NULL) AS channel,
                   if(grouping_mask & 2 = 0, category, NULL) AS category,
                   if(grouping_mask & 1 = 0, is_active, NULL) AS is_active,
                   count(DISTINCT account_id) AS account_count
            FROM (SELECT *, explode(sequence(0, 7)) AS grouping_mask FROM by_account)
            GROUP BY ALL
        )
        SELECT grouping_mask, channel, category, is_active,
               max(row_count) AS row_count,
               coalesce(max(account_count), 0) AS account_count,
               max(total_amount) AS total_amount
        FROM (FROM totals UNION ALL BY NAME FROM account_counts)
        GROUP BY ALL
    """
    # An explicit count stops Spark from coalescing partitions that are about to grow eightfold. It
    # is doubled because a task holds both the partial and final hash tables of the distinct count.
    num_partitions = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _run_query(spark, data_dir, query, "frame_rows", partitions=num_partitions)


def sql_window_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row numbers, previous amounts, running and moving totals and ranks per account.

    Non-skewed accounts use standard windows with a single shuffle. For skewed accounts, the weekly
    window runs over daily aggregates and the rank over one row per distinct amount.
    """
    non_skewed_query = """
        SELECT row_id, account_id,
               bigint(row_number() OVER in_time) AS sequence_no,
               lag(amount) OVER in_time AS previous_amount,
               sum(amount) OVER in_time AS running_total,
               sum(amount) OVER last_three AS last_three_total,
               sum(amount) OVER week AS week_total,
               bigint(rank() OVER by_amount) AS amount_rank
        FROM ordinary
        WINDOW in_time AS (PARTITION BY account_id ORDER BY happened_at, row_id),
               last_three AS (PARTITION BY account_id ORDER BY happened_at, row_id
                              ROWS 2 PRECEDING),
               week AS (PARTITION BY account_id ORDER BY happened_at::DATE RANGE 6 PRECEDING),
               by_amount AS (PARTITION BY account_id ORDER BY amount DESC NULLS LAST)
    """
    skewed_query = """
        WITH days AS (
            SELECT account_id, happened_at::DATE AS day, sum(amount) AS total
            FROM entries
            GROUP BY ALL
        ),
        weeks AS (
            SELECT account_id, day,
                   sum(total) OVER (PARTITION BY account_id ORDER BY day RANGE 6 PRECEDING) AS total
            FROM days
        ),
        ranks AS (
            SELECT account_id, amount, at_least - copies + 1 AS amount_rank
            FROM running_window(
                (SELECT account_id, amount, count(*) AS copies FROM entries GROUP BY ALL),
                (PARTITION BY account_id ORDER BY amount DESC NULLS LAST),
                sum(copies) AS at_least
            )
        )
        SELECT e.row_id, e.account_id, sequence_no, previous_amount, running_total,
               nvl2(coalesce(e.amount, previous_amount, amount_before),
                    nvl(e.amount, 0) + nvl(previous_amount, 0) + nvl(amount_before, 0),
                    NULL)::DECIMAL(22, 2) AS last_three_total,
               weeks.total::DECIMAL(22, 2) AS week_total,
               amount_rank
        FROM running_window(
            entries,
            (PARTITION BY account_id ORDER BY happened_at, row_id),
            row_number() AS sequence_no,
            sum(amount) AS running_total,
            lag(amount) AS previous_amount,
            lag(amount, 2) AS amount_before
        ) e
        JOIN weeks ON e.account_id = weeks.account_id AND e.happened_at::DATE = weeks.day
        JOIN ranks ON e.account_id = ranks.account_id AND e.amount <=> ranks.amount
    """
    notebook = Notebook(spark)

    def bind_and_run(query: str, table_name: str, df: DataFrame) -> DataFrame:
        notebook.bind(table_name, df)
        return notebook.sql(query, frame_source(table_name), dialect=SPARK).frame

    entries = load(spark, data_dir, "frame_rows").dropna(
        subset=["account_id", "happened_at"]
    )
    entries = entries.select("row_id", "account_id", "happened_at", "amount")
    if (skewed_keys := find_skewed_keys(entries, ["account_id"])) is None:
        return bind_and_run(non_skewed_query, "ordinary", entries)
    non_skewed_df, skewed_df = (
        entries.join(F.broadcast(skewed_keys), "account_id", how)
        for how in ("anti", "semi")
    )
    return bind_and_run(non_skewed_query, "ordinary", non_skewed_df).union(
        bind_and_run(skewed_query, "entries", skewed_df)
    )


def sql_top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's three largest orders, taking a per-task top 3 before the shuffle."""
    query = """
        SELECT o_custkey,
               row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey)
                   AS place,
               o_orderkey, o_totalprice
        FROM orders
        WHERE o_custkey IS NOT NULL AND o_totalprice IS NOT NULL AND NOT isnan(o_totalprice)
        QUALIFY place <= 3
    """
    return _run_query(spark, data_dir, query, "orders")


def sql_set_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive six set operations on 1996 and 1997 customers from their two yearly order counts."""
    query = """
        WITH years AS (
            SELECT o_custkey,
                   count_if(year(o_orderdate) = 1996) AS a, count_if(year(o_orderdate) = 1997) AS b
            FROM orders
            WHERE o_orderdate >= TIMESTAMP_NTZ '1996-01-01'
              AND o_orderdate < TIMESTAMP_NTZ '1998-01-01'
            GROUP BY ALL
        )
        SELECT operation, o_custkey, copies
        FROM (SELECT o_custkey,
                     stack(6, 'union_all', a + b, 'intersect_all', least(a, b), 'except_all', a - b,
                              'union', 1L, 'intersect', least(a, b, 1L), 'except', 1 - b)
                         AS (operation, copies)
              FROM years)
        WHERE copies > 0
    """
    return _run_query(spark, data_dir, query, "orders")


def sql_pivot_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's order totals by status, plus a combined unfinished total."""
    query = """
        WITH prices AS (
            SELECT o_custkey, o_orderstatus, o_totalprice FROM orders WHERE NOT isnan(o_totalprice)
        ),
        wide AS (PIVOT prices ON o_orderstatus IN ('F', 'O', 'P') USING sum(o_totalprice))
        UNPIVOT (SELECT *, O + P AS unfinished FROM wide)
        ON F, O, P, unfinished INTO NAME measure VALUE value
    """
    return _run_query(spark, data_dir, query, "orders")


def sql_correlated_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per brand whose quantity is below 20% of the mean for their part.

    A mean cannot exceed the maximum quantity, so lines above 20% of the maximum never qualify. They
    only contribute to part totals and are pre-aggregated to one row per part before the shuffle.
    """
    query = """
        WITH taken AS (
            SELECT l_partkey, l_quantity FROM lineitem WHERE abs(l_quantity) < double('inf')
        ),
        screened AS (
            SELECT *, if(5 * l_quantity <= (SELECT max(l_quantity) FROM taken), l_quantity, NULL)
                          AS low_quantity
            FROM taken
            WHERE l_partkey IS NOT NULL
        ),
        quantities AS (
            SELECT l_partkey, low_quantity, count(*) AS lines, sum(l_quantity) AS units
            FROM screened
            GROUP BY ALL
        ),
        compared AS (
            SELECT l_partkey, low_quantity, lines,
                   sum(lines) OVER own_part AS all_lines,
                   sum(coalesce(lines * low_quantity, units)) OVER own_part AS all_units
            FROM quantities
            WINDOW own_part AS (PARTITION BY l_partkey)
        ),
        brands AS MATERIALIZED (
            SELECT p_brand, sum(lines) AS small_lines, count(DISTINCT l_partkey) AS part_count
            FROM compared JOIN part ON l_partkey = p_partkey
            WHERE 5 * low_quantity * all_lines < all_units AND p_size <= 25
            GROUP BY ALL
        )
        SELECT *, small_lines / (SELECT sum(small_lines) FROM brands) AS share FROM brands
    """
    return _run_query(spark, data_dir, query, "lineitem", "part")


def sql_unnest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct entries per tag and meta key.

    Each row's distinct tags are appended to its tag array, which avoids a distinct count over rows.
    """
    query = """
        SELECT tag, meta.key AS meta_key,
               count_if(place < listed) AS occurrences,
               count_if(place >= listed) AS row_count,
               count_if(place = 0) AS first_count,
               sum(meta.val) FILTER (WHERE place >= listed) AS val_total
        FROM (SELECT meta, size(tags) AS listed,
                     posexplode(tags || array_distinct(tags)) AS (place, tag)
              FROM frame_rows)
        GROUP BY ALL
    """
    return _run_query(spark, data_dir, query, "frame_rows")


def sql_json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed fields from JSON properties; malformed JSON and type mismatches yield null."""
    return (
        open_notebook(spark, data_dir, "frame_rows", spread=True)
        .sql(JSON_PROPERTIES_SQL, ENTRIES)
        .frame
    )


def sql_text_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group labels like `amber kiln K-2041` by noun and series, and list their channels."""
    query = r"""
        WITH words AS (
            SELECT channel, length(label) AS length, split(trim(label), ' ') AS word
            FROM frame_rows
            WHERE label RLIKE '\\A *[^ ]+ [^ ]+ [A-Z]-[0-9]{1,4} *\\z'
        ),
        by_channel AS (
            SELECT translate(word[1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                       AS noun,
                   left(word[2], 1) AS series, channel,
                   count(*) AS labels, max(substr(word[2], 3)::INT) AS code, max(length) AS length
            FROM words
            GROUP BY ALL
        )
        SELECT noun, series, sum(labels) AS row_count,
               max(code) AS max_code, max(length) AS max_length,
               listagg(channel, ',') WITHIN GROUP (ORDER BY channel) AS channels
        FROM by_channel
        GROUP BY noun, series
    """
    return _run_query(spark, data_dir, query, "frame_rows")


def sql_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per category for 2024, with calendar attributes."""
    query = """
        WITH daily AS (
            SELECT category, happened_at::DATE AS day, count(*) AS entries,
                   avg(datediff(due_date, happened_at::DATE)) AS mean_days_to_due
            FROM frame_rows
            WHERE happened_at >= TIMESTAMP_NTZ '2024-01-01'
              AND happened_at < TIMESTAMP_NTZ '2025-01-01'
            GROUP BY ALL
        ),
        calendar AS (
            SELECT category, explode(sequence(DATE '2024-01-01', DATE '2024-12-31')) AS day
            FROM (SELECT DISTINCT category FROM frame_rows WHERE category IS NOT NULL)
        )
        SELECT day, category,
               weekday(day) + 1 AS iso_weekday, weekofyear(day) AS iso_week,
               last_day(day) AS month_end, coalesce(entries, 0) AS row_count, mean_days_to_due
        FROM calendar LEFT JOIN daily USING (category, day)
    """
    return _run_query(spark, data_dir, query, "frame_rows")


def sql_regression_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of score on quantity for each category."""
    query = """
        SELECT category, count(*) AS pair_count,
               covar_samp(quantity, score) AS covariance,
               if(min(quantity) < max(quantity), regr_slope(score, quantity), NULL) AS slope,
               if(min(quantity) < max(quantity), regr_intercept(score, quantity), NULL)
                   AS intercept,
               if(min(quantity) < max(quantity) AND min(score) < max(score),
                  try_divide(covar_pop(quantity, score), stddev_pop(quantity) * stddev_pop(score)),
                  NULL) AS correlation
        FROM frame_rows
        WHERE quantity IS NOT NULL AND abs(score) < double('inf')
        GROUP BY category
    """
    return _run_query(spark, data_dir, query, "frame_rows")


def sql_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct account and label counts per month, with a standard error below 1%.

    Labels are hashed first because the theta sketch ignores empty strings.
    """
    query = """
        SELECT trunc(happened_at::DATE, 'month') AS month, count(*) AS row_count,
               theta_sketch_estimate(theta_sketch_agg(account_id, 14)) AS approx_accounts,
               theta_sketch_estimate(theta_sketch_agg(nvl2(label, xxhash64(label), NULL), 14))
                   AS approx_labels
        FROM frame_rows
        WHERE happened_at IS NOT NULL
        GROUP BY ALL
    """
    return _run_query(spark, data_dir, query, "frame_rows")


def sql_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per channel, with a rank error of at most 0.1%."""
    query = """
        SELECT channel, value_count, cuts[0] AS p50, cuts[1] AS p90, cuts[2] AS p99
        FROM (SELECT channel, count(amount) AS value_count,
                     approx_percentile(amount::DOUBLE, array(0.5, 0.9, 0.99), 1000) AS cuts
              FROM frame_rows
              GROUP BY ALL)
    """
    return _run_query(spark, data_dir, query, "frame_rows")


def sql_sample(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Return a stratified sample of 50% of the credits and 10% of the other entries.

    Rows are selected by a hash of their ID, so the sample is independent of partitioning and retries.
    """
    query = """
        SELECT row_id, if(amount < 0, 'negative', 'other') AS stratum, account_id, amount
        FROM frame_rows
        WHERE pmod(xxhash64({{ seed }}, row_id), 1000) < if(amount < 0, 500, 100)
    """
    return _run_query(spark, data_dir, query, "frame_rows", seed=seed)


def sql_recursive_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's root and depth, plus its subtree's account count and total amount."""
    totals = (
        load(spark, data_dir, "frame_rows")
        .groupBy("account_id")
        .agg(F.sum("amount").alias("own"))
    )
    accounts = (
        load(spark, data_dir, "accounts")
        .join(totals, "account_id", "left")
        .withColumns(
            {"subtree_accounts": F.lit(1), "amount": F.coalesce("own", F.lit(0))}
        )
    )
    return roll_up(
        accounts, "account_id", "parent_id", ["subtree_accounts", "amount"]
    ).select(
        "account_id",
        F.col("root").alias("root_id"),
        F.col("depth").cast("int").alias("depth"),
        "subtree_accounts",
        F.col("amount").cast("decimal(22,2)").alias("subtree_amount"),
    )


def _run_query(
    spark: SparkSession,
    data_dir: str,
    query: str,
    *tables: str,
    spread: bool = False,
    **variables: Any,
) -> DataFrame:
    notebook = open_notebook(spark, data_dir, *tables, spread=spread)
    return notebook.sql(query, frame_source(tables[0]), variables, dialect=SPARK).frame
