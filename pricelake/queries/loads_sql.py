"""DuckDB SQL reference implementations of the load queries."""

from pricelake.queries import common_sql as sql
from pricelake.queries.analytics_sql import LAYER_COUNTS, NATIONAL_SUMMARY

_DAILY_BRONZE = sql.merged_bronze(sql.TRACKED_RESPONSES)
_DAILY_QUOTES = sql.filter_valid(sql.quotes(_DAILY_BRONZE))
_DAILY_SILVER = sql.merged_silver(_DAILY_QUOTES)
_UPSERTED_SILVER = sql.merged_silver(sql.BRONZE_QUOTES)

STATES_AFTER_DAILY_RUN = f"FROM {sql.state_table(_DAILY_SILVER)}"

MERGED_BRONZE = f"FROM {_DAILY_BRONZE}"

MERGED_SILVER = f"FROM {_UPSERTED_SILVER}"

RECORDS_PER_STAGE = f"""
SELECT 'bronze' AS layer, count(*) AS records_processed
FROM {sql.filter_valid(sql.items(sql.TRACKED_RESPONSES))}
UNION ALL SELECT 'silver', count(*) FROM {_DAILY_QUOTES}
UNION ALL SELECT 'gold', (SELECT count(*) FROM {sql.state_table(_DAILY_SILVER)})
                       + (SELECT count(*) FROM {sql.trend_table(_DAILY_SILVER)})
"""

NATIONAL_METRICS = " UNION ALL ".join(
    f"SELECT fuel_type || '_{metric}' AS metric, {metric}::DOUBLE AS value FROM ({NATIONAL_SUMMARY})"
    for metric in ("national_avg", "national_min", "national_max", "total_cities")
)

SIZE_METRICS = f"""
SELECT lower(layer) || '_records' AS metric, records::DOUBLE AS value FROM ({LAYER_COUNTS})
UNION ALL
SELECT 'bronze_to_silver_ratio', count(*) / greatest((SELECT count(*) FROM bronze_prices), 1)
FROM silver_prices
"""

SILVER_FROM_ARCHIVE = f"""
SELECT {sql.PRICE_COLUMNS}
FROM {sql.filter_valid(sql.quotes(sql.delivered_documents("history_responses")))}
"""

# Each layer is modeled as a full version history; each run reads the latest version per key so far.
DAILY_RUN_METRICS = f"""
WITH runs AS (SELECT DISTINCT fetched_at::DATE AS run_date FROM history_responses),
documents AS (
    SELECT city_id, applicable_on, state_id, raw_data, fetched_at::DATE AS landed, delivery
    FROM {sql.filter_valid(sql.items("history_responses"))}
    UNION ALL
    SELECT city_id, applicable_on, state_id, raw_data, DATE '0001-01-01', NULL FROM bronze_prices
),
bronze AS (
    SELECT run_date AS landed, city_id, applicable_on,
        first(state_id ORDER BY documents.landed, delivery) AS state_id,
        last(raw_data ORDER BY documents.landed, delivery) AS raw_data
    FROM runs JOIN documents ON documents.landed <= run_date
    GROUP BY run_date, city_id, applicable_on
),
prices AS (
    SELECT landed, city_id, applicable_on, fuel_type, state_id, retail_price
    FROM {sql.filter_valid(sql.quotes("bronze"))}
    UNION ALL
    SELECT DATE '0001-01-01', city_id, applicable_on, fuel_type, state_id, retail_price
    FROM silver_prices
),
silver AS (
    SELECT run_date, applicable_on, fuel_type, first(state_id ORDER BY landed) AS state_id,
        last(retail_price ORDER BY landed) AS price
    FROM runs JOIN prices ON landed <= run_date
    GROUP BY run_date, city_id, applicable_on, fuel_type
),
states AS (
    SELECT run_date AS landed, state_id, applicable_on AS report_date, fuel_type,
        {sql.exact_mean("price")} AS mean, min(price) AS low, max(price) AS high, count(*) AS cities
    FROM silver
    WHERE price IS NOT NULL
    GROUP BY run_date, state_id, applicable_on, fuel_type
),
latest_gold AS (
    FROM runs JOIN states ON landed <= run_date
    QUALIFY landed = max(landed) OVER (PARTITION BY run_date, state_id, report_date, fuel_type)
        AND report_date = max(report_date) OVER (PARTITION BY run_date)
)
SELECT run_date, fuel_type, report_date, {sql.exact_mean("mean")} AS national_avg,
    min(low) AS national_min, max(high) AS national_max, sum(cities)::BIGINT AS total_cities
FROM latest_gold
GROUP BY run_date, fuel_type, report_date
"""

UPSERTED_STATES = f"""
SELECT state_id, if(old.state_id IS NULL, new.state_name, old.state_name) AS state_name,
    report_date, fuel_type, coalesce(new.avg_price, old.avg_price) AS avg_price,
    coalesce(new.min_price, old.min_price) AS min_price,
    coalesce(new.max_price, old.max_price) AS max_price,
    if(new.state_id IS NULL, old.price_std_dev, new.price_std_dev) AS price_std_dev,
    coalesce(new.city_count, old.city_count) AS city_count,
    CASE WHEN old.state_id IS NULL THEN 'inserted'
         WHEN new.state_id IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM {sql.state_table("silver_prices")} AS old
FULL JOIN {sql.state_table(_UPSERTED_SILVER)} AS new USING (state_id, report_date, fuel_type)
"""

REPLACED_TRENDS = f"""
SELECT city_id, fuel_type, trend_start_date, trend_end_date, days_count, total_change,
    start_price, end_price
FROM {sql.trend_table(_UPSERTED_SILVER)}
"""

STATES_FROM_BRONZE = f"FROM {sql.state_table(sql.BRONZE_QUOTES)}"

RECENT_PRICED = f"""
SELECT {sql.PRICE_COLUMNS}, processed_timestamp FROM {sql.recent_priced("silver_prices")}
"""

SECOND_RUN_COUNTS = f"""
WITH answers AS MATERIALIZED (
    SELECT *, fetched_at::DATE = (SELECT max(fetched_at)::DATE FROM history_responses) AS is_new
    FROM {sql.TRACKED_RESPONSES}
),
first_silver AS MATERIALIZED
    {sql.merged_silver(sql.filter_valid(sql.quotes(sql.merged_bronze("(FROM answers WHERE NOT is_new)"))))},
bronze AS MATERIALIZED {sql.merged_bronze("answers")},
quotes AS MATERIALIZED {sql.filter_valid(sql.quotes("bronze"))},
new_quotes AS (FROM quotes SEMI JOIN (FROM answers WHERE is_new) USING (response_id)),
silver AS MATERIALIZED {sql.merged_silver("quotes", "first_silver")},
states AS {sql.state_table("silver")},
gold AS (
    FROM states UNION ALL
    FROM {sql.state_table("first_silver")} ANTI JOIN states USING (state_id, report_date, fuel_type)
),
touched AS (
    SELECT state_id, applicable_on AS report_date, fuel_type
    FROM silver SEMI JOIN new_quotes USING (city_id, applicable_on, fuel_type)
),
trends AS (
    SELECT city_id, fuel_type FROM silver
    WHERE applicable_on >= (SELECT max(fetched_at)::DATE FROM history_responses) - 30
    GROUP BY city_id, fuel_type
    HAVING count(retail_price) >= 5
)
SELECT 'bronze' AS layer,
    (SELECT count(*) FROM {sql.filter_valid(sql.items("(FROM answers WHERE is_new)"))})
        AS records_processed,
    count(*) AS stored_rows, NULL::DECIMAL(20, 2) AS price_sum
FROM bronze
UNION ALL
SELECT 'silver', (SELECT count(*) FROM new_quotes), count(*), sum(retail_price)::DECIMAL(20, 2)
FROM silver
UNION ALL
SELECT 'gold',
    (SELECT count(*) FROM states SEMI JOIN touched USING (state_id, report_date, fuel_type))
        + (SELECT count(*) FROM trends),
    count(*), sum(avg_price)::DECIMAL(20, 2)
FROM gold
"""

_LATEST_RESPONSES = f"""(
FROM {sql.TRACKED_RESPONSES}
QUALIFY row_number() OVER (PARTITION BY endpoint ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

LIVE_ATTEMPT_COUNTS = f"""
SELECT 1 AS attempt, 'failed' AS status, 0 AS records_processed, count(*) AS bronze_rows
FROM bronze_prices
UNION ALL
SELECT 2, 'success', (SELECT count(*) FROM {sql.filter_valid(sql.items(_LATEST_RESPONSES))}), count(*)
FROM {sql.merged_bronze(_LATEST_RESPONSES)}
"""
