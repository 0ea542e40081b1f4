"""DuckDB SQL equivalents of the monitoring queries."""

from pricelake.queries import common_sql as sql

_ATTEMPTS = "(SELECT * EXCLUDE (id), max(id) AS id FROM etl_run_log GROUP BY ALL)"

REVISED_PRICES = f"""
SELECT city_id, applicable_on, fuel_type, count(*) AS version_count,
    count(*) FILTER (revised) AS revision_count,
    first(retail_price ORDER BY delivery) AS first_price,
    last(retail_price ORDER BY delivery) AS last_price,
    max(fetched_at) FILTER (revised) AS last_revised_at
FROM (
    SELECT *, row_number() OVER versions > 1
        AND retail_price IS DISTINCT FROM lag(retail_price) OVER versions AS revised
    FROM {sql.DELIVERED_QUOTES}
    WINDOW versions AS (PARTITION BY city_id, applicable_on, fuel_type ORDER BY delivery)
)
GROUP BY city_id, applicable_on, fuel_type
HAVING revision_count > 0
"""

LAYER_DIFFERENCES = f"""
SELECT applicable_on, fuel_type, count(*) FILTER (kind = 'matching') AS matching,
    count(*) FILTER (kind = 'differing') AS differing,
    count(*) FILTER (kind = 'bronze') AS bronze_only,
    count(*) FILTER (kind = 'silver') AS silver_only
FROM (
    SELECT applicable_on, fuel_type,
        CASE WHEN s.city_id IS NULL THEN 'bronze' WHEN b.city_id IS NULL THEN 'silver'
             WHEN s.retail_price IS DISTINCT FROM b.retail_price
               OR s.price_change IS DISTINCT FROM b.price_change THEN 'differing'
             ELSE 'matching' END AS kind
    FROM silver_prices AS s
    FULL JOIN {sql.BRONZE_QUOTES} AS b USING (city_id, applicable_on, fuel_type)
)
GROUP BY applicable_on, fuel_type
"""

MISREPORTED_CHANGES = """
SELECT today.city_id, today.applicable_on, today.fuel_type,
    yesterday.retail_price AS previous_price, today.retail_price,
    today.price_change AS reported_change,
    today.retail_price - yesterday.retail_price AS actual_change
FROM silver_prices AS today
JOIN silver_prices AS yesterday
    ON yesterday.city_id = today.city_id AND yesterday.fuel_type = today.fuel_type
    AND yesterday.applicable_on = today.applicable_on - 1
WHERE today.change_interval = 'day' AND reported_change <> actual_change
"""

SERIES_GAPS = f"""
SELECT earlier.city_id, earlier.fuel_type, earlier.applicable_on + 1 AS gap_start,
    later.applicable_on - 1 AS gap_end, (gap_end - gap_start + 1)::INT AS missing_days,
    earlier.retail_price AS price_before, later.retail_price AS price_after
FROM {sql.PRICED} AS earlier
ASOF JOIN {sql.PRICED} AS later
    ON earlier.city_id = later.city_id AND earlier.fuel_type = later.fuel_type
    AND earlier.applicable_on < later.applicable_on
WHERE missing_days > 0
"""

PRICE_SPIKES = f"""
SELECT city_id, applicable_on, fuel_type, lag(retail_price) OVER series AS previous_price,
    retail_price, lead(retail_price) OVER series AS next_price
FROM {sql.PRICED}
WINDOW series AS (PARTITION BY city_id, fuel_type ORDER BY applicable_on)
QUALIFY previous_price > 0 AND next_price > 0
    AND (retail_price > 3 * greatest(previous_price, next_price)
         OR 3 * retail_price < least(previous_price, next_price))
"""

CITY_IDENTITIES = """
SELECT city_id, city_name, state_id, min(applicable_on) AS first_seen,
    max(applicable_on) AS last_seen, count(*) AS row_count
FROM silver_prices
WHERE city_name IS NOT NULL AND city_id IN (
    SELECT city_id FROM silver_prices WHERE city_name IS NOT NULL
    GROUP BY city_id HAVING count(DISTINCT (city_name, state_id)) > 1
)
GROUP BY city_id, city_name, state_id
"""

CITY_FRESHNESS = f"""
SELECT listed.state_id, city_id, max(applicable_on) AS last_priced_on,
    count(DISTINCT applicable_on)::INT AS priced_days,
    (any_value(newest) - last_priced_on)::INT AS days_behind,
    CASE WHEN days_behind = 0 THEN 'current' WHEN days_behind > 0 THEN 'stale'
         ELSE 'never_loaded' END AS status
FROM (
    SELECT *, (SELECT max(applicable_on) FROM silver_prices) AS newest FROM {sql.TRACKED_CITIES}
) AS listed
LEFT JOIN {sql.PRICED} USING (city_id)
GROUP BY listed.state_id, city_id
"""

DOCUMENT_MEMBERS = f"""
WITH item AS (SELECT applicable_on, {sql.json_entries("raw_data::JSON")} AS member FROM bronze_prices),
fuel AS (
    SELECT applicable_on, {sql.json_entries("item.member.value")} AS member
    FROM item WHERE item.member.key = 'fuel'
),
quote AS (SELECT applicable_on, {sql.json_entries("fuel.member.value")} AS member FROM fuel)
SELECT level, member.key AS member_name,
    CASE coalesce(json_type(member.value), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
    count(*) AS occurrences, min(applicable_on) AS first_seen, max(applicable_on) AS last_seen
FROM (
    SELECT 'item' AS level, * FROM item
    UNION ALL SELECT 'fuel', * FROM fuel
    UNION ALL SELECT 'quote', * FROM quote
)
GROUP BY ALL
"""

STAGE_SUMMARY = f"""
SELECT start_time::DATE AS run_date, layer, count(*) AS attempts,
    count(*) FILTER (status = 'success') AS successes,
    count(*) FILTER (status = 'failed') AS failures,
    coalesce(sum(records_processed) FILTER (status = 'success'), 0)::BIGINT AS records_processed,
    avg(epoch(end_time - start_time)) FILTER (end_time >= start_time) AS avg_seconds,
    max(epoch(end_time - start_time)) FILTER (end_time >= start_time) AS max_seconds
FROM {_ATTEMPTS}
GROUP BY run_date, layer
"""

UNFINISHED_RUNS = f"""
WITH stages AS (
    SELECT DISTINCT dag_id, run_id, unnest(['bronze', 'silver', 'gold']) AS layer,
        unnest([1, 2, 3]) AS step
    FROM etl_run_log
    WHERE dag_id IS NOT NULL AND run_id IS NOT NULL
)
SELECT dag_id, run_id, layer AS resume_layer,
    (count(*) FILTER (status = 'failed'))::INT AS failed_attempts,
    failed_attempts >= 3 AS retries_exhausted,
    last(error_message ORDER BY id) FILTER (status = 'failed') AS last_error
FROM stages LEFT JOIN {_ATTEMPTS} USING (dag_id, run_id, layer)
GROUP BY dag_id, run_id, layer, step
HAVING count(*) FILTER (status = 'success') = 0
QUALIFY step = min(step) OVER (PARTITION BY dag_id, run_id)
"""
