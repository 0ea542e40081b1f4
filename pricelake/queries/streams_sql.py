"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from pricelake.queries import common_sql as sql
from pricelake.schemas import PLACE_DETAILS, QUOTE_TERMS

_FIRST_DELIVERED = ", ".join(
    f"first({name} ORDER BY delivery) AS {name}"
    for name in (*PLACE_DETAILS, *QUOTE_TERMS)
)

_EFFECTIVE_QUOTES = f"""(
SELECT city_id, applicable_on, fuel_type, {_FIRST_DELIVERED},
    last(retail_price ORDER BY delivery) AS retail_price,
    last(price_change ORDER BY delivery) AS price_change
FROM {sql.DELIVERED_QUOTES}
GROUP BY city_id, applicable_on, fuel_type
)"""

INGESTED_BRONZE = f"FROM {sql.delivered_documents('history_responses')}"

REFRESHED_SILVER = (
    f"SELECT {sql.PRICE_COLUMNS} FROM {sql.merged_silver(_EFFECTIVE_QUOTES)}"
)

PRICE_BOARD = f"""
SELECT city_id, fuel_type, max(applicable_on) FILTER (retail_price IS NOT NULL) AS price_date,
    arg_max(retail_price, applicable_on) AS current_price
FROM {_EFFECTIVE_QUOTES}
GROUP BY city_id, fuel_type
"""

HOURLY_HEALTH = f"""
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
    count(*) FILTER (outcome = 'ok') AS good_responses,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status >= 400) AS http_errors,
    count(*) FILTER (outcome = 'bad_body') AS bad_bodies
FROM ({sql.classified_responses("history_responses")})
GROUP BY hour_start
"""
