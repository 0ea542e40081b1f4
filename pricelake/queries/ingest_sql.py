"""DuckDB SQL reference implementations of the ingest queries."""

from pricelake.queries import common_sql as sql

_RESPONSE_COLUMNS = """response_id, http_status, coalesce(outcome, 'no_answer') AS outcome,
    CASE WHEN outcome = 'ok' THEN body END AS body"""


def _latest_responses(responses: str) -> str:
    return f"""(
    FROM ({sql.classified_responses(responses)})
    QUALIFY row_number() OVER (PARTITION BY endpoint ORDER BY fetched_at DESC, response_id DESC) = 1
    )"""


HISTORY_RESPONSES = f"""
SELECT state_id, city_id, endpoint, {_RESPONSE_COLUMNS}
FROM {sql.TRACKED_CITIES} LEFT JOIN {_latest_responses("history_responses")} USING (endpoint)
"""

TODAY_RESPONSES = f"""
SELECT scope, endpoint, {_RESPONSE_COLUMNS}
FROM (
    SELECT 'country' AS scope, 'today/india' AS endpoint
    UNION SELECT 'state', 'today/india/' || state_id FROM tracked_cities
    UNION SELECT 'city', 'today/india/' || state_id || '/' || city_id FROM tracked_cities
) LEFT JOIN {_latest_responses("today_responses")} USING (endpoint)
WHERE endpoint IS NOT NULL
"""

HISTORY_ITEMS = f"""
SELECT response_id, item_index, city_id, city_name, state_id, state_name, applicable_on, raw_data
FROM {sql.filter_valid(sql.items("history_responses"))}
"""

FLAT_QUOTES = f"SELECT {sql.PRICE_COLUMNS} FROM {sql.BRONZE_QUOTES}"

REJECTED_ITEMS = f"""
SELECT response_id, item_index, endpoint, reason
FROM ({sql.items("history_responses")}) WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, -1, endpoint, outcome
FROM ({sql.classified_responses("history_responses")}) WHERE outcome <> 'ok'
"""

REJECTED_QUOTES = f"""
SELECT city_id, applicable_on, fuel_type, reason
FROM ({sql.quotes("bronze_prices")}) WHERE reason IS NOT NULL
UNION ALL
SELECT city_id, applicable_on, NULL, 'fuel_not_object'
FROM bronze_prices WHERE json_type(raw_data, '$.fuel') <> 'OBJECT'
"""
