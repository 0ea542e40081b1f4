"""DuckDB SQL equivalents of the label encoding and feature queries."""

from pricelake.queries import common_sql as sql


def _label_codes(label_column: str, code_column: str) -> str:
    return f"""(
    SELECT {label_column}, (row_number() OVER (ORDER BY {label_column}) - 1)::INT AS {code_column}
    FROM silver_prices GROUP BY {label_column}
    )"""


def _features(date_column: str) -> str:
    return f"""city_encoded, fuel_encoded, (isodow({date_column}) - 1)::INT AS day_of_week,
    day({date_column})::INT AS day_of_month, month({date_column})::INT AS month, year({date_column})::INT AS year,
    ({date_column} - (SELECT min(applicable_on) FROM silver_prices))::INT AS days_since_start"""


_CITIES = _label_codes("city_id", "city_encoded")
_FUELS = _label_codes("fuel_type", "fuel_encoded")

LABEL_CODES = f"""
SELECT 'city' AS feature, city_id AS label, city_encoded AS code FROM {_CITIES}
UNION ALL SELECT 'fuel', * FROM {_FUELS}
"""

FEATURE_MATRIX = f"""
SELECT city_id, applicable_on, fuel_type, {_features("applicable_on")}, retail_price
FROM silver_prices JOIN {_CITIES} USING (city_id) JOIN {_FUELS} USING (fuel_type)
"""

ENCODED_QUOTES = f"""
SELECT city_id, applicable_on, fuel_type, {_features("applicable_on")},
    city_encoded IS NULL OR fuel_encoded IS NULL AS unseen
FROM {sql.BRONZE_QUOTES} LEFT JOIN {_CITIES} USING (city_id) LEFT JOIN {_FUELS} USING (fuel_type)
"""

FUTURE_GRID = f"""
SELECT city_id, fuel_type, forecast_date, {_features("forecast_date")}
FROM (
    SELECT *, (SELECT max(applicable_on) FROM silver_prices) + unnest(range(1, 366))::INT
        AS forecast_date
    FROM (
        SELECT *, unnest((SELECT list(fuel) FROM {_FUELS} AS fuel), recursive := true)
        FROM {_CITIES}
    )
)
"""
