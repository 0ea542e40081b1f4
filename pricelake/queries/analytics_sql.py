"""DuckDB SQL reference implementations of the analytics queries."""

from pricelake.queries import common_sql as sql

_STATES = sql.state_table("silver_prices")
_TRENDS = sql.trend_table("silver_prices")

_NATIONAL = f"""(
SELECT report_date, fuel_type, {sql.exact_mean("avg_price")} AS national_avg,
    min(min_price) AS national_min, max(max_price) AS national_max,
    sum(city_count)::BIGINT AS total_cities, count(*)::INT AS state_count
FROM {_STATES}
GROUP BY report_date, fuel_type
)"""

# In integer cents, quartiles and outlier bounds are multiples of 1/8, so they are exact as doubles.
_PRICES_WITH_OUTLIER_BOUNDS = f"""(
SELECT *, (retail_price * 100)::BIGINT AS cents,
    quantile_cont(cents, 0.25) OVER fuel AS q1,
    quantile_cont(cents, 0.5) OVER fuel AS median,
    quantile_cont(cents, 0.75) OVER fuel AS q3,
    CASE WHEN cents < q1 - 1.5::DOUBLE * (q3 - q1) THEN 'low'
         WHEN cents > q3 + 1.5::DOUBLE * (q3 - q1) THEN 'high' END AS side
FROM {sql.PRICED}
WINDOW fuel AS (PARTITION BY fuel_type)
)"""

STATE_STATISTICS = f"FROM {_STATES}"

LATEST_STATE_STATISTICS = (
    f"FROM {_STATES} QUALIFY report_date = max(report_date) OVER ()"
)

NATIONAL_SUMMARY = f"""
SELECT fuel_type, national_avg, national_min, national_max, total_cities
FROM {_NATIONAL}
QUALIFY report_date = max(report_date) OVER ()
"""

NATIONAL_HISTORY = f"""
SELECT today.*, today.national_avg - yesterday.national_avg AS avg_change
FROM {_NATIONAL} AS today
LEFT JOIN {_NATIONAL} AS yesterday
    ON yesterday.fuel_type = today.fuel_type AND yesterday.report_date = today.report_date - 1
"""

STATE_EXTREMES = f"""
SELECT state_id, applicable_on AS report_date, fuel_type,
    first(city_id ORDER BY retail_price, city_id) AS cheapest_city, min(retail_price) AS min_price,
    first(city_id ORDER BY -retail_price, city_id) AS dearest_city, max(retail_price) AS max_price,
    max_price - min_price AS spread
FROM {sql.PRICED}
GROUP BY state_id, applicable_on, fuel_type
"""

CITY_PREMIUMS = f"""
SELECT city_id, fuel_type, count(*)::INT AS days_count,
    count_if(retail_price > avg_price)::INT AS days_above,
    count_if(retail_price < avg_price)::INT AS days_below,
    {sql.exact_mean("retail_price - avg_price", places=4, precision=13)} AS avg_premium
FROM (SELECT *, applicable_on AS report_date FROM {sql.PRICED})
JOIN {_STATES} USING (state_id, report_date, fuel_type)
GROUP BY city_id, fuel_type
"""

PRICE_TRENDS = f"FROM {_TRENDS}"

TREND_LINES = f"""
SELECT city_id, fuel_type, arg_max(retail_price, day) AS current_price,
    regr_intercept(retail_price, day) + regr_slope(retail_price, day) AS predicted_first,
    regr_intercept(retail_price, day) + regr_slope(retail_price, day) * 365 AS predicted_last,
    (predicted_first + predicted_last) / 2 AS predicted_avg
FROM {sql.recent_priced("silver_prices")}
GROUP BY city_id, fuel_type
HAVING count(*) >= 5
"""

TOP_MOVERS = f"""
SELECT state_id, fuel_type,
    (row_number() OVER (PARTITION BY state_id, fuel_type
                        ORDER BY abs(end_price - start_price) DESC, city_id))::INT AS mover_rank,
    city_id, start_price, end_price, end_price - start_price AS net_change
FROM {_TRENDS}
QUALIFY mover_rank <= 5
"""

CURRENT_PRICES = """
SELECT city_id, fuel_type, arg_max(retail_price, applicable_on) AS current_price,
    max(applicable_on) FILTER (retail_price IS NOT NULL) AS price_date
FROM silver_prices
GROUP BY city_id, fuel_type
"""

PETROL_SERIES = """
SELECT city_id, city_name, applicable_on, fuel_type, retail_price
FROM silver_prices
WHERE fuel_type = 'petrol'
"""

FUEL_STATISTICS = f"""
SELECT fuel_type, {sql.exact_mean("retail_price")} AS avg_price,
    min(retail_price) AS min_price, max(retail_price) AS max_price
FROM silver_prices
GROUP BY fuel_type
"""

PROFILE = """
SELECT 'row_count' AS item, count(*)::VARCHAR AS value FROM silver_prices
UNION SELECT 'column_count', '8'
UNION SELECT 'first_date', min(applicable_on)::VARCHAR FROM silver_prices
UNION SELECT 'last_date', max(applicable_on)::VARCHAR FROM silver_prices
UNION SELECT 'city', city_id FROM silver_prices
UNION SELECT 'fuel', fuel_type FROM silver_prices
"""

AMOUNT_SUMMARIES = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count({column}) AS value_count,
        round_even(avg({column}), 2) AS mean_value, round_even(stddev_samp({column}), 2) AS std_value,
        min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value
    FROM silver_prices
    """ for column in ("retail_price", "price_change"))

BOX_PLOT = f"""
SELECT fuel_type, count(*) AS price_count, (q1 / 100)::DECIMAL(12, 4) AS q1,
    (median / 100)::DECIMAL(12, 4) AS median, (q3 / 100)::DECIMAL(12, 4) AS q3,
    min(retail_price) FILTER (side IS NULL) AS lower_whisker,
    max(retail_price) FILTER (side IS NULL) AS upper_whisker,
    count(side) AS outlier_count
FROM {_PRICES_WITH_OUTLIER_BOUNDS}
GROUP BY ALL
"""

OUTLIERS = f"""
SELECT city_id, applicable_on, fuel_type, state_id, retail_price, side
FROM {_PRICES_WITH_OUTLIER_BOUNDS}
WHERE side IS NOT NULL
"""

LATEST_DOCUMENTS = f"""
SELECT (row_number() OVER (ORDER BY applicable_on DESC, city_id))::INT AS row_no,
    city_id, city_name, state_name, applicable_on,
    {sql.try_cast_price("(raw_data ->> '$.fuel.petrol.retailPrice')")} AS petrol_price
FROM bronze_prices
QUALIFY row_no <= 10
"""

LATEST_PRICES = """
SELECT (row_number() OVER (ORDER BY applicable_on DESC, city_id, fuel_type))::INT AS row_no,
    city_id, city_name, applicable_on, fuel_type, retail_price, price_change
FROM silver_prices
QUALIFY row_no <= 12
"""

FIRST_STATE_STATISTICS = f"""
SELECT (row_number() OVER (ORDER BY state_name NULLS LAST, fuel_type, report_date, state_id))::INT
    AS row_no, * EXCLUDE (price_std_dev)
FROM {_STATES}
QUALIFY row_no <= 12
"""

NUMBERED_PRICES = """
SELECT row_number() OVER (ORDER BY applicable_on, city_id, fuel_type) AS row_no,
    city_id, city_name, state_id, state_name, applicable_on, fuel_type, retail_price, price_change
FROM silver_prices
"""

NUMBERED_STATE_STATISTICS = f"""
SELECT row_number() OVER (ORDER BY report_date, state_id, fuel_type) AS row_no,
    * EXCLUDE (price_std_dev)
FROM {_STATES}
"""

LAYER_COUNTS = f"""
SELECT 'Bronze' AS layer, count(*) AS records, 'Raw documents, one per city and day' AS description
FROM bronze_prices
UNION ALL SELECT 'Silver', count(*), 'Typed prices, one per city, day and fuel' FROM silver_prices
UNION ALL SELECT 'Gold', count(*), 'Price statistics, one per state, day and fuel' FROM {_STATES}
"""

_DAILY_PRICES = f"""(
FROM {sql.PRICED} QUALIFY id = max(id) OVER (PARTITION BY city_id, applicable_on, fuel_type)
)"""

PRICE_CALENDAR = f"""
WITH days AS (
    SELECT city_id, fuel_type, min(applicable_on) + unnest(range(
        (SELECT max(applicable_on) FROM silver_prices) - min(applicable_on) + 1
    ))::INT AS applicable_on
    FROM {sql.PRICED}
    GROUP BY city_id, fuel_type
)
SELECT city_id, fuel_type, days.applicable_on AS calendar_date, state_id, retail_price,
    prices.applicable_on AS price_date, (calendar_date - price_date)::INT AS days_carried
FROM days ASOF JOIN {_DAILY_PRICES} AS prices USING (city_id, fuel_type, applicable_on)
"""

MOVING_STATISTICS = f"""
SELECT city_id, today.applicable_on, fuel_type, today.retail_price, count(*)::INT AS days_count,
    {sql.exact_mean("past.retail_price")} AS moving_avg,
    round(stddev_samp(past.retail_price)::DECIMAL(24, 10), 4)::DECIMAL(13, 4) AS moving_std_dev
FROM {_DAILY_PRICES} AS today JOIN {_DAILY_PRICES} AS past USING (city_id, fuel_type)
WHERE today.applicable_on - past.applicable_on BETWEEN 0 AND 30
GROUP BY city_id, today.applicable_on, fuel_type, today.retail_price
"""
