"""Shared SQL builders for the DuckDB reference queries."""


def round_half_away_from_zero(numerator: str, denominator: str) -> str:
    """Build an integer division expression that rounds half away from zero."""
    return f"(sign({numerator}) * ((2 * abs({numerator}) + {denominator}) // (2 * {denominator})))"


def exact_mean(expr: str, places: int = 2, precision: int = 10) -> str:
    """Build a rounded mean using integer arithmetic, because DuckDB's `avg` uses doubles."""
    scaled_sum = f"(sum({expr}) * {10**places})::HUGEINT"
    scaled_mean = round_half_away_from_zero(scaled_sum, f"nullif(count({expr}), 0)")
    return f"({scaled_mean}::BIGINT * {10**-places:.{places}f})::DECIMAL({precision}, {places})"


def try_cast_price(expr: str) -> str:
    """Build an expression that casts a JSON number string to a price, or null if invalid."""
    pattern = " *-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)? *"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') "
        f"THEN try_cast(trim({expr}) AS DECIMAL(10, 2)) END"
    )


def classified_responses(responses: str) -> str:
    """Build a query that deduplicates responses and classifies their outcome."""
    return f"""
    SELECT DISTINCT *,
        CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
             WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN 'ok'
             ELSE 'bad_body' END AS outcome
    FROM {responses}
    """


def items(responses: str) -> str:
    """Build a query that explodes the history of successful responses and adds reject reasons."""
    return f"""
    SELECT *, (fetched_at, response_id, item_index) AS delivery,
        CASE WHEN city_id IS NULL OR state_id IS NULL THEN 'missing_id'
             WHEN greatest(length(city_id), length(city_name), length(state_id),
                           length(state_name)) > 100 THEN 'too_long'
             WHEN applicable_on IS NULL THEN 'bad_date' END AS reason
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(raw_data ->> 'applicableOn', '\\d{{4}}-\\d\\d-\\d\\d')
                 THEN try_cast(raw_data ->> 'applicableOn' AS DATE) END AS applicable_on
        FROM (
            SELECT * EXCLUDE (history), unnest(history)::VARCHAR AS raw_data,
                (generate_subscripts(history, 1) - 1)::INT AS item_index
            FROM (
                SELECT response_id, endpoint, fetched_at,
                    payload ->> 'cityId' AS city_id, payload ->> 'cityName' AS city_name,
                    payload ->> 'stateId' AS state_id, payload ->> 'stateName' AS state_name,
                    json_extract(payload, '$.history[*]') AS history
                FROM (SELECT *, CASE WHEN outcome = 'ok' THEN body END AS payload
                      FROM ({classified_responses(responses)}))
            )
        )
    )
    """


def quotes(documents: str) -> str:
    """Build a query that explodes each document's fuel object and adds reject reasons."""
    return f"""
    SELECT *,
        CASE WHEN (price_text IS NOT NULL AND retail_price IS NULL)
               OR (change_text IS NOT NULL AND price_change IS NULL) THEN 'bad_number'
             WHEN greatest(length(fuel_type), length(change_interval), length(retail_unit)) > 20
               OR length(currency) > 10 THEN 'too_long' END AS reason
    FROM (
        SELECT * EXCLUDE (member), member.key AS fuel_type,
            member.value ->> 'retailPrice' AS price_text,
            member.value ->> 'retailPriceChange' AS change_text,
            {try_cast_price("price_text")} AS retail_price,
            {try_cast_price("change_text")} AS price_change,
            member.value ->> 'retailPriceChangeInterval' AS change_interval,
            member.value ->> 'retailUnit' AS retail_unit,
            member.value ->> 'currency' AS currency
        FROM (SELECT * EXCLUDE (raw_data), {json_entries("(raw_data -> 'fuel')")} AS member
              FROM {documents})
    )
    """


def json_entries(expr: str) -> str:
    """Build an expression that explodes a JSON object into key-value rows, skipping non-objects."""
    map_expr = (
        f"(CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END)::MAP(VARCHAR, JSON)"
    )
    return f"unnest(map_entries({map_expr}))"


def filter_valid(query: str) -> str:
    """Build a subquery that selects the items or quotes with no reject reason."""
    return f"(SELECT * EXCLUDE (reason) FROM ({query}) WHERE reason IS NULL)"


def delivered_documents(responses: str) -> str:
    """Build a subquery that deduplicates valid items into one bronze row per city and day."""
    return f"""(
    SELECT city_id, first(city_name ORDER BY delivery) AS city_name,
        first(state_id ORDER BY delivery) AS state_id,
        first(state_name ORDER BY delivery) AS state_name,
        'india' AS country_id, applicable_on,
        last(raw_data ORDER BY delivery) AS raw_data,
        last(response_id ORDER BY delivery) AS response_id,
        last(item_index ORDER BY delivery) AS item_index
    FROM {filter_valid(items(responses))}
    GROUP BY city_id, applicable_on
    )"""


def _prefer_stored_columns(*columns: str) -> str:
    return ", ".join(
        f"if(old.city_id IS NULL, new.{column}, old.{column}) AS {column}"
        for column in columns
    )


def merged_bronze(responses: str) -> str:
    """Build a subquery for the bronze table after upserting `responses`."""
    return f"""(
    SELECT city_id, {_prefer_stored_columns("city_name", "state_id", "state_name", "country_id")},
        applicable_on, coalesce(new.raw_data, old.raw_data) AS raw_data, new.response_id
    FROM bronze_prices AS old
    FULL JOIN {delivered_documents(responses)} AS new USING (city_id, applicable_on)
    )"""


def merged_silver(source: str, target: str = "silver_prices") -> str:
    """Build a subquery for the silver table after upserting `source` into `target`."""
    return f"""(
    SELECT city_id, {_prefer_stored_columns("city_name", "state_id", "state_name")}, applicable_on, fuel_type,
        if(new.city_id IS NULL, old.retail_price, new.retail_price) AS retail_price,
        if(new.city_id IS NULL, old.price_change, new.price_change) AS price_change,
        {_prefer_stored_columns("change_interval", "retail_unit", "currency")},
        CASE WHEN old.city_id IS NULL THEN 'inserted'
             WHEN new.city_id IS NULL THEN 'kept' ELSE 'updated' END AS action
    FROM {target} AS old
    FULL JOIN {source} AS new USING (city_id, applicable_on, fuel_type)
    )"""


def state_table(prices: str) -> str:
    """Build a subquery for price statistics per state, day and fuel."""
    return f"""(
    SELECT state_id, max(state_name) AS state_name, applicable_on AS report_date, fuel_type,
        {exact_mean("retail_price")} AS avg_price,
        min(retail_price) AS min_price, max(retail_price) AS max_price,
        round(stddev_samp(retail_price)::DECIMAL(24, 10), 4)::DECIMAL(10, 4) AS price_std_dev,
        count(DISTINCT city_id)::INT AS city_count
    FROM {prices}
    WHERE retail_price IS NOT NULL
    GROUP BY state_id, applicable_on, fuel_type
    )"""


def recent_priced(prices: str) -> str:
    """Build a subquery for non-null prices in the trend window, with `day` offsets from its end."""
    return f"""(
    SELECT *, applicable_on - max(applicable_on) OVER () AS day
    FROM {prices}
    QUALIFY retail_price IS NOT NULL AND day >= -30
    )"""


def trend_table(prices: str) -> str:
    """Build a subquery for the 30-day price trend per city and fuel."""
    return f"""(
    SELECT city_id, max(city_name) AS city_name, max(state_id) AS state_id, fuel_type,
        min(applicable_on) AS trend_start_date, max(applicable_on) AS trend_end_date,
        count(*)::INT AS days_count,
        round(round((regr_slope(retail_price, day) / 86400)::DECIMAL(24, 14), 6), 4)
            ::DECIMAL(10, 4) AS price_trend_slope,
        regr_slope(retail_price, day) AS slope_per_day,
        {exact_mean("price_change", places=4)} AS avg_daily_change,
        (max(retail_price) - min(retail_price))::DECIMAL(10, 2) AS total_change,
        arg_min(retail_price, day) AS start_price, arg_max(retail_price, day) AS end_price
    FROM {recent_priced(prices)}
    GROUP BY city_id, fuel_type
    HAVING count(*) >= 5
    )"""


PRICE_COLUMNS = """city_id, city_name, state_id, state_name, applicable_on, fuel_type,
    retail_price, price_change, change_interval, retail_unit, currency"""

PRICED = "(SELECT * FROM silver_prices WHERE retail_price IS NOT NULL)"

BRONZE_QUOTES = filter_valid(quotes("bronze_prices"))

DELIVERED_QUOTES = filter_valid(quotes(filter_valid(items("history_responses"))))

TRACKED_CITIES = """(
SELECT DISTINCT state_id, city_id, 'history/india/' || state_id || '/' || city_id AS endpoint
FROM tracked_cities
WHERE state_id IS NOT NULL AND city_id IS NOT NULL
)"""

TRACKED_RESPONSES = (
    f"(FROM history_responses SEMI JOIN {TRACKED_CITIES} USING (endpoint))"
)
