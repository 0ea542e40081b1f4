"""Price service clients that fetch live data or replay saved responses."""

import os
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.items import with_outcome
from pricelake.schemas import CITY_LIST, DEFAULT_COUNTRY, RESPONSES
from pricelake.session import ship_module_to_executors
from pricelake.sources import http
from pricelake.storage.scratch import materialize

# The (state, city) pairs to fetch when no city list is provided.
DEFAULT_CITIES = (
    ("maharashtra", "mumbai"),
    ("delhi", "delhi"),
    ("karnataka", "bengaluru"),
    ("tamil-nadu", "chennai"),
    ("west-bengal", "kolkata"),
    ("telangana", "hyderabad"),
)

# The request headers in which the API gateway expects the access key and the host.
KEY_HEADER = "x-rapidapi-key"
HOST_HEADER = "x-rapidapi-host"


class PriceService(Protocol):
    """Interface for price service clients."""

    spark: SparkSession

    def responses(self, requests: DataFrame) -> DataFrame:
        """Return at most one response per endpoint, covering every request that received one."""


class ReplayPriceService:
    """Client that replays the latest saved response for each endpoint, even if it is a failure."""

    def __init__(self, saved_responses: DataFrame):
        self.spark = saved_responses.sparkSession
        self.saved = saved_responses

    def responses(self, requests: DataFrame) -> DataFrame:
        """Return the latest saved response for each endpoint."""
        latest_response = F.max(
            F.struct("fetched_at", "response_id", "http_status", "body")
        )
        latest_by_endpoint = self.saved.groupBy("endpoint").agg(
            latest_response.alias("newest")
        )
        return latest_by_endpoint.select("endpoint", "newest.*").select(RESPONSES.names)


@dataclass(frozen=True)
class LiveService:
    """HTTP client that distributes requests across `connections` parallel Spark tasks."""

    spark: SparkSession
    base_url: str
    access_key: str = field(repr=False)
    host: str | None = None
    timeout: float = 30.0
    connections: int = 8
    transport: http.Transport = http.http_get

    @classmethod
    def from_environment(cls, spark: SparkSession) -> "LiveService":
        """Build a client from PRICE_SERVICE_URL, PRICE_SERVICE_KEY and PRICE_SERVICE_HOST.

        The host is optional.
        """
        return cls(
            spark,
            base_url=os.environ.get("PRICE_SERVICE_URL", ""),
            access_key=os.environ.get("PRICE_SERVICE_KEY", ""),
            host=os.environ.get("PRICE_SERVICE_HOST"),
        )

    def responses(self, requests: DataFrame) -> DataFrame:
        """Eagerly fetch and materialize responses so later actions do not resend the requests."""
        if not self.access_key:
            raise ValueError("the live price service needs an access key")
        if not self.base_url:
            raise ValueError("the live price service needs a base URL")
        ship_module_to_executors(http)
        fetch_partition = partial(
            http.ask_all,
            base_url=self.base_url.rstrip("/"),
            headers={
                KEY_HEADER: self.access_key,
                HOST_HEADER: self.host or urlsplit(self.base_url).netloc,
            },
            timeout=self.timeout,
            transport=self.transport,
        )
        endpoints = (
            requests.select("endpoint")
            .distinct()
            .repartition(self.connections, "endpoint")
        )
        responses = endpoints.mapInPandas(
            fetch_partition,
            "endpoint string, fetched_at timestamp_ntz, http_status int, body string",
        )
        responses_with_id = responses.withColumn(
            "response_id", F.xxhash64("endpoint", "fetched_at")
        )
        return materialize(responses_with_id.select(RESPONSES.names))


def city_list(
    spark: SparkSession, pairs: Sequence[tuple[str, str]] = DEFAULT_CITIES
) -> DataFrame:
    """Create a DataFrame of cities to fetch from (state, city) pairs."""
    return spark.createDataFrame(list(pairs), CITY_LIST)


def history_requests(cities: DataFrame) -> DataFrame:
    """Build the history `endpoint` for each city that has both IDs. IDs are not normalized."""
    endpoint = F.concat_ws(
        "/", F.lit(f"history/{DEFAULT_COUNTRY}"), "state_id", "city_id"
    )
    return (
        cities.select("state_id", "city_id").dropna().withColumn("endpoint", endpoint)
    )


def today_requests(cities: DataFrame) -> DataFrame:
    """Build today's requests (`scope`, `endpoint`) for the country and listed states and cities."""
    country_endpoint = F.lit(f"today/{DEFAULT_COUNTRY}")
    state_endpoint = F.concat(country_endpoint, F.lit("/"), "state_id")
    city_endpoint = F.concat(state_endpoint, F.lit("/"), "city_id")
    state_and_city_requests = cities.select(
        F.stack(
            F.lit(2), F.lit("state"), state_endpoint, F.lit("city"), city_endpoint
        ).alias("scope", "endpoint")
    )
    country_request = cities.sparkSession.range(1, numPartitions=1).select(
        F.lit("country"), country_endpoint
    )
    return state_and_city_requests.dropna().union(country_request)


def fetch(service: PriceService, requests: DataFrame) -> DataFrame:
    """Deduplicate requests and join each to its response. Failures are recorded, not raised.

    `outcome` is no_answer, http_error, bad_body or ok. `body` is null unless the outcome is ok.
    """
    requests = requests.distinct()
    # Force a sort-merge join: bodies compress so well that Spark underestimates their size and
    # may try to broadcast them.
    responses = with_outcome(service.responses(requests)).hint("merge")
    return requests.join(responses, "endpoint", "left").select(
        *requests.columns,
        "response_id",
        "http_status",
        F.coalesce("outcome", F.lit("no_answer")).alias("outcome"),
        F.when(F.col("outcome") == "ok", F.col("body")).alias("body"),
    )


def fetch_history(service: PriceService, cities: DataFrame | None = None) -> DataFrame:
    """Fetch the price history for each city, defaulting to `DEFAULT_CITIES`."""
    return fetch(
        service,
        history_requests(city_list(service.spark) if cities is None else cities),
    )


def fetch_today(service: PriceService, cities: DataFrame | None = None) -> DataFrame:
    """Fetch today's prices at country, state and city scope, defaulting to `DEFAULT_CITIES`."""
    return fetch(
        service, today_requests(city_list(service.spark) if cities is None else cities)
    )


def filter_tracked_responses(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Filter responses to the history endpoints of the given cities.

    If the city list is too large to broadcast, adaptive query execution handles the skew from
    frequently polled endpoints.
    """
    return responses.join(history_requests(cities), "endpoint", "left_semi")
