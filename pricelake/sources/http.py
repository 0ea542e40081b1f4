"""HTTP client code that runs on Spark executors during a live fetch."""

import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pandas as pd

Transport = Callable[[str, Mapping[str, str], float], tuple[int, str]]

_RESPONSES_PER_BATCH = 100


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status and body, waiting at most `timeout` seconds.

    Socket timeouts reset on every read, so the download runs in a separate thread to enforce
    an overall deadline.
    """
    pool = ThreadPoolExecutor(1)
    try:
        return pool.submit(_download, url, headers, timeout).result(timeout)
    finally:
        pool.shutdown(wait=False)


def _download(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, str]:
    deadline = time.monotonic() + timeout
    request = Request(url)
    for name, value in headers.items():
        # Avoid leaking the access key to another host on a redirect.
        request.add_unredirected_header(name, value)
    try:
        response = urlopen(request, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        body = bytearray()
        while chunk := response.read1():
            if time.monotonic() > deadline:
                raise TimeoutError(f"no complete answer within {timeout} seconds")
            body += chunk
        return response.status, body.decode(errors="replace")


def ask_all(
    batches: Iterator[pd.DataFrame],
    base_url: str,
    headers: Mapping[str, str],
    timeout: float,
    transport: Transport,
) -> Iterator[pd.DataFrame]:
    """Fetch each `endpoint` sequentially. Status and body are null if no response is received."""

    def fetch_endpoint(endpoint: str) -> tuple:
        fetched_at = datetime.now(UTC).replace(tzinfo=None)
        try:
            status, body = transport(f"{base_url}/{quote(endpoint)}", headers, timeout)
        except (OSError, HTTPException):
            status, body = None, None
        return endpoint, fetched_at, status, body

    for batch in batches:
        for start in range(0, len(batch), _RESPONSES_PER_BATCH):
            endpoints = batch["endpoint"].iloc[start : start + _RESPONSES_PER_BATCH]
            responses = pd.DataFrame(
                map(fetch_endpoint, endpoints),
                columns=["endpoint", "fetched_at", "http_status", "body"],
            )
            yield responses.astype({"http_status": "Int32"})
