"""Download station documents by URL on the executors.

The request list is spread over the cluster with a round-robin repartition
and each task downloads its stations with ``urllib`` (HTTP, HTTPS, FTP and
``file://``).  A failed download yields one error row for that listing and
never fails the task.  Downloads are not repeatable, so callers that reuse
the result should persist it or land the documents and read them with
``scan_station_files``.
"""

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "station string, line_no int, line string, error string"

DEFAULT_URL_TEMPLATE = "https://example.invalid/stationdata/{station}data.txt"

# Batches handed back to Spark hold at most this many lines.
_ROWS_PER_BATCH = 10_000


def _download(station: str, url: str, connect_timeout_s: float, read_timeout_s: float) -> list:
    """Rows for one download: every line, or one error row."""
    import http.client
    import socket
    import urllib.request

    try:
        response = urllib.request.urlopen(url, timeout=connect_timeout_s)
        try:
            raw_socket = getattr(getattr(response, "fp", None), "raw", None)
            sock = getattr(raw_socket, "_sock", None)
            if isinstance(sock, socket.socket):
                sock.settimeout(read_timeout_s)
            payload = response.read()
        finally:
            response.close()
    except (OSError, ValueError, http.client.HTTPException) as exc:
        return [(station, None, None, f"{type(exc).__name__}: {exc}")]
    text = payload.decode("utf-8", errors="replace")
    pieces = text.split("\n") if text else []
    return [
        (station, number, line[:-1] if line.endswith("\r") else line, None)
        for number, line in enumerate(pieces, start=1)
    ]


def _download_partition(batches, connect_timeout_s: float, read_timeout_s: float, concurrency: int):
    """Runs on the executors: download every URL of a partition, a few at a
    time (downloads wait on the network, not the CPU).  The next download
    starts when the oldest one is taken, so only ``concurrency`` documents
    are held, however many the partition lists."""
    from collections import deque
    from concurrent.futures import ThreadPoolExecutor
    from itertools import islice

    import pandas as pd

    columns = ["station", "line_no", "line", "error"]
    rows = []
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        jobs = (
            pool.submit(_download, station, url, connect_timeout_s, read_timeout_s)
            for pdf in batches
            for station, url in zip(pdf["station"], pdf["url"])
        )
        running = deque(islice(jobs, concurrency))
        while running:
            rows.extend(running.popleft().result())
            running.extend(islice(jobs, 1))
            if len(rows) >= _ROWS_PER_BATCH:
                yield pd.DataFrame(rows, columns=columns).astype({"line_no": "Int32"})
                rows = []
    if rows:
        yield pd.DataFrame(rows, columns=columns).astype({"line_no": "Int32"})


def _url_name(name):
    """A station name as part of a URL path."""
    return F.replace(F.url_encode(name), F.lit("+"), F.lit("%20"))


def fetch_station_lines(
    stations: DataFrame,
    url_template: str = DEFAULT_URL_TEMPLATE,
    connect_timeout_ms: int = 5000,
    read_timeout_ms: int = 5000,
    partitions: int | None = None,
    concurrency: int = 4,
) -> DataFrame:
    """Download ``url_template`` (with ``{station}`` replaced) for every row of
    ``stations`` and return ``(station, line_no, line, error)``.

    A station listed n times is downloaded n times.  Each line keeps its
    1-based ``line_no`` and loses a trailing carriage return; an empty
    document gives no rows; a failure gives one row with a null line and the
    error text.  Each task runs up to ``concurrency`` downloads at once.
    """
    spark = stations.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    requests = stations.select(
        "station",
        F.replace(F.lit(url_template), F.lit("{station}"), _url_name(F.col("station"))).alias("url"),
    ).repartition(n)
    connect_s = connect_timeout_ms / 1000.0
    read_s = read_timeout_ms / 1000.0

    def download(batches):
        return _download_partition(batches, connect_s, read_s, concurrency)

    return requests.mapInPandas(download, FETCH_SCHEMA)


# Executors need not have this package installed: ship this module's code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
