"""The monitoring databases' HTTP query interface, as a transport for pulling points.

Requests are a DataFrame, cut into slices of time and spread over tasks. Answers are read in chunks, each
a JSON document of its own, and handed on as they come, so no task holds a whole answer. Only raw
values are asked for, grouped by host so that each series carries its host tag; aggregation is left to
Spark.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from loadlens.functions import seconds_between

#: Seconds of a window that one request covers, values in a chunk, and characters that a task hands on together.
SLICE_SECONDS, CHUNK_VALUES, MOST_CHARACTERS = 3600, 10_000, 1 << 22

#: Takes an address and a time limit; gives the status and text of each chunk of the answer.
Fetch = Callable[[str, float], Iterable[tuple[int, str]]]


def _slashed(regex: Column) -> Column:
    return F.concat(F.lit("/"), F.replace(regex, F.lit("/"), F.lit("\\/")), F.lit("/"))


def query_text(start: str = "start_utc", end: str = "end_utc") -> Column:
    """The raw-value query of a request between two of its times.

    Names are quoted and patterns slashed with their delimiters escaped, so no
    name can change the query's shape.
    """
    name = F.concat(F.lit('"'), F.replace("measurement", F.lit('"'), F.lit('\\"')), F.lit('"'))
    time = lambda c: F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("'"))
    return F.concat(
        F.lit('SELECT "value" FROM '), F.when(F.col("is_regex"), _slashed(F.col("measurement"))).otherwise(name),
        F.lit(' WHERE ("host" =~ '), _slashed(F.concat(F.lit("^("), F.col("host_pattern"), F.lit(")$"))),
        F.lit(") AND time >= "), time(start), F.lit(" AND time <= "), time(end), F.lit(' GROUP BY "host"'))


def in_slices(requests: DataFrame, seconds: int) -> DataFrame:
    """Each request once for every slice of its time, with the slice's bounds ``_start`` and ``_end``."""
    n = F.greatest(F.lit(1), F.ceil(seconds_between(F.col("start_utc"), F.col("end_utc")) / seconds))
    step = lambda k: F.timestamp_add("SECOND", k * seconds, F.col("start_utc"))
    return requests.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1))).withColumn("_start", step(F.col("_k"))).withColumn(
        "_end", F.least("end_utc", step(F.col("_k") + 1))).drop("_k")


def http_transport(timeout_seconds: float = 30.0, scheme: str = "http", tasks: int | None = None, fetch: Fetch | None = None,
                   slice_seconds: int = SLICE_SECONDS) -> Callable[[DataFrame, int], DataFrame]:
    """Send each request as ``GET <scheme>://<endpoint>/query?db=..&q=..``, from ``tasks`` tasks (the cluster's parallelism if None).

    There is a row per chunk of an answer. ``fetch`` raises OSError if there is no reply or it breaks
    off, which shows as a row with a NULL status.
    """
    fetch = fetch or read_url

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for request in batch.itertuples(index=False):
                *kept, query = request
                asked = urllib.parse.urlencode({"db": request.database, "q": query, "chunked": "true", "chunk_size": CHUNK_VALUES})
                try:
                    for status, text in fetch(f"{scheme}://{request.endpoint}/query?{asked}", timeout_seconds):
                        yield *kept, status, text
                except OSError:
                    yield *kept, None, None

    def transport(requests: DataFrame, attempt: int) -> DataFrame:
        schema = StructType([*requests.schema]).add("http_status", IntegerType()).add("body", StringType())

        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rows, size = [], 0
            for row in chunks(batches):
                rows.append(row)
                size += len(row[-1] or "")
                if size >= MOST_CHARACTERS:
                    yield as_frame(rows)
                    rows, size = [], 0
            if rows:
                yield as_frame(rows)

        def as_frame(rows: list[tuple]) -> pd.DataFrame:
            frame = pd.DataFrame(rows, columns=schema.names, dtype=object)
            return frame.assign(http_status=pd.array(frame["http_status"], dtype="Int32"))

        asked = in_slices(requests, slice_seconds).withColumn("query", query_text("_start", "_end")).drop("_start", "_end")
        spread = asked.repartition(tasks or requests.sparkSession.sparkContext.defaultParallelism)
        return spread.mapInPandas(send, schema)

    return transport


def read_url(address: str, timeout_seconds: float) -> Iterator[tuple[int, str]]:
    """Status and text of each chunk, which stand in a line each; an error answer is an answer too."""
    try:
        with urllib.request.urlopen(address, timeout=timeout_seconds) as reply:
            for line in reply:
                yield reply.status, line.decode("utf-8", "replace")
    except urllib.error.HTTPError as error:
        yield error.code, error.read(MOST_CHARACTERS).decode("utf-8", "replace")
