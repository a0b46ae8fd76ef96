"""A Spark data source for a per-date JSON HTTP API (out-of-stock items).

``spark.read.format(<name>).option("dates", "2024-01-01,2024-01-02").load()`` reads one input partition
per date on the executors: each partition gets a token, requests the date, and on a 401 answer gets a new
token and retries exactly once; any other non-200 status fails the read. The body must be a JSON array of
``{"product_id": n, "date": "yyyy-mm-dd"}``; an error object fails the read rather than landing as data.

``fetch(date, token) -> (status, body_text)`` and ``auth() -> token`` are passed in, so credentials and
the HTTP client stay with the caller (and tests need no server). Tokens are never logged.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "product_id BIGINT, date DATE, batch_date DATE"


class DatePartition(InputPartition):
    def __init__(self, date: str):
        self.date = date


def _as_int(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    try:
        return int(str(v).strip())
    except ValueError:
        return None


def _as_date(v):
    try:
        return dt.date.fromisoformat(v) if isinstance(v, str) else None
    except ValueError:
        return None


def fetch_with_retry(fetch, auth, request):
    """The answer to a request, (status, body, ...), after at most one re-authentication on 401.

    If the repeated request gets no answer at all (None), the first one stands.
    """
    answer = fetch(request, auth())
    if answer[0] == 401:
        answer = fetch(request, auth()) or answer
    return answer


ANSWER_DDL = "feed_id BIGINT, batch_date DATE, requests INT, fetch_id BIGINT, status INT, body STRING"


def recorded_answers(stock_feed: DataFrame) -> DataFrame:
    """Run the requests for each feed and date of a recorded API again: what each got, and with how many requests.

    A feed's recorded answers for a date are given out in the order in which they came. Later ones than a request and its
    one repetition are never asked for, so they are dropped before the answers of a date are put together. The body of a
    failed request (status 400 or more) is NULL.
    """
    in_order = Window.partitionBy("feed_id", "batch_date").orderBy("fetched_at", "fetch_id")
    asked = stock_feed.withColumn("number", F.row_number().over(in_order)).where(F.col("number") <= 2)
    answers = asked.groupBy("feed_id", "batch_date").agg(
        F.sort_array(F.collect_list(F.struct("number", "status", "body", "fetch_id"))).alias("answers"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for feed_id, batch_date, recorded in batch.itertuples(index=False):
                left, tokens = iter(recorded), count(1)
                given = []

                def fetch(request, token, left=left, given=given):
                    answer = next(left, None)
                    if answer is None:
                        return None
                    given.append(token)
                    return answer["status"], answer["body"], answer["fetch_id"]

                status, body, fetch_id = fetch_with_retry(fetch, tokens.__next__, (feed_id, batch_date))
                rows.append((feed_id, batch_date, len(given), fetch_id, status, body if status < 400 else None))
            yield pd.DataFrame(rows, columns=["feed_id", "batch_date", "requests", "fetch_id", "status", "body"])

    return answers.mapInPandas(run, ANSWER_DDL)


def parse_items(body: str, batch_date: dt.date):
    data = json.loads(body)
    if not isinstance(data, list):
        raise ValueError(f"response for {batch_date} is not an item array")
    for item in data:
        item = item if isinstance(item, dict) else {}
        yield _as_int(item.get("product_id")), _as_date(item.get("date")), batch_date


class ApiReader(DataSourceReader):
    def __init__(self, options, fetch, auth):
        self.dates = [d.strip() for d in options.get("dates", "").split(",") if d.strip()]
        if not self.dates:
            raise ValueError("option 'dates' is required (comma separated yyyy-mm-dd)")
        self.fetch, self.auth = fetch, auth

    def partitions(self):
        return [DatePartition(d) for d in self.dates]

    def read(self, partition):
        status, body = fetch_with_retry(self.fetch, self.auth, partition.date)
        if status != 200:
            raise RuntimeError(f"API answered {status} for {partition.date}")
        yield from parse_items(body, dt.date.fromisoformat(partition.date))


def make_api_source(fetch, auth, source_name: str = "stock_api") -> type[DataSource]:
    """A DataSource class bound to ``fetch``/``auth``; register it with ``spark.dataSource.register``."""

    class ApiSource(DataSource):
        @classmethod
        def name(cls):
            return source_name

        def schema(self):
            return SCHEMA

        def reader(self, schema):
            return ApiReader(self.options, fetch, auth)

    return ApiSource
