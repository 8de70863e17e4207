"""Fetching a day's statistics, details and events through the API client, with stored attempts standing in for the API."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.arrow_rows import map_partitions
from reelstat.sources import api
from reelstat.sources.tables import Tables
from reelstat.workspace import run_folder

PULL = ["media_id", "run_date", "endpoint", "pull_id"]
#: The last answer to each request; ``records`` counts what a lookup or a finished pull delivered, on its last request.
ANSWER = "media_id string, run_date date, endpoint string, pull_id long, page int, attempts long, wait_seconds long, succeeded boolean, status int, body string, records long"


def stored_attempts(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Attempts of all endpoints in one shape, numbered by ``nth`` and ``fetch_id``; lookups have neither pull nor page."""
    lookups = responses.select(
        "media_id", "run_date", "endpoint", F.lit(None).cast("long").alias("pull_id"), F.lit(None).cast("int").alias("page"), F.unix_micros("requested_at").alias("nth"), "fetch_id", "status", "body"
    )
    return lookups.unionByName(pages.select("media_id", "run_date", F.lit("events").alias("endpoint"), "pull_id", "page", F.col("attempt").cast("long").alias("nth"), "fetch_id", "status", "body"))


class StoredAnswers:
    """Answers the requests of one pull or lookup from its stored attempts, which come in the order of the pages.

    Attempts beyond the stored ones time out. Only those of one page are held.
    """

    def __init__(self, attempts: Iterator[tuple]):
        self.pages = groupby(attempts, lambda row: row[4] or 0)
        self.page, self.answers = -1, []

    def __call__(self, request: api.Request, attempt: int) -> tuple[int | None, str | None]:
        wanted = request.page or 0
        while self.page < wanted:
            self.page, rows = next(self.pages, (math.inf, ()))
            self.answers = [row[-2:] for row in rows]
        known = self.page == wanted and attempt <= len(self.answers)
        return self.answers[attempt - 1] if known else (None, None)


def fetch_answers(attempts: DataFrame) -> DataFrame:
    """The last answer to every request that the client makes.

    A task reads the attempts of its pulls in the order in which the client asks
    for them, however long a pull is. Waits are counted, not slept.
    """
    skip = lambda seconds: None

    def fetch(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (media_id, run_date, endpoint, pull_id), stored in groupby(rows, itemgetter(0, 1, 2, 3)):
            answers, records = StoredAnswers(stored), 0
            if endpoint == "events":
                asked = api.pull_pages(answers, media_id, pause=skip)
            else:
                asked = [(None, api.ask(answers, api.Request(endpoint, media_id), skip))]
            for page, answer in asked:
                records += len(answer.content or []) if endpoint == "events" else bool(answer.content)
                over = endpoint != "events" or answer.content == []
                last = answer.content is not None, answer.status, answer.body, records if over else 0
                yield media_id, run_date, endpoint, pull_id, page, answer.attempts, answer.wait_seconds, *last

    sent = attempts.select(*PULL, "page", "nth", "fetch_id", "status", "body").repartition(*PULL).sortWithinPartitions(*PULL, "page", "nth", "fetch_id")
    return map_partitions(sent, fetch, ANSWER)


def fetch_report(answers: DataFrame) -> DataFrame:
    """Requests, attempts, failures, delivered records and waits of each video, run day and endpoint."""
    return answers.groupBy("media_id", "run_date", "endpoint").agg(
        F.count("*").alias("requests"),
        F.sum("attempts").alias("attempts"),
        F.count_if(~F.col("succeeded")).alias("failed"),
        F.sum("records").alias("records"),
        F.sum("wait_seconds").alias("wait_seconds"),
    )


def api_fetch_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch everything that was asked for registered videos, store the answers and report on them."""
    t = Tables(spark, tables_dir)
    attempts = stored_attempts(t.media_responses(), t.event_pages()).join(t.media_registry().select("media_id"), "media_id", "left_semi")
    store = f"{run_folder(spark, 'fetch')}/answers"
    answers = fetch_answers(attempts)
    answers.write.partitionBy("endpoint").parquet(store)
    return fetch_report(spark.read.schema(answers.schema).parquet(store))


# The same counts by ranking the stored attempts instead of asking for them.
_WAITS_SQL = "sum(CASE WHEN status = 429 THEN 60 ELSE n END)"
API_FETCH_REPLAY_SQL = f"""
WITH stored AS (
  SELECT media_id, run_date, endpoint, -1 AS pull_id, 0 AS page, requested_at AS sent, 0 AS attempt, fetch_id, status, body,
         status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AS ok FROM media_responses
  UNION ALL
  SELECT media_id, run_date, 'events', pull_id, page, NULL, attempt, fetch_id, status, body,
         status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY' FROM event_pages
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY media_id, run_date, endpoint, pull_id, page ORDER BY sent, attempt, fetch_id) AS n
  FROM stored WHERE media_id IN (SELECT media_id FROM media_registry)
), asked AS (
  SELECT g.*, 3 AS most FROM (SELECT DISTINCT media_id, run_date, endpoint, pull_id, page FROM ranked
    UNION SELECT media_id, run_date, endpoint, pull_id, page + 1 FROM ranked WHERE endpoint = 'events'
    UNION SELECT media_id, run_date, endpoint, pull_id, 1 FROM ranked WHERE endpoint = 'events') g
), tried AS (
  SELECT a.media_id, a.run_date, a.endpoint, a.pull_id, a.page, t.n, r.status, r.body, coalesce(r.ok, false) AS ok
  FROM asked a CROSS JOIN (SELECT unnest([1, 2, 3]) AS n) t LEFT JOIN ranked r
    ON (r.media_id, r.run_date, r.endpoint, r.pull_id, r.page, r.n) = (a.media_id, a.run_date, a.endpoint, a.pull_id, a.page, t.n)
), ended AS (
  SELECT *, coalesce(min(CASE WHEN ok THEN n END) OVER (PARTITION BY media_id, run_date, endpoint, pull_id, page), 3) AS last FROM tried
), request AS (
  SELECT media_id, run_date, endpoint, pull_id, page, max(last) AS attempts, bool_or(ok AND n = last) AS ok,
         coalesce({_WAITS_SQL} FILTER (WHERE n < last), 0) AS waits, max(CASE WHEN ok AND n = last THEN body END) AS body
  FROM ended GROUP BY ALL
), sized AS (
  SELECT *, CASE WHEN NOT ok THEN NULL WHEN endpoint = 'events' THEN json_array_length(body) ELSE least(len(json_keys(body)), 1) END AS records FROM request
), made AS (
  SELECT *, coalesce(min(CASE WHEN coalesce(records, 0) = 0 THEN page END) OVER (PARTITION BY media_id, run_date, endpoint, pull_id), page) AS final FROM sized
), counted AS (
  SELECT *, endpoint <> 'events' OR bool_or(page = final AND ok) OVER (PARTITION BY media_id, run_date, endpoint, pull_id) AS finished FROM made WHERE page <= final
)
SELECT media_id, run_date, endpoint, count(*) AS requests, CAST(sum(attempts) AS BIGINT) AS attempts, count(*) FILTER (WHERE NOT ok) AS failed,
       CAST(coalesce(sum(records) FILTER (WHERE finished), 0) AS BIGINT) AS records, CAST(sum(waits) AS BIGINT) AS wait_seconds
FROM counted GROUP BY media_id, run_date, endpoint
"""
