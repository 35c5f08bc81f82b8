"""Request planning and fetching of price documents.

A run plans one request per registered zone for a window of whole days
before its run date, fetches every request from executors, and lands the raw
responses with their status.  Nothing is parsed here: landed documents are
applied later, and only when the whole run is publishable.

The transport is injected: any picklable object with
``fetch(domain_code, window_start, window_end) -> (http_status, body)``.
:class:`HttpTransport` talks to a market data service over HTTPS; tests and
replays pass their own.  Concurrency is capped by the number of partitions
the requests are spread over.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.parse
import urllib.request

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANDED_SCHEMA = (
    "doc_seq bigint, run_id bigint, bidding_zone string, domain_code string, "
    "window_start string, window_end string, fetched_at timestamp_ntz, "
    "landed_at timestamp_ntz, http_status int, xml string")


def request_plan(zones: DataFrame, as_of: dt.date, days_back: int) -> DataFrame:
    """One request per zone: midnight ``days_back`` days before ``as_of`` up to
    midnight of ``as_of`` itself, both written ``yyyyMMdd0000``."""
    day = F.lit(as_of.isoformat()).cast("date")
    fmt = lambda d: F.concat(F.date_format(d, "yyyyMMdd"), F.lit("0000"))
    return zones.select("bidding_zone", "domain_code",
                        fmt(F.date_sub(day, days_back)).alias("window_start"),
                        fmt(day).alias("window_end"))


class HttpTransport:
    """Fetch day-ahead price documents from a REST endpoint.

    The security token is held only in this object: it never enters a column,
    a query plan or an error message (errors quote the endpoint, not the URL).
    """

    def __init__(self, base_url: str, token: str, timeout: float = 30.0,
                 document_type: str = "A44"):
        self.base_url = base_url
        self._token = token
        self.timeout = timeout
        self.document_type = document_type

    def __repr__(self) -> str:
        return f"HttpTransport({self.base_url!r}, token=<redacted>)"

    def fetch(self, domain_code: str, window_start: str, window_end: str):
        query = urllib.parse.urlencode({
            "securityToken": self._token, "documentType": self.document_type,
            "in_Domain": domain_code, "out_Domain": domain_code,
            "periodStart": window_start, "periodEnd": window_end})
        try:
            with urllib.request.urlopen(f"{self.base_url}?{query}", timeout=self.timeout) as r:
                return r.status, r.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", errors="replace") if e.fp else None
            return e.code, body
        except urllib.error.URLError as e:
            raise ConnectionError(f"request to {self.base_url} failed: {e.reason}") from None


def fetch_documents(requests: DataFrame, transport, run_id: int,
                    max_concurrency: int = 8) -> DataFrame:
    """Fetch every request on executors; one landed row per request.

    ``doc_seq`` orders fetches by their millisecond since 2020 (kept strictly
    increasing within a task).  Its low 22 bits hold the run id modulo 4096 and the
    task's partition, so tasks and runs that fetch at once never share a value.  Requests are
    spread over ``max_concurrency`` partitions, at most 1024, which caps the
    parallel calls to the service.  The result is lazy; land it once (see :func:`land_documents`)
    before parsing, since Spark may re-run a task.
    """
    columns = [c.split()[0] for c in LANDED_SCHEMA.split(", ")]
    # Executors need not import the transport's module: ship it by value.
    module = sys.modules.get(type(transport).__module__)
    if module is not None and module.__name__ not in ("builtins", "__main__"):
        cloudpickle.register_pickle_by_value(module)

    def fetch_partition(batches):
        import pandas as pd
        from pyspark import TaskContext
        fetcher = run_id % 4096 << 10 | TaskContext.get().partitionId()
        origin = pd.Timestamp("2020-01-01")
        last = 0
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                fetched = pd.Timestamp.now(tz="UTC").tz_localize(None)
                status, body = transport.fetch(r.domain_code, r.window_start, r.window_end)
                landed = pd.Timestamp.now(tz="UTC").tz_localize(None)
                last = max(last + 1, (fetched - origin) // pd.Timedelta(milliseconds=1))
                rows.append(dict(doc_seq=last << 22 | fetcher, run_id=run_id,
                                 bidding_zone=r.bidding_zone, domain_code=r.domain_code,
                                 window_start=r.window_start, window_end=r.window_end,
                                 fetched_at=fetched, landed_at=landed,
                                 http_status=int(status), xml=body))
            yield pd.DataFrame(rows, columns=columns)

    spread = requests.repartition(min(max_concurrency, 1024))
    return spread.mapInPandas(fetch_partition, LANDED_SCHEMA)


def http_fetch(transport, run_id: int, max_concurrency: int = 8):
    """A function that fetches planned requests through a transport, for jobs that need whole runs."""
    return lambda requests: fetch_documents(requests, transport, run_id, max_concurrency)


def land_documents(landed: DataFrame, landing: str) -> None:
    """Append fetched responses to the landing folder (one Spark job)."""
    landed.write.mode("append").parquet(landing)


def record_run(spark, runs_path: str, run_id: int, run_kind: str, as_of: dt.date,
               days_back: int, zones_planned: int, started_at: dt.datetime,
               status: str) -> None:
    """Append the run's row to the fetch-run table."""
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame(
        [(run_id, run_kind, as_of, days_back, zones_planned, started_at, finished, status)],
        "run_id bigint, run_kind string, as_of date, days_back int, zones_planned int, "
        "started_at timestamp_ntz, finished_at timestamp_ntz, status string",
    ).write.mode("append").parquet(runs_path)


def fetch_run(spark, zones: DataFrame, fetch, landing: str, runs_path: str, run_id: int,
              as_of: dt.date, days_back: int, run_kind: str = "daily") -> str:
    """Plan, fetch and land one run, then record it; returns the run status.

    ``fetch`` turns planned requests into landed rows (see :func:`http_fetch`).  A failing
    request fails the run: whatever landed before stays in the landing folder, but a failed
    run is never publishable, so none of it is applied.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    plan = request_plan(zones, as_of, days_back)
    planned = plan.count()
    status = "completed"
    try:
        land_documents(fetch(plan), landing)
    except Exception:
        status = "failed"
        raise
    finally:
        record_run(spark, runs_path, run_id, run_kind, as_of, days_back, planned, started, status)
    return status
