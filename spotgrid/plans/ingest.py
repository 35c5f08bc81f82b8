"""Document ingest jobs: validation, flattening, revisions and merges.

The chain, per landed document row::

    validate (from_xml + checks)  ->  blocks  ->  forward-filled slots
        -> applicable runs (semi join)  ->  winning revision per key
        -> staged batch  ->  merge into the date-partitioned history store

Only the last two steps shuffle (by key, then by date).  Jobs that write keep
their store, staging, quarantine and audit tables in a fresh folder below the
session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.operators import documents as docs_op
from spotgrid.operators import quantiles, revisions
from spotgrid.session import new_work_dir, tasks_for
from spotgrid.sources import tables
from spotgrid.sources import requests as req
from spotgrid.sources.store import HistoryStore, stage_batch

# Slots that a task groups by zone and start; many are revisions of the same one.
SLOTS_PER_TASK = 1_000_000


def validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with its verdict and decoded periods."""
    return docs_op.validate_documents(docs_op.spread(tables.price_documents(spark, tables_dir)))


def parsed_once(spark: SparkSession, tables_dir: str, purpose: str) -> DataFrame:
    """Validated documents written once to a fresh folder and read back, for
    jobs that use the verdicts and the slots of the same documents."""
    return parsed_table(validated(spark, tables_dir), f"{new_work_dir(spark, purpose)}/parsed")


def _distinct_ok_blocks(v: DataFrame) -> DataFrame:
    """Blocks of the distinct 'ok' documents (copies removed by document key)."""
    ok = v.where(F.col("verdict") == docs_op.OK).select(
        "doc_seq", "run_id", "bidding_zone", "verdict", "periods").dropDuplicates(["doc_seq"])
    return docs_op.blocks(ok)


def quarantine(v: DataFrame, path: str) -> None:
    """Write the distinct invalid documents with their verdict and body."""
    (v.where(F.col("verdict").isin(*docs_op.INVALID_VERDICTS))
     .select("doc_seq", "run_id", "bidding_zone", "http_status", "landed_at", "verdict", "xml")
     .dropDuplicates(["doc_seq"])
     .write.mode("errorifexists").parquet(path))


def document_validation(spark, tables_dir, work: str | None = None):
    """Verdict and slot count of every distinct landed document.

    Invalid documents go to ``quarantine/`` below the new folder ``work``.
    """
    work = work or new_work_dir(spark, "validation")
    v = parsed_table(validated(spark, tables_dir), f"{work}/parsed")
    quarantine(v, f"{work}/quarantine")
    return docs_op.document_verdicts(v).select("doc_seq", "run_id", "bidding_zone", "verdict", "slot_count")


def parse_points(spark, tables_dir):
    return docs_op.parse_points(_distinct_ok_blocks(validated(spark, tables_dir)))


def period_blocks(spark, tables_dir):
    return docs_op.period_blocks(_distinct_ok_blocks(validated(spark, tables_dir)))


def last_point_wins(spark, tables_dir):
    return docs_op.last_point_wins(_distinct_ok_blocks(validated(spark, tables_dir)))


def expand_grid(spark, tables_dir):
    return docs_op.expand_grid(_distinct_ok_blocks(validated(spark, tables_dir)))


def forward_fill_slots(spark, tables_dir):
    return docs_op.forward_fill_slots(_distinct_ok_blocks(validated(spark, tables_dir))).drop("run_id")


def approx_distinct_slots(spark, tables_dir):
    """Approximate distinct interval starts per zone over all usable documents.

    Copies of a document add no new start, so the sketch needs no dedup.
    """
    v = validated(spark, tables_dir)
    return quantiles.approx_distinct_slots(docs_op.forward_fill_slots(docs_op.blocks(v)))


def publishable_runs(spark, tables_dir):
    v = docs_op.document_verdicts(validated(spark, tables_dir))
    return revisions.publishable_runs(tables.fetch_runs(spark, tables_dir), v)


def _publishable(spark, tables_dir, v: DataFrame, kinds=None) -> DataFrame:
    runs = tables.fetch_runs(spark, tables_dir)
    if kinds is not None:
        runs = runs.where(F.col("run_kind").isin(*kinds))
    pub = revisions.publishable_runs(runs, docs_op.document_verdicts(v))
    return pub.where(F.col("publishable")).select("run_id")


def _applicable_slots(spark, tables_dir, v: DataFrame, kinds=None) -> DataFrame:
    runs = _publishable(spark, tables_dir, v, kinds)
    slots = docs_op.forward_fill_slots(docs_op.blocks(revisions.applicable(v, runs)))
    return slots


def _dealt(slots: DataFrame, v: DataFrame, *keys: str) -> DataFrame:
    """``slots`` of the parsed documents ``v``, dealt out by ``keys`` to as many tasks as their number needs."""
    count = v.agg(F.sum("slot_count")).first()[0] or 0
    return slots.repartition(tasks_for(count, v.sparkSession, SLOTS_PER_TASK), *keys)


def dedup_revisions(spark, tables_dir):
    v = parsed_once(spark, tables_dir, "dedup-revisions")
    return revisions.dedup_revisions(_dealt(_applicable_slots(spark, tables_dir, v), v, *revisions.KEY))


def revision_conflicts(spark, tables_dir):
    v = parsed_once(spark, tables_dir, "revision-conflicts")
    return revisions.revision_conflicts(_dealt(_applicable_slots(spark, tables_dir, v), v, *revisions.KEY))


def upsert_change_log(spark, tables_dir):
    v = parsed_once(spark, tables_dir, "upsert-change-log")
    batch = revisions.dedup_revisions(_applicable_slots(spark, tables_dir, v))
    return revisions.upsert_change_log(tables.price_history(spark, tables_dir), batch)


def revision_impact_daily(spark, tables_dir):
    return revisions.revision_impact_daily(upsert_change_log(spark, tables_dir))


def ingest_audit(spark, tables_dir):
    v = parsed_once(spark, tables_dir, "ingest-audit")
    runs = _publishable(spark, tables_dir, v)
    slots = docs_op.forward_fill_slots(docs_op.blocks(revisions.applicable(v, runs)))
    return revisions.ingest_audit(docs_op.document_verdicts(v), _dealt(slots, v, "run_id", "bidding_zone"), runs)


def late_documents(spark, tables_dir):
    v = docs_op.document_verdicts(
        tables.price_documents(spark, tables_dir).select(
            "doc_seq", "run_id", "bidding_zone", "http_status", "fetched_at", "landed_at",
            F.lit(None).cast("string").alias("verdict"),
            F.lit(None).cast("bigint").alias("slot_count")))
    return revisions.late_documents(v).select(
        "doc_seq", "bidding_zone", "fetched_at", "landed_at", "overtaken_by")


def revision_latency(spark, tables_dir):
    """Per zone, how late documents land and how often that would change a stored price."""
    v = parsed_once(spark, tables_dir, "revision-latency")
    return revisions.revision_latency(docs_op.document_verdicts(v), _applicable_slots(spark, tables_dir, v))


# --- jobs that write the history store -----------------------------------

def parsed_table(v: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Write validated documents once and read them back.

    The jobs below use the parsed documents several times (quarantine,
    publishability, slots, audit); a written table parses each body once,
    cuts the lineage and survives the loss of an executor.  Bodies are kept
    only for invalid documents, which go to the quarantine.  ``by`` names a
    column whose values get a folder each.
    """
    body = F.when(F.col("verdict").isin(*docs_op.INVALID_VERDICTS), F.col("xml"))
    return stage_batch(v.withColumn("xml", body), path, by)


def apply_documents(store: HistoryStore, v: DataFrame, runs: DataFrame, work: str) -> DataFrame:
    """Merge the winning revisions of ``runs``' documents into ``store``; return its history.

    ``v`` holds validated documents (best a :func:`parsed_table`).  Writes
    ``quarantine/`` (invalid documents with their verdict and body), ``staging/`` (the
    batch), ``dates/`` (the dates it touches, merged) and ``audit/`` below ``work``.
    """
    quarantine(v, f"{work}/quarantine")
    runs = stage_batch(runs.select("run_id"), f"{work}/runs")
    slots = docs_op.forward_fill_slots(docs_op.blocks(revisions.applicable(v, runs)))
    batch = stage_batch(revisions.dedup_revisions(slots), f"{work}/staging")
    store.merge(batch, f"{work}/dates")
    (revisions.ingest_audit(docs_op.document_verdicts(v), slots, runs)
     .write.mode("errorifexists").parquet(f"{work}/audit"))
    return store.history()


def backfill_ingest(spark, tables_dir, history: DataFrame | None = None, work: str | None = None):
    """Apply every publishable backfill run to the stored history; return it all.

    ``history`` continues what an earlier call returned; by default the stored prices.
    Applying the same runs again changes no row.  ``work`` is a new folder for the
    store, the quarantine, the staged batch and the audit.
    """
    work = work or new_work_dir(spark, "backfill")
    v = parsed_table(validated(spark, tables_dir), f"{work}/parsed")
    runs = _publishable(spark, tables_dir, v, kinds=["backfill"])
    history = tables.price_history(spark, tables_dir) if history is None else history
    return apply_documents(HistoryStore(spark, f"{work}/history", history), v, runs, work)


def upsert_prices(spark, tables_dir, run_id=None):
    """Merge one run's winning slots (default: the first publishable run)."""
    work = new_work_dir(spark, "upsert")
    v = parsed_table(validated(spark, tables_dir), f"{work}/parsed")
    runs = _publishable(spark, tables_dir, v)
    if run_id is None:
        first = runs.agg(F.min("run_id")).first()[0]
        run_id = -1 if first is None else first
    chosen = runs.where(F.col("run_id") == F.lit(run_id))
    store = HistoryStore(spark, f"{work}/history", tables.price_history(spark, tables_dir))
    return apply_documents(store, v, chosen, work)


def repeated_backfill(spark, tables_dir, work: str | None = None, repeats: int = 1):
    """Keep one living history: each run date's publishable runs are a call on what the last one left.

    A key keeps the ``period_end`` of the first call that had it and takes the price of the
    last.  A call's quarantine, batch and audit lie in ``call-<date>`` below the new folder ``work``.
    The last call is made ``repeats`` times, which changes nothing.
    """
    work = work or new_work_dir(spark, "repeated-backfill")
    fetched = tables.fetch_runs(spark, tables_dir).select("run_id", "as_of")
    # A folder for each run date, so that a call reads its own documents only.
    v = parsed_table(validated(spark, tables_dir).join(fetched, "run_id", "left"), f"{work}/parsed", by="as_of")
    runs = stage_batch(_publishable(spark, tables_dir, v).join(fetched, "run_id"), f"{work}/runs")
    store = HistoryStore(spark, f"{work}/history", tables.price_history(spark, tables_dir))
    days = sorted(r.as_of for r in runs.select("as_of").distinct().collect())
    for call, day in enumerate(days + days[-1:] * (repeats - 1)):
        apply_documents(store, v.where(F.col("as_of") == day), runs.where(F.col("as_of") == day), f"{work}/call-{call}-{day}")
    return store.history()


def price_versions(spark, tables_dir):
    """Every price an interval has had, with the time from which and until which it was the known one."""
    v = parsed_once(spark, tables_dir, "price-versions")
    return revisions.price_versions(tables.price_history(spark, tables_dir), _applicable_slots(spark, tables_dir, v), v)


class RunRefused(RuntimeError):
    """A run with a failed request or an invalid answer; it changed nothing."""


def daily_price_run(spark, zones: DataFrame, history: DataFrame, fetch: Callable[[DataFrame], DataFrame],
                    as_of: dt.date, days_back: int = 7, work: str | None = None) -> DataFrame:
    """One whole update: request every zone's prices, land the answers, merge them into ``history``.

    ``fetch`` turns planned requests into landed rows (see :func:`spotgrid.sources.requests.http_fetch`).
    The raw answers lie in ``landing/`` below the new folder ``work`` before any is parsed.
    Unless every request was answered with a valid document, all of them are refused.
    Returns the whole resulting history.
    """
    work = work or new_work_dir(spark, "daily-run")
    plan = req.request_plan(zones, as_of, days_back)
    req.land_documents(fetch(plan), f"{work}/landing")
    landed = spark.read.schema(tables.PRICE_DOCUMENTS).parquet(f"{work}/landing")
    v = parsed_table(docs_op.validate_documents(docs_op.spread(landed)), f"{work}/parsed")
    invalid = v.where(F.col("verdict").isin(*docs_op.INVALID_VERDICTS))
    missing = plan.join(v, ["bidding_zone", "domain_code"], "left_anti")
    refused = [df.select("bidding_zone").distinct().count() for df in (invalid, missing)]
    if any(refused):
        quarantine(v, f"{work}/quarantine")
        raise RunRefused(f"{refused[0]} zones with a failed request or an invalid answer, {refused[1]} without any; see {work}")
    store = HistoryStore(spark, f"{work}/history", history)
    return apply_documents(store, v, v.select("run_id").distinct(), work)


AS_OF = dt.datetime(2026, 10, 28, 0, 0, 0)


def history_as_of(spark, tables_dir, as_of: dt.datetime = AS_OF):
    """The history as it stood at ``as_of``: stored rows plus every run that was
    publishable (judged on all its documents) and wholly fetched by then."""
    work = new_work_dir(spark, "as-of")
    v = parsed_table(validated(spark, tables_dir), f"{work}/parsed")
    cutoff = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    fetched = (tables.price_documents(spark, tables_dir).groupBy("run_id")
               .agg(F.max("fetched_at").alias("_last")).where(F.col("_last") <= cutoff))
    runs = _publishable(spark, tables_dir, v).join(fetched.select("run_id"), "run_id", "left_semi")
    store = HistoryStore(spark, f"{work}/history", tables.price_history(spark, tables_dir))
    return apply_documents(store, v.where(F.col("fetched_at") <= cutoff), runs, work)


RUN_DATE = dt.date(2026, 10, 29)


def request_plan(spark, tables_dir, as_of: dt.date = RUN_DATE, days_back: int = 7):
    """One price request per registered zone for a run date and lookback."""
    return req.request_plan(tables.market_zones(spark, tables_dir), as_of, days_back)
