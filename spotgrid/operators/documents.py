"""Validation and flattening of landed price documents.

A landed document is one response body (``xml``) with its fetch metadata.  The
body is parsed once with Spark's XML reader against a declared schema whose
leaves are all strings, then checked and decoded with built-in expressions.
Everything up to the forward-filled slots happens inside the document's own
row -- higher-order array functions over its periods and points -- so parsing,
grid expansion and filling need no shuffle; the first exchange is the
resolution of revisions by zone and interval.

Structure read from a body (in the price publication namespace)::

    TimeSeries*  /  Period*  / timeInterval/start, timeInterval/end,
                               resolution (PT<m>M), Point* / position, price.amount

``series_idx``, ``period_idx`` and ``point_idx`` are the 0-based positions of a
TimeSeries in the document, a Period in its TimeSeries and a Point in its
Period.  A *block* is one Period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Namespace of day-ahead price publication documents.
PRICE_NAMESPACE = "urn:iec62325.351:tc57wg16:451-3:publicationdocument:7:3"

# Leaves stay strings so that every value can be validated before it is cast.
# The corrupt-record column must come last for the parser to fill the rest.
XML_SCHEMA = (
    "TimeSeries array<struct<Period: array<struct<"
    "timeInterval: struct<start: string, end: string>, resolution: string, "
    "Point: array<struct<position: string, `price.amount`: string>>>>>>, "
    "_xmlns string, _corrupt_record string")
BYTE_ORDER_MARK = "\ufeff"
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

# Verdicts, in the order they are checked.
ERROR_STATUS, MALFORMED, NO_DATA = "error_status", "malformed", "no_data"
BAD_RESOLUTION, BAD_VALUE, OK = "bad_resolution", "bad_value", "ok"
INVALID_VERDICTS = (ERROR_STATUS, MALFORMED, BAD_RESOLUTION, BAD_VALUE)

_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})Z$"
_RESOLUTION = r"^PT([0-9]+)M$"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_NAN = r"^(?i)[+-]?nan$"
# What may stand before the root element or after it, beside white space.
_ASIDES = r"(?s)<!--.*?-->|<\?.*?\?>"
# Name of the root element, with its prefix, in a body without asides.
_NAME = r"[A-Za-z_][A-Za-z0-9_.-]*"
_ROOT = r"^[\s\x{FEFF}]*(?:<!DOCTYPE[^>\[]*(?:\[[^\]]*\]\s*)?>\s*)?<((?:(" + _NAME + r"):)?" + _NAME + ")"

PERIOD_TYPE = (
    "struct<series_idx:int,period_idx:int,block_start:timestamp_ntz,"
    "block_end:timestamp_ntz,resolution_minutes:int,slot_count:int,"
    "points:array<struct<point_idx:int,position:int,price_eur_mwh:double>>>")


def _without_asides(xml: Column) -> Column:
    """The body without comments, its XML declaration and other instructions."""
    return F.regexp_replace(xml, _ASIDES, "")


def _default_namespace(xml: Column) -> Column:
    """Rewrite a body whose root prefix is bound to the price namespace so that
    the namespace is the default one; Spark's XML reader matches element names
    without prefixes.  Any other body is returned unchanged."""
    prefix = F.regexp_extract(_without_asides(xml), _ROOT, 2)
    declaration = F.concat(F.lit("xmlns:"), prefix, F.lit(r"(\s*=\s*[\"']" + PRICE_NAMESPACE + r"[\"'])"))
    bound = (prefix != "") & F.regexp_like(xml, declaration)
    rewritten = F.replace(
        F.replace(F.regexp_replace(xml, declaration, F.lit("xmlns$1")),
                  F.concat(F.lit("<"), prefix, F.lit(":")), F.lit("<")),
        F.concat(F.lit("</"), prefix, F.lit(":")), F.lit("</"))
    # Most bodies declare no prefix at all; a substring test keeps the regular
    # expressions off them.
    return F.when(~xml.contains("xmlns:"), xml).when(bound, rewritten).otherwise(xml)


def _ends_with_root(xml: Column) -> Column:
    """Whether only white space, comments and instructions follow the root element.

    Spark's XML reader stops at the root's end tag, so what follows is checked here.
    """
    body = _without_asides(xml)
    root = F.regexp_extract(body, _ROOT, 1)
    closing = F.regexp_extract(F.substring(F.rtrim(body, F.lit(" \t\r\n")), -200, 200), r"</([^<>\s]+)\s*>$", 1)
    return (root != "") & ((closing == root) | body.rlike(_ROOT + r"[^<>]*/>\s*$"))


def _wall_time(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mmZ`` as naive UTC wall time; null when not a valid time."""
    t = F.trim(text)
    part = lambda i: F.regexp_extract(t, _TIME, i).cast("int")
    return F.when(t.rlike(_TIME), F.try_make_timestamp_ntz(
        part(1), part(2), part(3), part(4), part(5), F.lit(0)))


def _minutes(resolution: Column) -> Column:
    r = F.trim(resolution)
    return F.when(r.rlike(_RESOLUTION),
                  F.regexp_extract(r, _RESOLUTION, 1).try_cast("int"))


def _price(text: Column) -> Column:
    """Decimal text as a double; 'NaN' and anything else as null."""
    t = F.trim(text)
    return F.when(t.rlike(_DECIMAL), t.cast("double"))


def _all_periods(doc: Column) -> Column:
    """Every Period of the document with its series and period index."""
    return F.flatten(F.transform(
        F.coalesce(doc["TimeSeries"], F.array()),
        lambda ts, i: F.transform(
            F.coalesce(ts["Period"], F.array()),
            lambda p, j: F.struct(i.alias("series_idx"), j.alias("period_idx"),
                                  p.alias("p")))))


def _decode_period(e: Column) -> Column:
    """Decode one Period once: typed values plus the flags validation needs."""
    p = e["p"]
    start = _wall_time(p["timeInterval"]["start"])
    end = _wall_time(p["timeInterval"]["end"])
    m = _minutes(p["resolution"])
    n = F.when(m > 0, F.greatest(F.lit(0), F.floor(
        F.try_divide(F.timestamp_diff("MINUTE", start, end), m)))).cast("int")

    def point(pt, k):
        pos, price = F.trim(pt["position"]), F.trim(pt["price.amount"])
        pos_ok = F.coalesce(pos.rlike(_INTEGER), F.lit(False))
        is_decimal = F.coalesce(price.rlike(_DECIMAL), F.lit(False))
        price_ok = is_decimal | F.coalesce(price.rlike(_NAN), F.lit(False))
        return F.struct(k.alias("point_idx"),
                        F.when(pos_ok, pos.try_cast("int")).alias("position"),
                        F.when(is_decimal, price.cast("double")).alias("price_eur_mwh"),
                        (pos_ok & price_ok).alias("ok"))

    points = F.transform(F.coalesce(p["Point"], F.array()), point)
    res = p["resolution"]
    bad_value = (start.isNull() | end.isNull() | res.isNull()
                 | F.exists(points, lambda x: ~x["ok"]))
    return F.struct(e["series_idx"].alias("series_idx"), e["period_idx"].alias("period_idx"),
                    start.alias("block_start"), end.alias("block_end"),
                    m.alias("resolution_minutes"), n.alias("slot_count"),
                    points.alias("points"),
                    (res.isNotNull() & F.coalesce(m <= 0, F.lit(True))).alias("bad_resolution"),
                    bad_value.alias("bad_value"))


def spread(documents: DataFrame) -> DataFrame:
    """Spread bodies over all task slots when the scan yields fewer partitions.

    Parsing is CPU-bound and a scan splits only at file or row-group bounds, so
    a few large files would parse in a few tasks.  A wide scan is left as it is.
    """
    slots = documents.sparkSession.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() < slots:
        return documents.repartition(slots)
    return documents


def _pin(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name``, evaluated once per row.

    Projections that reference an expensive column are merged by the
    optimizer, which would evaluate it again at every reference; a generator
    over a one-element array is a boundary it keeps.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def validate_documents(documents: DataFrame) -> DataFrame:
    """Classify every landed row and decode the periods of usable documents.

    Returns the document metadata plus ``verdict`` (first that applies:
    error_status, malformed, no_data, bad_resolution, bad_value, ok),
    ``slot_count`` (slots an 'ok' document yields, else null) and ``periods``
    (decoded blocks of an 'ok' document, else null); the body is kept for
    quarantine and pruned wherever it is not selected.  One row per input row:
    repeated landings are not removed here.  The body is parsed once and each
    Period decoded once.
    """
    xml = F.col("xml")
    parse = F.when((F.col("http_status") == 200) & xml.isNotNull(),
                   F.from_xml(F.ltrim(_default_namespace(xml), F.lit(BYTE_ORDER_MARK)), XML_SCHEMA, XML_OPTIONS))
    staged = _pin(documents, "_doc", parse)
    staged = _pin(staged, "_dec", F.transform(_all_periods(F.col("_doc")), _decode_period))
    malformed = (xml.isNull() | F.col("_doc").isNull()
                 | F.col("_doc._corrupt_record").isNotNull()
                 | ~_ends_with_root(xml))
    no_data = (F.coalesce(F.col("_doc._xmlns"), F.lit("")) != PRICE_NAMESPACE) | \
        (F.size("_dec") == 0)
    verdict = (F.when(F.col("http_status") != 200, F.lit(ERROR_STATUS))
               .when(malformed, F.lit(MALFORMED))
               .when(no_data, F.lit(NO_DATA))
               .when(F.exists("_dec", lambda d: d["bad_resolution"]), F.lit(BAD_RESOLUTION))
               .when(F.exists("_dec", lambda d: d["bad_value"]), F.lit(BAD_VALUE))
               .otherwise(F.lit(OK)))
    staged = _pin(staged, "verdict", verdict)
    periods = F.when(F.col("verdict") == OK, F.transform("_dec", lambda d: F.struct(
        d["series_idx"].alias("series_idx"), d["period_idx"].alias("period_idx"),
        d["block_start"].alias("block_start"), d["block_end"].alias("block_end"),
        d["resolution_minutes"].alias("resolution_minutes"),
        d["slot_count"].alias("slot_count"),
        F.transform(d["points"], lambda x: F.struct(
            x["point_idx"].alias("point_idx"), x["position"].alias("position"),
            x["price_eur_mwh"].alias("price_eur_mwh"))).alias("points"))))
    return (staged.withColumn("periods", periods)
            .withColumn("slot_count", F.aggregate(
                "periods", F.lit(0).cast("bigint"),
                lambda acc, p: acc + p["slot_count"].cast("bigint")))
            .drop("_doc", "_dec"))


def document_verdicts(validated: DataFrame) -> DataFrame:
    """One row per distinct ``doc_seq`` with its verdict and slot count.

    Repeated landings are identical rows, so keeping any one is exact; the
    exchange carries only these small metadata rows, never a body.
    """
    return (validated.select("doc_seq", "run_id", "bidding_zone", "http_status", "fetched_at",
                             "landed_at", "verdict", "slot_count")
            .dropDuplicates(["doc_seq"]))


def blocks(validated: DataFrame) -> DataFrame:
    """One row per Period of every 'ok' row (narrow: an explode, no shuffle)."""
    return (validated.where(F.col("verdict") == OK)
            .select("doc_seq", "run_id", "bidding_zone", F.explode("periods").alias("b"))
            .select("doc_seq", "run_id", "bidding_zone", "b.*"))


def period_blocks(block_rows: DataFrame) -> DataFrame:
    """Each Period's interval, resolution, slot count and Point count."""
    return block_rows.select(
        "doc_seq", "bidding_zone", "series_idx", "period_idx", "block_start", "block_end",
        "resolution_minutes", F.col("slot_count").cast("bigint").alias("slot_count"),
        F.size("points").cast("bigint").alias("point_count"))


def parse_points(block_rows: DataFrame) -> DataFrame:
    """One row per published Point; a Period without Points gives one null row."""
    return (block_rows
            .select("doc_seq", "bidding_zone", "series_idx", "period_idx", "block_start",
                    "block_end", "resolution_minutes", F.explode_outer("points").alias("pt"))
            .select("doc_seq", "bidding_zone", "series_idx", "period_idx",
                    F.col("pt.point_idx").alias("point_idx"), "block_start", "block_end",
                    "resolution_minutes", F.col("pt.position").alias("position"),
                    F.col("pt.price_eur_mwh").alias("price_eur_mwh")))


def _sorted_points(points: Column) -> Column:
    return F.array_sort(F.transform(points, lambda x: F.struct(
        x["position"].alias("pos"), x["point_idx"].alias("idx"),
        x["price_eur_mwh"].alias("price"))))


def _last_per_position(sorted_col: str) -> Column:
    """Entries of a (pos, idx)-sorted array that are the last listed at their position."""
    return F.filter(sorted_col, lambda x, j: (j == F.size(sorted_col) - 1)
                    | (F.get(F.col(sorted_col), j + 1)["pos"] != x["pos"]))


def last_point_wins(block_rows: DataFrame) -> DataFrame:
    """One row per Period and distinct position: the price listed last and how
    many Points share the position (out-of-range positions included).

    In the (position, point_idx)-sorted points, the first and the last entry
    of each position pair up one to one, so the count is their distance.
    """
    srt = block_rows.withColumn("_s", _sorted_points(F.col("points")))
    last = F.size("_s") - 1
    idx = F.sequence(F.lit(0), last)
    at = lambda j: F.get(F.col("_s"), j)
    firsts = F.filter(idx, lambda j: (j == 0) | (at(j - 1)["pos"] != at(j)["pos"]))
    lasts = F.filter(idx, lambda j: (j == last) | (at(j + 1)["pos"] != at(j)["pos"]))
    kept = F.when(F.size("_s") > 0, F.zip_with(lasts, firsts, lambda l, f: F.struct(
        at(l)["pos"].alias("position"), at(l)["price"].alias("price_eur_mwh"),
        (l - f + 1).cast("bigint").alias("listed"))))
    return (srt.select("doc_seq", "bidding_zone", "series_idx", "period_idx",
                       F.explode(kept).alias("k"))
            .select("doc_seq", "bidding_zone", "series_idx", "period_idx", "k.*"))


def _slot_times(df: DataFrame) -> DataFrame:
    start = F.timestamp_add("MINUTE", (F.col("position") - 1) * F.col("resolution_minutes"),
                            F.col("block_start"))
    return (df.withColumn("period_start", start)
            .withColumn("period_end", F.timestamp_add("MINUTE", F.col("resolution_minutes"),
                                                      F.col("period_start"))))


def expand_grid(block_rows: DataFrame) -> DataFrame:
    """The regular grid of every Period: slots 1..n, without prices."""
    grid = (block_rows.where(F.col("slot_count") > 0)
            .withColumn("position", F.explode(F.sequence(F.lit(1), F.col("slot_count")))))
    return _slot_times(grid).select("doc_seq", "bidding_zone", "series_idx", "period_idx",
                                    "position", "period_start", "period_end")


def _filled_slots(n: Column) -> Column:
    """Slots 1..n with the forward-filled price, from the kept points ``_k``.

    The kept points are the last listed at each in-range position, sorted by
    position; each covers the slots up to the next kept position.  Slots before
    the first kept point have no price.  Cost is linear in slots plus points.
    """
    slot = lambda i, price: F.struct(i.alias("position"), price.alias("price_eur_mwh"))
    null_price = F.lit(None).cast("double")
    lead_end = F.coalesce(F.get(F.col("_k"), 0)["pos"] - 1, n)
    leading = F.when(lead_end >= 1, F.transform(F.sequence(F.lit(1), lead_end),
                                                lambda i: slot(i, null_price))) \
        .otherwise(F.array().cast("array<struct<position:int,price_eur_mwh:double>>"))
    runs = F.transform("_k", lambda x, j: F.transform(
        F.sequence(x["pos"], F.coalesce(F.get(F.col("_k"), j + 1)["pos"] - 1, n)),
        lambda i: slot(i, x["price"])))
    return F.concat(leading, F.flatten(runs))


def forward_fill_slots(block_rows: DataFrame) -> DataFrame:
    """Every slot of every Period with the last price published at or before it.

    The fill restarts in each Period; positions 0 and beyond the grid never
    seed it; a 'NaN' price is carried as null.
    """
    n = F.col("slot_count")
    in_range = F.filter("points", lambda x: (x["position"] >= 1) & (x["position"] <= n))
    staged = (block_rows.where(n > 0)
              .withColumn("_s", _sorted_points(in_range))
              .withColumn("_k", _last_per_position("_s"))
              .withColumn("_slot", F.explode(_filled_slots(n))))
    return _slot_times(staged.select("doc_seq", "run_id", "bidding_zone", "series_idx",
                                     "period_idx", "block_start", "resolution_minutes",
                                     F.col("_slot.position").alias("position"),
                                     F.col("_slot.price_eur_mwh").alias("price_eur_mwh"))) \
        .select("doc_seq", "run_id", "bidding_zone", "series_idx", "period_idx", "position",
                "period_start", "period_end", "price_eur_mwh")
