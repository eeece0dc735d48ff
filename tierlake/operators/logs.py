"""Log records and log lines: decode, route, re-encode, flatten and count.

A packed log record is ``(record_id, data)`` where ``data`` is base64 of a
gzip stream of a JSON envelope ``{messageType, logGroup, logStream,
logEvents: [{id, timestamp, message}]}``. Every function here is a
row-by-row transform (no shuffle), so it runs unchanged on a batch
DataFrame or a streaming one, and one bad record never affects another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.codecs import base64_line, decode_payload, pack_payload

OK = "Ok"
DROPPED = "Dropped"
FAILED = "ProcessingFailed"

DATA_MESSAGE = "DATA_MESSAGE"
CONTROL_MESSAGE = "CONTROL_MESSAGE"

UNKNOWN_TYPE = "unknown_type"
MISSING_EVENTS = "missing_events"
MISSING_MESSAGE = "missing_message"

CRLF = "\r\n"


def decode_records(records: DataFrame, data_col: str = "data") -> DataFrame:
    """Add ``__env`` (the fields of :data:`~tierlake.functions.codecs.DECODED`) to each record."""
    return records.withColumn("__env", decode_payload(F.col(data_col)))


def _has_missing_message(events: Column) -> Column:
    # array_join silently skips NULL elements, so they are tested explicitly.
    return F.exists(events, lambda e: e.isNull() | e["message"].isNull())


def route(decoded: DataFrame, hook: Callable[[Column], Column] | None = None) -> DataFrame:
    """Add ``result``, ``reason`` (first failing stage, NULL unless failed) and, only for Ok,
    ``messages`` and ``text`` (these joined by CR LF). A ``hook`` turns a record's messages,
    an array of text, into those to deliver."""
    mtype = F.col("__env.message_type")
    events = F.col("__env.events")
    reason = (F.when(F.col("__env.failure").isNotNull(), F.col("__env.failure"))
              .when(mtype == CONTROL_MESSAGE, F.lit(None))
              .when(mtype.isNull() | (mtype != DATA_MESSAGE), F.lit(UNKNOWN_TYPE))
              .when(events.isNull(), F.lit(MISSING_EVENTS))
              .when(_has_missing_message(events), F.lit(MISSING_MESSAGE)))
    result = (F.when(F.col("__env.failure").isNull() & (mtype == CONTROL_MESSAGE), F.lit(DROPPED))
              .when(reason.isNull(), F.lit(OK))
              .otherwise(F.lit(FAILED)))
    messages = F.transform(events, lambda e: e["message"])
    return (decoded.withColumn("reason", reason).withColumn("result", result)
            .withColumn("messages", F.when(result == OK, F.coalesce(F.array_compact(hook(messages)), F.array())
                                          if hook else messages))
            .withColumn("text", F.array_join("messages", CRLF)))


def routed_records(records: DataFrame, hook: Callable[[Column], Column] | None = None) -> DataFrame:
    """Records with ``result``, ``reason`` and ``text`` (Ok payload before encoding)."""
    return route(decode_records(records), hook)


def transform_records(records: DataFrame) -> DataFrame:
    """``(record_id, result, data)``: one row per input row; only Ok rows carry data,
    the base64 of the messages joined by CR LF."""
    r = routed_records(records)
    return r.select("record_id", "result",
                    F.when(F.col("result") == OK, base64_line(F.col("text"))).alias("data"))


def envelope_fields(records: DataFrame) -> DataFrame:
    """Per record: whether it decodes, and its type, group, stream and event count."""
    events = F.col("__env.events")
    return decode_records(records).select(
        "record_id", F.col("__env.failure").isNull().alias("decoded"), "__env.message_type", "__env.log_group",
        "__env.log_stream", F.when(events.isNotNull(), F.size(events)).cast("int").alias("event_count"))


def flatten_events(records: DataFrame) -> DataFrame:
    """One row per event of every decodable record whose logEvents is a list."""
    e = decode_records(records).select("record_id", F.posexplode("__env.events").alias("position", "e"))
    return e.select(
        "record_id", F.col("position").cast("int").alias("position"),
        F.col("e.id").alias("event_id"),
        # Epoch milliseconds as a UTC clock value, whatever the session time zone.
        F.expr("timestampadd(MILLISECOND, e.timestamp, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
        .alias("event_ts"),
        F.col("e.message").alias("message"),
    )


def failed_records(records: DataFrame) -> DataFrame:
    """Records routed ProcessingFailed, with the first failing stage and the original data."""
    r = routed_records(records).where(F.col("result") == FAILED)
    return r.select("record_id", "reason", "data")


def route_counts(records: DataFrame) -> DataFrame:
    """Records per routing result, repeats included."""
    return (transform_records(records).groupBy("result")
            .agg(F.count(F.lit(1)).alias("record_count")))


# ---- raw log lines ---------------------------------------------------------

LOADER_GROUP = "/fn/source-loader"
ERROR_TERM = "Error"
REJECT_PATTERN = r"^Error writing (\S+) row"


def error_events(lines: DataFrame, term: str = ERROR_TERM, group: str = LOADER_GROUP) -> DataFrame:
    """Events of ``group`` whose message contains ``term`` (case-sensitive), as forwarded."""
    return (lines.where((F.col("log_group") == group) & F.col("message").contains(term))
            .select("event_id", "log_stream", "event_ts", "message"))


def reject_events(lines: DataFrame, group: str = LOADER_GROUP) -> DataFrame:
    """Rejected-row error events of the loader, with the entity named in the line."""
    return (lines.where((F.col("log_group") == group) & F.col("message").rlike(REJECT_PATTERN))
            .select("event_id", "event_ts", "log_stream",
                    F.regexp_extract("message", REJECT_PATTERN, 1).alias("entity")))


VALUES_START, VALUES_END, VALUES_BREAK = "values('", "')", "', '"


def rejected_rows(lines: DataFrame, group: str = LOADER_GROUP) -> DataFrame:
    """The values of each row that the loader could not insert, once per event.

    ``row_values`` holds the texts as logged, in order: what lies between the
    opening ``values('`` and the ``')`` at the end, cut at every ``', '``. It
    is NULL where a message lacks either end.
    """
    message = F.col("message")
    first = F.instr(message, VALUES_START) + len(VALUES_START)
    length = F.char_length(message) - len(VALUES_END) - first + 1
    readable = message.contains(VALUES_START) & message.endswith(VALUES_END) & (length >= 0)
    return (lines.where((F.col("log_group") == group) & message.rlike(REJECT_PATTERN))
            .select("event_id", F.regexp_extract("message", REJECT_PATTERN, 1).alias("entity"), "event_ts",
                    F.when(readable, F.split(F.substring(message, first, length), VALUES_BREAK))
                    .alias("row_values"))
            .dropDuplicates(["event_id"]))


def mask_values(messages: Column) -> Column:
    """Messages of a record with the customers' values cut out of rejected-row errors."""
    def mask(message: Column) -> Column:
        names_values = message.startswith("Error writing ") & message.contains("values(")
        return F.when(names_values, F.concat(F.substring_index(message, "values(", 1), F.lit("values(***)"))
                      ).otherwise(message)
    return F.transform(messages, mask)


def reject_counts(lines: DataFrame) -> DataFrame:
    """Distinct rejected-row events per entity (redelivered copies count once)."""
    return (reject_events(lines).groupBy("entity")
            .agg(F.countDistinct("event_id").alias("rejected_rows")))


def errors_per_hour(lines: DataFrame) -> DataFrame:
    """Distinct loader error events per hour of event time."""
    return (error_events(lines).groupBy(F.date_trunc("hour", "event_ts").cast("timestamp_ntz")
                                        .alias("hour_start"))
            .agg(F.countDistinct("event_id").alias("error_events")))


def ingest_lag_by_group(lines: DataFrame, late_after_s: float = 3600.0,
                        accuracy: int = 10000) -> DataFrame:
    """Per log group: events, late events, exact max lag and approximate p50/p99 lag (seconds)."""
    lag = (F.expr("timestampdiff(MICROSECOND, event_ts, ingest_ts)") / F.lit(1_000_000.0))
    q = F.percentile_approx(lag, [0.5, 0.99], accuracy)
    return (lines.groupBy("log_group")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(lag > F.lit(late_after_s)).alias("late_events"),
                 F.max(lag).cast("double").alias("max_lag_s"), q.alias("q"))
            .select("log_group", "events", "late_events", "max_lag_s",
                    F.col("q")[0].cast("double").alias("p50_lag_s"),
                    F.col("q")[1].cast("double").alias("p99_lag_s")))


def pack_events(events: DataFrame, per_record: int = 100, owner: str = "tierlake",
                group: str = LOADER_GROUP, id_prefix: str = "") -> DataFrame:
    """Pack log events into DATA_MESSAGE records of one log stream each, events in time order.

    Events of each (stream, hour) are counted first (a tiny aggregate), then
    spread over ``ceil(count / per_record)`` chunks by a deterministic hash
    of the event and its position in the input, so records hold about
    ``per_record`` events and no task has to sort a busy stream on its own;
    each record's events are sorted by (time, id) when it is built. Returns
    ``(record_id, log_stream, data)``; ids name the stream, hour and chunk.
    """
    hour = F.date_trunc("hour", "event_ts").cast("timestamp_ntz")
    keyed = events.withColumn("__hour", hour).withColumn("__pos", F.monotonically_increasing_id())
    sizes = keyed.groupBy("log_stream", "__hour").agg(F.count(F.lit(1)).alias("__count"))
    chunks = F.ceil(F.col("__count") / F.lit(per_record)).cast("bigint")
    spread = F.pmod(F.xxhash64("event_id", "event_ts", "message", "__pos"), chunks)
    chunked = keyed.join(sizes, ["log_stream", "__hour"]).withColumn("__chunk", spread)
    ev = F.struct(F.col("event_id").alias("id"),
                  F.expr("timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', event_ts)")
                  .alias("timestamp"),
                  F.col("message").alias("message"))
    order = F.struct(F.col("event_ts"), F.col("event_id"), F.col("__pos"))
    grouped = (chunked.groupBy("log_stream", "__hour", "__chunk")
               .agg(F.array_sort(F.collect_list(F.struct(order.alias("k"), ev.alias("e")))).alias("evs")))
    envelope = F.struct(
        F.lit(DATA_MESSAGE).alias("messageType"), F.lit(owner).alias("owner"),
        F.lit(group).alias("logGroup"), F.col("log_stream").alias("logStream"),
        F.array(F.lit(ERROR_TERM)).alias("subscriptionFilters"),
        F.transform("evs", lambda x: x["e"]).alias("logEvents"))
    record_id = F.concat_ws("/", F.lit(id_prefix), F.col("log_stream"),
                            F.date_format("__hour", "yyyyMMddHH"), F.col("__chunk").cast("string"))
    return grouped.select(record_id.alias("record_id"), "log_stream",
                          pack_payload(F.to_json(envelope)).alias("data"))


def delivery_by_group(records: DataFrame) -> DataFrame:
    """Per envelope log group (NULL when the record does not decode) and routing result:
    records and the events they carry."""
    d = route(decode_records(records))
    return (d.groupBy(F.col("__env.log_group").alias("log_group"), "result")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum(F.when(F.col("__env.events").isNotNull(), F.size("__env.events"))),
                            F.lit(0)).cast("bigint").alias("events")))


def routes_by_arrival_day(records: DataFrame) -> DataFrame:
    """Records per arrival day and routing result, and how many of them were redelivered
    copies (rows beyond the first with the same record id on that day)."""
    routed = route(decode_records(records))
    per_id = (routed.groupBy(F.to_date("arrival_ts").alias("arrival_date"), "result", "record_id")
              .agg(F.count(F.lit(1)).alias("__n")))
    return (per_id.groupBy("arrival_date", "result")
            .agg(F.sum("__n").cast("bigint").alias("records"),
                 F.sum(F.col("__n") - 1).cast("bigint").alias("redelivered")))
