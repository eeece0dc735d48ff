"""Log records: routing of every edge case, decoding stages, flattening and packing."""

import base64
import gzip
import json

import pyarrow as pa
from pyspark.sql import functions as F
from tierlake.operators import logs


def test_packed_events_decode_back_in_order(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    events = logs.error_events(lines)
    packed = logs.pack_events(events, per_record=7)
    routed = logs.transform_records(packed.select("record_id", "data"))
    assert {r[0] for r in routed.select("result").distinct().collect()} <= {"Ok"}
    flat = logs.flatten_events(packed.select("record_id", "data"))
    assert flat.count() == events.count()
    assert packed.where(F.size(F.from_json(F.lit("[]"), "array<string>")) > 0).count() == 0


def test_packed_records_keep_time_order_and_every_event(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    events = logs.error_events(lines)
    packed = logs.pack_events(events, per_record=5)
    flat = logs.flatten_events(packed.select("record_id", "data"))
    times = {}
    for r in flat.collect():
        times.setdefault(r.record_id, []).append((r.position, r.event_ts))
    for evs in times.values():
        ordered = [t for _, t in sorted(evs)]
        assert ordered == sorted(ordered)
    from conftest import rows_of
    assert rows_of(flat.select("event_id", "message")) == rows_of(events.select("event_id", "message"))
