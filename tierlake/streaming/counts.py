"""Streaming count of rejected-row error events per hour of event time and entity.

Late events (up to three days after they happened) still count in the hour
they happened: the watermark trails the latest event time by the lateness
allowance, so an hour's state is kept until no event of it can still
arrive, and then dropped - state stays bounded by the allowance. Redelivered
copies are removed by a de-duplication on (event_id, event_ts) whose state
expires with the same watermark.

The query runs in update mode: each micro-batch emits the hours whose counts
changed, and ``foreachBatch`` publishes them once to a folder named by the
batch id (a replayed batch finds its folder and writes nothing again).
The current count of an hour is the one from the latest batch that emitted
it, which :func:`current_counts` selects with one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlake.operators import logs
from tierlake.streaming.delivery import publish_once, read_published, with_trigger

COUNTS = "counts"

LATENESS = "73 hours"
"""Three days of allowed lateness plus one hour of margin for the hour window."""


def windowed_reject_counts(lines: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Hourly distinct rejected-row events per entity, with watermark and de-duplication.

    Watermarks need a ``timestamp`` column, so the clock value is read as a
    UTC instant (whatever the session time zone, so hours stay whole clock
    hours) and the window start is turned back into a clock value.
    """
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', event_ts)")
    events = (logs.reject_events(lines)
              .withColumn("event_time", F.timestamp_micros(micros))
              .withWatermark("event_time", lateness)
              .dropDuplicates(["event_id", "event_time"]))
    return (events.groupBy(F.window("event_time", "1 hour"), "entity")
            .agg(F.count(F.lit(1)).alias("rejected_rows"))
            .select(F.expr("timestampadd(MICROSECOND, unix_micros(window.start), "
                           "TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias("window_start"),
                    "entity", "rejected_rows"))


def start_counts(lines: DataFrame, dest: str, checkpoint: str,
                 lateness: str = LATENESS, processing_time: str | None = None) -> StreamingQuery:
    """Start the hourly reject count over a stream of log lines, publishing to ``dest``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        publish_once(batch, dest, COUNTS, batch_id)

    writer = (windowed_reject_counts(lines, lateness).writeStream.outputMode("update")
              .foreachBatch(write).option("checkpointLocation", checkpoint))
    return with_trigger(writer, processing_time).start()


def current_counts(spark: SparkSession, dest: str) -> DataFrame:
    """Latest emitted count per (window_start, entity)."""
    rows = read_published(spark, f"{dest}/{COUNTS}",
                          "window_start timestamp_ntz, entity string, rejected_rows bigint, batch bigint")
    best = F.max_by(F.col("rejected_rows"), F.col("batch"))
    return rows.groupBy("window_start", "entity").agg(best.alias("rejected_rows"))
