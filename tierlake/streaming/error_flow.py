"""The whole error-log flow on a stream of raw log lines.

Each micro-batch keeps the loader's events that contain the term (as the
log subscription forwards them), packs them into DATA_MESSAGE records of one
log stream each (events in time order, bounded size), and delivers them through
the same routing and delivery as :mod:`tierlake.streaming.delivery`. The packed
records are not stored; what was delivered is read back from the text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlake.operators import logs
from tierlake.streaming.delivery import deliver_batch, delivered_messages, with_trigger


def start_error_flow(lines: DataFrame, dest: str, checkpoint: str, term: str = logs.ERROR_TERM,
                     per_record: int = 100, processing_time: str | None = None) -> StreamingQuery:
    """Start the error-log flow over a stream of log lines, delivering to ``dest``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        events = logs.error_events(batch, term)
        packed = logs.pack_events(events, per_record, id_prefix=f"b{batch_id}")
        deliver_batch(logs.routed_records(packed), dest, batch_id)

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, processing_time).start()


def delivered_events(spark: SparkSession, dest: str) -> DataFrame:
    """``(log_stream, event_id, message)`` of every delivered event, its message cut from the delivered text."""
    events = F.explode(F.arrays_zip("event_ids", "messages")).alias("e")
    return (delivered_messages(spark, dest).select("log_stream", events)
            .select("log_stream", F.col("e.event_ids").alias("event_id"), F.col("e.messages").alias("message")))
