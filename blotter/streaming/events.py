"""Route landing-store notifications as they arrive, each notification once.

Redeliveries repeat a notification verbatim, possibly minutes or more after
the first copy and in another micro-batch.  Instead of keeping every
notification id in streaming state forever, the routed-events table is its
own memory: it is partitioned by the notification's event date (the same
for every copy, since copies are identical), and each micro-batch appends
only the notifications whose id is not yet stored for that date.  The
anti-join reads just the partitions of the dates in the batch, a short list
that is put into the query, and a replayed batch finds its rows already stored, so a
restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.events import distinct_events, with_route
from blotter.sources import sinks
from blotter.streaming.common import run_until_caught_up

ROUTED_COLUMNS = ["event_id", "bucket", "name", "action", "destination", "event_type",
                  "event_time", "event_date"]


def route_events_stream(spark: SparkSession, stream: DataFrame, table: str, table_path: str,
                        checkpoint: str) -> None:
    """Append each new notification, routed, to ``table``."""
    def append_new(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        routed = (with_route(distinct_events(batch))
                  .withColumn("event_date", F.to_date("event_time"))
                  .select(*ROUTED_COLUMNS))
        sinks.register_existing(session, table, table_path)
        if session.catalog.tableExists(table):
            session.catalog.refreshTable(table)
            dates = [r.event_date for r in routed.select("event_date").distinct().collect()]
            seen = (session.table(table).where(F.col("event_date").isin(dates))
                    .select("event_date", "event_id"))
            routed = routed.join(seen, ["event_date", "event_id"], "left_anti")
        sinks.write_table(routed, table, table_path, partition_by=["event_date"], mode="append",
                          cluster=True)

    run_until_caught_up(stream.writeStream.foreachBatch(append_new), checkpoint)


def read_routed(spark: SparkSession, table: str) -> DataFrame:
    """The routed notifications: ``event_id, bucket, name, action, destination``."""
    spark.catalog.refreshTable(table)
    return spark.table(table).select("event_id", "bucket", "name", "action", "destination")
