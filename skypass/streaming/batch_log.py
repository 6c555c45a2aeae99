"""A persistent log of the rows each micro-batch read, wrote and dropped, readable while the streaming job runs."""

import json
import logging
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from skypass.sources.folder import Folder

log = logging.getLogger(__name__)

_LOG_FIELDS = "batch_no bigint, started_at timestamp, n_read bigint, n_late bigint, observed map<string, bigint>"

# Named counters, keyed by batch ID.
BatchCounts = dict[int, dict[str, int]]


class BatchLogger(StreamingQueryListener):
    """Writes one JSON file per micro-batch of the query named ``query_name``, and sets ``ended`` when it terminates.

    Spark reports progress after a batch commits, and batch IDs continue across restarts, so the entries add up to the
    job's totals. An entry is missing only if the process is killed between a commit and its progress event.
    """

    def __init__(self, spark: SparkSession, path: str, own_counts: BatchCounts):
        self.query_name = f"skypass-{uuid.uuid4().hex}"
        self.ended = threading.Event()
        self._streams = spark.streams
        self._folder = Folder(spark, path)
        self._run_id = None
        self._own_counts = own_counts

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = json.loads(event.progress.json)
        filename = f"{event.progress.batchId}.json"
        if (
            progress["name"] != self.query_name
            or "addBatch" not in progress["durationMs"]
            or self._folder.has(filename)
        ):
            return
        metric_groups = [
            *progress.get("observedMetrics", {}).values(),
            self._own_counts.pop(progress["batchId"], {}),
        ]
        entry = {
            "batch_no": progress["batchId"],
            "started_at": progress["timestamp"],
            "n_read": progress["numInputRows"],
            "n_late": sum(
                operator["numRowsDroppedByWatermark"]
                for operator in progress["stateOperators"]
            ),
            "observed": {
                key: value for group in metric_groups for key, value in group.items()
            },
        }
        self._folder.publish_json(filename, entry)
        if entry["n_late"]:
            log.warning(
                "%d rows arrived after their results had been written, and were not counted",
                entry["n_late"],
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._streams.removeListener(self)
            self.ended.set()


def read_batch_log(spark: SparkSession, path: str) -> DataFrame:
    """Read per-batch metrics: input rows (counted once per scan of the batch), dropped late rows and observed counts."""
    return spark.read.schema(_LOG_FIELDS).json(
        Folder(spark, path).create(), pathGlobFilter="*.json"
    )
