"""Write streams to stored tables with exactly-once semantics across restarts."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.settings import Settings
from shelfrank.sources.scratch import materialize, scratch_scope
from shelfrank.sources.store import StoredTable

# Sentinel ID of the empty batch that initializes the output tables when a stream has had no input yet.
_BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class Calendar:
    """Advances the ``now`` setting of a polling stream by one day at each midnight."""

    settings: Settings
    started_on: date | None

    @classmethod
    def of(cls, settings: Settings, poll_seconds: int | None) -> "Calendar":
        """Create a calendar for a stream starting now. The date stays fixed if the stream doesn't poll."""
        return cls(settings.pinned(), None if poll_seconds is None else date.today())

    def today(self) -> Settings:
        """Return the settings in effect today."""
        return (
            self.settings.pinned((date.today() - self.started_on).days)
            if self.started_on
            else self.settings
        )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes, which apply once even if Spark replays the batch after a restart.

    The query ID and batch ID are committed together with the rows.
    """

    rows: DataFrame
    stream: str | None
    number: int

    def append(self, table: StoredTable, df: DataFrame) -> None:
        """Append ``df``, unless this batch has already been committed to ``table``."""
        if self._is_new_to(table):
            table.append(df, notes={"stream": self.stream, "batch": self.number})

    def upsert(self, table: StoredTable, df: DataFrame) -> None:
        """Upsert ``df``, unless this batch has already been committed to ``table``."""
        if self._is_new_to(table):
            table.upsert(df, notes={"stream": self.stream, "batch": self.number})

    def _is_new_to(self, table: StoredTable) -> bool:
        metadata = table.notes
        if metadata.get("batch", _BEFORE_FIRST_BATCH) == _BEFORE_FIRST_BATCH:
            return True
        if metadata["stream"] != self.stream:
            raise RuntimeError(
                f"{table.path} was filled from another checkpoint; going on would double rows"
            )
        return self.number > metadata["batch"]


def start_batch_query(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    table: StoredTable,
    poll_seconds: int | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``, checkpointing in the directory of ``table``.

    Each batch is materialized and read back with the calling session. It can then be reused without recomputation,
    and its joins get the adaptive (AQE) skew handling that Spark disables in stateful streams.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            handler(MicroBatch(materialize(batch_df, spark), query_id, batch_id))

    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", str(table.path / "_checkpoint"))
        .trigger(**trigger)
        .start()
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    table: StoredTable,
    poll_seconds: int | None = None,
    output_mode: str = "append",
    on_poll: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Run :func:`start_batch_query` until it terminates, then read ``table``, which ``handler`` writes to.

    ``on_poll`` is called at every poll and at the end, even without new rows, and may run concurrently with a batch.
    """
    query = start_batch_query(stream_df, handler, table, poll_seconds, output_mode)
    try:
        while not query.awaitTermination(poll_seconds or 1):
            on_poll()
    finally:
        query.stop()
    if not table.exists():
        handler(MicroBatch(create_empty_batch(stream_df), None, _BEFORE_FIRST_BATCH))
    on_poll()
    return table.read()


def upsert_stream_aggregates(
    aggregates_df: DataFrame,
    table: StoredTable,
    poll_seconds: int | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform`` to the updated rows of a streaming aggregation, upsert them and read back ``table``.

    The rows contain running totals rather than deltas, so replaying a batch is idempotent.
    """
    return for_each_batch(
        aggregates_df,
        lambda batch: table.upsert(transform(batch.rows)),
        table,
        poll_seconds,
        "update",
    )


def create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Create an empty static DataFrame with the stream's schema."""
    return stream_df.sparkSession.createDataFrame([], stream_df.schema)
