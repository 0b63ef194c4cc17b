"""An exactly-once streaming sink for the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from comptoir.sources.documents import normalize_file_uri
from comptoir.storage.scratch import short_lived_stages
from comptoir.storage.warehouse import Release, Warehouse

_LAST_BATCH_KEY = "last batch of {}"


@dataclass(frozen=True)
class WarehouseSink:
    """A sink that stores a stream's tables and checkpoint in a warehouse and sets its trigger.

    Without a trigger `interval` such as `1 minute`, the stream processes all available data and then stops. A
    warehouse supports one writer at a time, so concurrent streams each need their own warehouse.
    """

    warehouse: Warehouse
    interval: str | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, Release], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the stream `name`, calling `process_batch` to write each micro-batch in one release.

        Writes are idempotent because the batch ID is committed atomically with its changes. If the stream
        fails before Spark checkpoints the batch as complete, the replayed batch is detected and changes nothing.
        """
        last_batch_key = _LAST_BATCH_KEY.format(name)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_stages(
                self.warehouse.spark
            ), self.warehouse.release() as release:
                if batch_id > release.progress.get(last_batch_key, -1):
                    process_batch(batch_df, release)
                    release.progress[last_batch_key] = batch_id
                elif batch_id == release.progress[last_batch_key]:
                    # Stateful operators only update their state when their output is consumed.
                    batch_df.write.format("noop").mode("append").save()
                else:
                    raise RuntimeError(
                        f"the checkpoint of {name} is older than its tables"
                    )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self._checkpoint(name)).start()

    def batch_files(self, name: str, release: Release) -> DataFrame:
        """Return the URI (`fichier`) of each file in a file stream's current batch, read from its checkpoint.

        Zero-byte files produce no rows, so this is the only way to detect them.
        """
        batch_id = release.progress.get(_LAST_BATCH_KEY.format(name), -1) + 1
        source_log_glob = (
            f"{self._checkpoint(name)}/sources/0/{{{batch_id},{batch_id}.compact}}"
        )
        entries_df = release.spark.read.schema("path string, batchId bigint").json(
            source_log_glob
        )
        return entries_df.filter(f"batchId = {batch_id}").select(
            normalize_file_uri("path")
        )

    def _checkpoint(self, name: str) -> str:
        return f"{self.warehouse.folder.uri}/checkpoints/{name}"
