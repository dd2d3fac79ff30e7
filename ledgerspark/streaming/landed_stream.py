"""Raw export files into the stored books as they land.

The ERP's responses arrive as rows of Parquet files in a landing folder, with the
raw document in ``body``.  Each micro-batch goes through the same load as a
nightly run: decoded, triaged and parsed once, rejected records put aside with
their file and reason, the rest merged into the buckets they change.  So the
store ends up as one load of all files would leave it, whatever their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.store import Store
from ..plans.sync import sync_books
from ..schemas import EXPORT_FILES_DDL, schema


def load_landed_files(spark: SparkSession, landing_dir: str, store: Store, checkpoint: str,
                      entities: tuple[str, ...] = ("ledger", "voucher"), every: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the store current from a folder of landed responses.

    ``every`` (for example ``"5 minutes"``) runs continuously; without it the
    stream loads what has landed and stops.  After a restart, a batch whose
    version is published is not loaded again, and neither is a file that is
    delivered twice.  If a load fails, the stream fails and tries the batch again when restarted.
    """
    reader = spark.readStream.format("parquet").schema(schema(EXPORT_FILES_DDL))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def load(batch: DataFrame, epoch_id: int) -> None:
        origin = f"{checkpoint}#{epoch_id}"
        if not store.published_origin(origin):
            sync_books(spark, batch, store, entities, origin)

    writer = reader.load(landing_dir).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
