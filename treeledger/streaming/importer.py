"""Streaming import of listings, triggered by scan records in the ledger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from treeledger.jobs.importer import Safeguards, import_changes
from treeledger.sources.store import Change, Store, Version
from treeledger.streaming.consumer import subscribe


def import_continuously(
    ledger_stream: DataFrame,
    read_listings: Callable[[], DataFrame],
    catalog: Store,
    safeguards: Safeguards = Safeguards(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply pending imports from a stream of ledger rows, in ascending import ID order per tree.

    A row with `waiting` set indicates that its listing is complete. `read_listings` is called for each micro-batch
    to pick up new files.
    """

    def process_batch(version: Version, imports: DataFrame) -> list[Change]:
        # A literal range filter is pushed down to the scan, so each batch skips the files of all earlier listings.
        min_import_id, max_import_id = imports.agg(
            F.min("import_id"), F.max("import_id")
        ).first()
        listings = read_listings().filter(
            col("import_id").between(min_import_id, max_import_id)
        )
        return import_changes(
            version, imports.dropDuplicates(["import_id"]), listings, safeguards
        )

    return subscribe(
        ledger_stream.filter("waiting"),
        catalog,
        "importer",
        process_batch,
        trigger_interval,
    )
