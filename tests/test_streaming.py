"""Tests that streaming results are unaffected by micro-batch boundaries and by crashes around a commit."""

import os
import shutil
import time
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import payload
from tests.brute_force import System
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    submit_for_selected_tests,
    get_reference_sql,
    write_tables,
)
from treeledger.plans import events, galleries, imports
from treeledger.sources import folders
from treeledger.sources.store import Store
from treeledger.sources.tables import read_table_stream
from treeledger.streaming.events import consume_strictly, deduplicate_events


class StreamFeeder:
    """Copy the static tables up front and deliver each streamed table in three batches.

    Each batch's modification time is a month earlier than the previous one's, as can happen after a restore.
    """

    def __init__(self, source: str, folder: Path, streamed: dict[str, list[int]]):
        shutil.copytree(
            source, folder, ignore=lambda *_: [f"{name}.parquet" for name in streamed]
        )
        self.source = source
        self.folder = folder
        self.streamed = streamed

    def deliver(self, step: int) -> None:
        for name, order in self.streamed.items():
            table = pq.read_table(f"{self.source}/{name}.parquet")
            # Split waiting imports separately: they are the last ledger rows and would otherwise land in one batch.
            is_waiting = pc.field("waiting")
            groups = (
                [table.filter(~is_waiting), table.filter(is_waiting)]
                if name == "imports"
                else [table]
            )
            chunks = [
                group[
                    len(group) * order[step] // 3 : len(group) * (order[step] + 1) // 3
                ]
                for group in groups
            ]
            (self.folder / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                pa.concat_tables(chunks),
                file := self.folder / f"{name}.parquet" / f"{step}.parquet",
            )
            os.utime(file, (time.time() - step * 30 * 86400,) * 2)


@pytest.fixture(scope="module")
def stopped_once():
    """Yield a runner that fails a job just before or after its next commit, before Spark checkpoints the batch."""
    original_publish = folders.publish
    pending_failures = {}

    def publish_with_injected_failure(spark, source, target):
        state_dir = next(
            (folder for folder in list(pending_failures) if f"{folder}/" in target),
            None,
        )
        if state_dir is None or pending_failures.pop(state_dir):
            original_publish(spark, source, target)
        if state_dir:
            raise RuntimeError("stopped for the test")

    def run_with_failure(state_dir: Path, job, committed: bool) -> None:
        pending_failures[state_dir] = committed
        with pytest.raises(StreamingQueryException):
            job()
        pending_failures.pop(state_dir, None)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "publish", publish_with_injected_failure)
        yield run_with_failure


@pytest.fixture(scope="module")
def run_in_pieces(spark, stopped_once):
    def run(query, source_dir: str, folder: Path, schedule: dict[str, list[int]]):
        feeder = StreamFeeder(source_dir, folder / "tables", schedule)
        state_dir = folder / "state"
        job = partial(query, spark, str(feeder.folder), str(state_dir))
        feeder.deliver(0)
        job()
        feeder.deliver(1)
        stopped_once(state_dir, job, committed=False)
        stopped_once(state_dir, job, committed=True)
        feeder.deliver(2)
        return job()

    return run


# Arrival order of the three batches of each streamed table, per query.
ARRIVAL_SCHEDULES = {
    imports.snapshot_import_stream: {"imports": [0, 1, 2]},
    events.event_dedup_stream: {"stream_messages": [0, 1, 2]},
    events.strict_consumer_stream: {"stream_messages": [0, 1, 2]},
    events.tree_status_stream: {"stream_messages": [0, 1, 2]},
    events.change_feed_stream: {"stream_messages": [2, 0, 1]},
    events.change_volume_stream: {"stream_messages": [2, 1, 0]},
    events.delivery_lag_stream: {"stream_messages": [2, 1, 0], "imports": [0, 1, 2]},
}


@pytest.fixture(scope="module")
def from_pieces(request, run_in_pieces, awkward, tmp_path_factory):
    work_dirs = {
        query: tmp_path_factory.mktemp(query.__name__) for query in ARRIVAL_SCHEDULES
    }
    return submit_for_selected_tests(
        request,
        "query",
        lambda query: run_in_pieces(
            query, awkward, work_dirs[query], ARRIVAL_SCHEDULES[query]
        ),
    )


@pytest.mark.parametrize("query", ARRIVAL_SCHEDULES)
def test_results_are_independent_of_batching_and_restarts(from_pieces, awkward, query):
    assert_matches_sql(from_pieces[query].result(), awkward, get_reference_sql(query))


def test_late_duplicate_with_lower_message_id_reassigns_event_hour(
    tmp_path, run_in_pieces
):
    hours = [at(n * 3_600_000) for n in range(3)]
    messages = [
        (n, payload(1, 1, (9, n + 1, 0, 0)), hour) for n, hour in enumerate(hours)
    ]
    source_dir = write_tables(tmp_path / "source", stream_messages=messages)
    schedule = {"stream_messages": [1, 0, 2]}
    result_df = run_in_pieces(
        events.change_volume_stream, source_dir, tmp_path, schedule
    )
    assert_rows_equal(
        result_df,
        [
            (hours[0], 1, 0, 1, 1, 0, 0),
            (hours[1], 1, 0, 0, 0, 0, 0),
            (hours[2], 1, 0, 0, 0, 0, 0),
        ],
    )


def test_strict_consumer_reports_malformed_message_id_on_every_run(spark, tmp_path):
    # The truncated payload is synthetic test data.
    messages = [(9, payload(1, 2), at(0)), (7, "{", at(0)), (3, payload(1, 1), at(0))]
    tables_dir = write_tables(tmp_path / "tables", stream_messages=messages)
    store = Store(spark, str(tmp_path / "store"))
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="message 7 is malformed"):
            consume_strictly(
                read_table_stream(spark, tables_dir, "stream_messages"), store
            ).awaitTermination()
    assert_rows_equal(
        store.read("handled_messages"),
        [(3, "handled", 1, 1), (7, "blocked", None, None)],
    )
