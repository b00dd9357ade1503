"""Line-level deduplication across documents, with line hashes counted per batch in levelled sorted runs."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    length,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from treeledger.frames import with_columns_evaluated_once
from treeledger.llm.bucketed_files import read_bucketed, write_bucketed
from treeledger.llm.columns import (
    AliasedTable,
    ascii_lower,
    document_key,
    sanitize_text,
)
from treeledger.operators.skew import join_aggregate, salt_hot_keys_and_join
from treeledger.sources.folders import TemporaryFolder, children, publish
from treeledger.sources.scratch import materialize, get_session_folder

_WHITESPACE = " \t\n\x0b\f\r"
_RUN_SCHEMA = "line_hash binary, documents long"


class LineFrequencyStore:
    """Per-line document frequencies, stored in a shared folder as Parquet runs sorted by line hash.

    Each batch adds one run. Compaction merges `fanout` runs of one level into a run of the next, so each hash is
    rewritten once per level and few runs are live. Counting stops at `min_documents`, which must not change for a folder.

    Runs share the same bucketing, so only a batch's own counts are shuffled: anti-joins and compactions work bucket by
    bucket. A run written with a different number of shuffle partitions gives the same results but needs a shuffle.

    Each run is named after its batch range and committed with a single rename, so an interrupted job can resume.
    Compacted runs are no longer read, but are not deleted: see `superseded`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_documents: int = 10, fanout: int = 4
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.min_documents = min_documents
        self.fanout = fanout

    def live(self) -> list[range]:
        """Return the live runs as ranges of batch numbers, oldest first."""
        runs = []
        for run in sorted(self._stored(), key=lambda run: (run.start, -run.stop)):
            if not runs or run.start == runs[-1].stop:
                runs.append(run)
        return runs

    def superseded(self) -> list[str]:
        """Return the paths of runs replaced by compaction. They are safe to delete once no earlier result is being read."""
        return sorted(map(self._path, set(self._stored()) - set(self.live())))

    def add(self, hashed_df: DataFrame, batch: int) -> None:
        """Count a batch of `hash_lines` output. Batches are numbered from 0, and a replayed batch is ignored."""
        next_batch = max((run.stop for run in self.live()), default=0)
        if batch > next_batch:
            raise ValueError(f"batch {next_batch} must come before batch {batch}")
        if batch == next_batch:
            digests_df = hashed_df.select(
                explode(array_distinct("hashes")).alias("digest")
            ).dropna()
            counts_df = digests_df.groupBy(unhex("digest").alias("line_hash")).agg(
                count("*").alias("documents")
            )
            self._write(
                reduce(self._without_settled, self.live(), counts_df),
                range(batch, batch + 1),
            )
        self._compact()

    def frequent(self) -> DataFrame:
        """Return the `line_hash` of every line that occurs in at least `min_documents` documents."""
        return (
            self._merged(self.live())
            .filter(col("documents") >= self.min_documents)
            .select("line_hash")
        )

    def _without_settled(self, counts_df: DataFrame, run: range) -> DataFrame:
        frequent_df = self._read(run).filter(col("documents") >= self.min_documents)
        # Referencing the count stops Catalyst from pushing the join below the aggregate,
        # which would shuffle every occurrence of a hot line.
        join_condition = (counts_df.line_hash == frequent_df.line_hash) & (
            counts_df.documents > 0
        )
        return counts_df.join(frequent_df.hint("merge"), join_condition, "left_anti")

    def _compact(self) -> None:
        while len(latest_runs := self.live()[-self.fanout :]) == self.fanout and len(
            latest_runs[0]
        ) == len(latest_runs[-1]):
            self._write(
                self._merged(latest_runs),
                range(latest_runs[0].start, latest_runs[-1].stop),
            )

    def _merged(self, runs: list[range]) -> DataFrame:
        if not runs:
            return self.spark.read.schema(_RUN_SCHEMA).parquet()
        # Spark 4.1 only preserves bucketing across a union of row-based inputs. The filter converts the columnar scan to rows.
        union_df = reduce(
            DataFrame.union, (self._read(run).filter("documents > 0") for run in runs)
        )
        return (
            union_df
            if len(runs) == 1
            else union_df.groupBy("line_hash").agg(
                F.sum("documents").alias("documents")
            )
        )

    def _stored(self) -> list[range]:
        return [
            range(*map(int, name.split("-")[1:]))
            for name in children(self.spark, self.folder, "run-*-*")
        ]

    def _path(self, run: range) -> str:
        return f"{self.folder}/run-{run.start}-{run.stop}"

    def _read(self, run: range) -> DataFrame:
        return read_bucketed(self.spark, self._path(run), _RUN_SCHEMA, "line_hash")

    def _write(self, counts_df: DataFrame, run: range) -> None:
        staging = TemporaryFolder(self.spark, self.folder)
        try:
            write_bucketed(counts_df, f"{staging.path}/run", "line_hash")
            publish(self.spark, f"{staging.path}/run", self._path(run))
        finally:
            staging.remove()


def hash_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return each document's `key` and `hashes`: a 128-bit digest per line, or null for lines that are never removed.

    Lines are trimmed of ASCII whitespace and ASCII-lowercased, then hashed if at least `min_chars` code points remain.
    """

    def hash_line(line: Column) -> Column:
        stripped = btrim(line, lit(_WHITESPACE))
        return when(length(stripped) >= min_chars, md5(ascii_lower(stripped)))

    return docs.select(
        document_key("doc_id", "text").alias("key"),
        transform(_split_lines("text"), hash_line).alias("hashes"),
    )


def dedup_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, batches: int = 4
) -> DataFrame:
    """Remove all occurrences of lines that appear in at least `min_documents` of the documents `(doc_id, text, ...)`.

    Returns every row with `text` rewritten and with `n_lines` and `n_dropped` added or replaced. The corpus is split
    into `batches` parts for counting, which bounds the size of each shuffle without affecting the result.

    Each row counts as a document, including duplicate rows and rows with duplicate or null ids. A line counts once
    per document. Null or empty text is treated as one empty line and returned as an empty string.
    """
    aliased = AliasedTable(docs)
    count_columns = {
        "n_lines": size("lines").cast("long"),
        "n_dropped": size("lost").cast("long"),
    }
    joined_df = _join_dropped_positions(
        aliased, _count_and_locate_lines(docs, min_documents, min_chars, batches)
    )
    return aliased.restore(joined_df, text=_concat_remaining_lines(), **count_columns)


def remove_shared_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, batches: int = 4
) -> DataFrame:
    """Like `dedup_lines`, but only rewrites `text` and adds no columns."""
    return drop_lines(
        docs, _count_and_locate_lines(docs, min_documents, min_chars, batches)
    )


def locate_frequent_lines(hashed_df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Return the positions of frequent lines as `lost`, for each `key` in the `hash_lines` output that has any.

    Hot line hashes are salted by document key to avoid join skew.
    """
    lines_df = hashed_df.select("key", posexplode("hashes").alias("position", "digest"))
    lines_df = lines_df.select("key", "position", unhex("digest").alias("line_hash"))
    matched_df = salt_hot_keys_and_join(
        lines_df, materialize(frequent_df), ["line_hash"], "key", "left_semi"
    )
    return matched_df.groupBy("key").agg(collect_set("position").alias("lost"))


def drop_lines(docs: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Remove the lines found by `locate_frequent_lines` from `text`. Text is shuffled at most once, for the join."""
    aliased = AliasedTable(docs)
    return aliased.restore(
        _join_dropped_positions(aliased, positions_df), text=_concat_remaining_lines()
    )


def _count_and_locate_lines(
    docs: DataFrame, min_documents: int, min_chars: int, batches: int
) -> DataFrame:
    spark = docs.sparkSession
    hashed_df = hash_lines(docs, min_chars).withColumn(
        "batch", pmod(xxhash64("key"), lit(batches))
    )
    hashed_df = materialize(hashed_df, partition_by=["batch"])
    store = LineFrequencyStore(
        spark, TemporaryFolder(spark, get_session_folder(spark)).path, min_documents
    )
    for batch in range(batches):
        store.add(hashed_df.filter(col("batch") == batch), batch)
    return locate_frequent_lines(hashed_df, store.frequent())


def _join_dropped_positions(docs: AliasedTable, positions_df: DataFrame) -> DataFrame:
    joined_df = join_aggregate(
        docs.rows.withColumn("key", document_key(docs["doc_id"], docs["text"])),
        positions_df,
        "key",
        "left",
    )
    return with_columns_evaluated_once(
        joined_df.withColumn("lost", coalesce("lost", array())),
        lines=_split_lines(docs["text"]),
    )


def _concat_remaining_lines() -> Column:
    remaining_positions = array_except(sequence(lit(0), size("lines") - 1), "lost")
    return array_join(
        transform(remaining_positions, lambda position: get("lines", position)), "\n"
    )


def _split_lines(text: Column | str) -> Column:
    return split(sanitize_text(text), "\n")
