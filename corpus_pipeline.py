"""Pipeline from raw documents to training sequences: quality and toxicity filters, line and near dedup, packing.

Each stage consumes the previous stage's full output. All but the last return the columns of `documents`. See each
stage's operator for how it handles null, empty and very long texts, null and duplicate ids, empty tables and extra
columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from treeledger.llm import line_dedup, quality, queries, simhash, toxicity
from treeledger.sources.folders import TemporaryFolder
from treeledger.sources.scratch import scratch_scope, get_session_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents labelled high quality by the quality rules, weighted by their estimated accuracies."""
    return quality.filter_by_quality(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    return toxicity.filter_non_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and recompute `n_chars`. No documents are dropped."""
    deduped = line_dedup.remove_shared_lines(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash over three-word shingles, Hamming distance <= 3)."""
    return simhash.dedup_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2048-token sequence."""
    return queries.packing_layout(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared session folder.

    After each write, the stage's scratch tables and the previous stage's output are deleted to limit disk usage.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = TemporaryFolder(spark, get_session_folder(spark))
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{folder.path}/{name}")
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result.schema).parquet(f"{folder.path}/{name}")
        previous_folder = folder
    return docs
