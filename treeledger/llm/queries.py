"""Queries that apply each corpus operator to a full table, as functions of `(spark, folder)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    crc32,
    format_string,
    inline,
    length,
    sha2,
    size,
)

from treeledger.llm import (
    line_dedup,
    packing,
    quality,
    simhash,
    toxicity,
    url_filter,
    vector_search,
)
from treeledger.llm.byte_bpe import ByteBpe, read_ranks
from treeledger.llm.html_extraction import extract_main_text
from treeledger.llm.licenses import scan_licenses
from treeledger.llm.subwords import SubwordModel
from treeledger.llm.wordwise import get_tokenizer_path
from treeledger.session import estimate_size_bytes, configure_session
from treeledger.sources.tables import get_table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

_SMALL_FILE_BYTES = 128 * 2**20


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table without enforcing a schema.

    A `documents` table stored as one small file would run in a single task, so it is repartitioned across all cores.
    """
    df = configure_session(spark).read.parquet(get_table_path(folder, table))
    if (
        table == "documents"
        and estimate_size_bytes(df) <= _SMALL_FILE_BYTES
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with a checksum instead of token IDs."""
    pieces = packing.tokenize_into_pieces(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few sequences as possible and return the position of each piece."""
    return packing_layout(read_corpus_table(spark, folder, "documents"))


def train_toxicity_model(spark: SparkSession, folder: str) -> SubwordModel:
    """Train the toxicity classifier on the labeled documents in `folder`, excluding the holdout set."""
    labels = read_corpus_table(spark, folder, "labels").filter(
        ~toxicity.held_out("doc_id")
    )
    return toxicity.train(read_corpus_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, its predicted label and whether it is in the holdout set."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(docs, train_toxicity_model(spark, folder))
    return scored.select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", "predicted"
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents and return per-document line counts and a hash of the remaining text."""
    deduped = line_dedup.dedup_lines(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base counts, its quality score and whether it passes the quality filter."""
    scored = quality.score_quality(read_corpus_table(spark, folder, "documents"))
    return scored.select(
        "doc_id", *quality.BASE_COUNT_COLUMNS, "base_failed", "kept", "quality"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule from `URL_RULES`."""
    rules = url_filter.build_rule_table(spark, URL_RULES)
    return url_filter.classify_urls(
        read_corpus_table(spark, folder, "pages"), rules
    ).drop("url")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbors by inner product for each vector whose ID is divisible by 50."""
    vectors = vector_search.quantize(read_corpus_table(spark, folder, "embeddings"))
    return vector_search.ShardedKDTreeIndex(vectors).top_k(
        vectors.filter("vec_id % 50 = 0"), k=5
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing its host's template and other boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum ID in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, folder, "documents")
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses declared in each document, the matching sentences and how restrictive the licenses are."""
    return scan_licenses(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    ).drop("text")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token IDs and decoded bytes."""
    codec = ByteBpe(spark, read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS)))
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return docs.select("doc_id", inline(array(codec.round_trip("text")))).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
