"""URL filtering against allowlists and blocklists of any size, using only built-in Spark functions.

Each URL is exploded into candidate host suffixes and path prefixes. Candidates are equi-joined with the rules on a
short SHA-256 prefix, matches are verified against the full digest, and the longest matching rule takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    count_if,
    explode,
    inline,
    isnull,
    left,
    length,
    lit,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from treeledger.frames import with_columns_evaluated_once
from treeledger.llm.columns import (
    AliasedTable,
    ascii_lower,
    url_host,
    url_path,
    sanitize_text,
)
from treeledger.operators.skew import salted_join, salt_hot_keys_and_join
from treeledger.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build a `(verdict, host, path)` DataFrame from a short list of pairs such as `("block", "example.com/en/")`."""
    rule_array = array(*(struct(lit(verdict), lit(rule)) for verdict, rule in rules))
    rules_df = spark.range(1, numPartitions=1).select(
        inline(rule_array.cast("array<struct<verdict: string, rule: string>>"))
    )
    host, path = (regexp_extract("rule", "(?s)([^/]*)(.*)", group) for group in (1, 2))
    return rules_df.select("verdict", host.alias("host"), path.alias("path"))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Classify each `(page_id, url)` row, returning `(page_id, url, host, path, rule, verdict)`.

    A `(verdict, host, path)` rule matches URLs on its host or any subdomain whose path starts with the rule's path.
    The longest rule takes precedence; ties prefer the longer host, then block over allow. If no rule matches, `rule`
    is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path and never matches. Rows with null or duplicate ids
    are preserved, and other columns are ignored. Rules with no host or an unknown verdict are ignored, and a rule
    with no path matches every path. `prefix_bytes` (1 to 7) affects only the number of join key collisions to filter.
    """
    prepared_rules = materialize(_prepare_rules(rules, prefix_bytes))
    # Collect only one row per distinct (label count, path length) pair, regardless of the number of rules.
    rule_shapes = sorted(
        prepared_rules.select("labels", "path_length").distinct().collect()
    )
    rule_shapes = lit([list(shape) for shape in rule_shapes]).cast("array<array<int>>")

    parsed_urls = with_columns_evaluated_once(
        pages.select("page_id", "url"), host=url_host("url"), path=url_path("url")
    )
    eligible_shapes = F.filter(
        rule_shapes,
        lambda shape: (shape[0] <= _count_host_labels("host"))
        & (shape[1] <= length("path")),
    )
    digests = transform(
        eligible_shapes,
        lambda shape: _url_digest(
            _host_suffix("host", shape[0]), left("path", shape[1])
        ),
    )
    candidates = parsed_urls.select("page_id", "url", explode(digests).alias("digest"))
    candidates = candidates.withColumn(
        "prefix", _digest_prefix(col("digest"), prefix_bytes)
    )
    prefix_matches = salted_join(
        candidates,
        prepared_rules.select("prefix", "rule_digest", "ranked"),
        ["prefix"],
        spread_by="page_id",
    )

    # Union in the input rows with a null digest and count them, so unmatched and duplicate rows are preserved.
    best_rule = F.max(when(col("digest") == col("rule_digest"), col("ranked"))).alias(
        "winner"
    )
    input_count = count_if(isnull("digest")).alias("copies")
    combined = prefix_matches.unionByName(
        pages.select("page_id", "url"), allowMissingColumns=True
    )
    classified = combined.groupBy("page_id", "url").agg(best_rule, input_count)
    return classified.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "page_id",
        "url",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        col("winner.rule").alias("rule"),
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def filter_allowed_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows whose `url` is allowed, with all columns unchanged. Each distinct URL is classified once."""
    urls = (
        pages.select(sanitize_text("url").alias("url"))
        .distinct()
        .withColumn("page_id", xxhash64("url"))
    )
    blocked_urls = materialize(
        classify_urls(urls, rules, default)
        .filter(col("verdict") == BLOCK)
        .select("url")
    )
    aliased = AliasedTable(pages)
    keyed_pages = aliased.rows.withColumn("url", sanitize_text(aliased["url"]))
    return aliased.restore(
        salt_hot_keys_and_join(
            keyed_pages,
            blocked_urls,
            ["url"],
            to_json(struct(*aliased.names)),
            "left_anti",
        )
    )


def _prepare_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Normalize and deduplicate valid rules, returning their digests and a `ranked` struct that sorts by precedence."""
    host, path = col("host"), col("path")
    rules = rules.select(
        "verdict", ascii_lower(host).alias("host"), sanitize_text(path).alias("path")
    )
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (host != "")).distinct()
    rule = concat(host, path)
    precedence = struct(
        length(rule).alias("size"),
        length(host).alias("host_size"),
        "verdict",
        rule.alias("rule"),
    )
    return rules.select(
        _digest_prefix(_url_digest(host, path), prefix_bytes).alias("prefix"),
        _url_digest(host, path).alias("rule_digest"),
        precedence.alias("ranked"),
        _count_host_labels("host").alias("labels"),
        length(path).alias("path_length"),
    )


def _count_host_labels(host_col: str) -> Column:
    return size(split(host_col, r"\."))


def _host_suffix(host_col: str, num_labels: Column) -> Column:
    return call_function("substring_index", col(host_col), lit("."), -num_labels)


def _url_digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 of the host and path, separated by `?` because neither URL component can contain it."""
    return unhex(sha2(concat(host, lit("?"), path), 256))


def _digest_prefix(digest: Column, num_bytes: int) -> Column:
    return conv(F.hex(substring(digest, 1, num_bytes)), 16, 10).cast("long")
