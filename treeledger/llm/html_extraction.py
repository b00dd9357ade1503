"""Extract the main text of pages by inferring each layout's template (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of a layout. Tokens from the same part of a template share a
vector and form an equivalence class. Valid classes nest to form the template, and the remaining tokens fill its slots.

Vectors are never materialized. Each is represented by a signature summed over pages, which Spark can aggregate
map-side for a host of any size.
"""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from treeledger.llm.batches import bounded_slices, map_slices
from treeledger.llm.columns import url_host, sanitize_text
from treeledger.llm.page_templates import (
    load_template,
    extract_article_text,
    build_template,
    detect_page_layout,
    count_non_link_chars,
)
from treeledger.llm.page_tokens import tokenize_page
from treeledger.operators.skew import join_aggregate, salt_hot_keys_and_join
from treeledger.session import get_max_parallelism
from treeledger.sources.scratch import materialize
from treeledger.tasks import map_partitions

_TOKEN_COLUMNS = ("role", "parent", "depth", "is_text")
_OCCURRENCE_SCHEMA = (
    "site long, signature long, page long, role long, parent long, depth int, is_text boolean, "
    "frames boolean, furniture boolean, place int, uses int, chars long"
)


def infer_templates(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Return `(site, layout, pages, template)` per layout of each host with at least `min_pages` `(url, html)` rows.

    Every valid equivalence class found on that many pages is kept, regardless of their share of the host. A layout
    with fewer pages, or with only duplicates of one page, falls back to the classes its tokens form across the host.

    A task collects one layout: its recurring elements and, for each, at most the text it contains on one page.
    """
    site_pages = pages.select(
        _site_hash().alias("site"),
        xxhash64("url", "html").alias("page"),
        sanitize_text("html"),
    )
    occurrences = map_partitions(
        site_pages, _iter_token_occurrences, _OCCURRENCE_SCHEMA
    ).select(
        "*",
        xxhash64("site", "signature").alias("layout"),
        lit(1).alias("pages"),
        F.hash("page", "uses").alias("vector"),
        *(col("uses").alias(name) for name in ("least_uses", "most_uses")),
    )
    tokens = _filter_frequent_tokens(
        materialize(_aggregate_token_stats(occurrences, "site", "layout")), min_pages
    )
    has_fixed_count = (col("least_uses") == col("most_uses")).alias("steady")
    members = sort_array(
        collect_list(
            struct("place", *_TOKEN_COLUMNS, has_fixed_count, "frames", "chars")
        )
    ).alias("tokens")
    own_pages = F.max("own_pages").alias("own_pages")
    classes = (
        _drop_optional_text(tokens)
        .groupBy("site", "layout", "pages", "uses", "vector")
        .agg(own_pages, members)
    )
    layouts = classes.groupBy("site", "layout").agg(
        own_pages, sort_array(collect_list(struct("pages", "tokens")))
    )

    def build_templates(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (*layout, build_template(layout_classes))
            for *layout, layout_classes in rows
        )

    return materialize(
        map_partitions(
            layouts,
            build_templates,
            "site long, layout long, pages long, template binary",
        )
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return `(page_id, url, text)` for each `(page_id, url, html)` row, inferring templates from `pages` by default.

    The text contains the article's blocks in page order, one per line, with character references decoded and
    whitespace collapsed. Pages are not truncated. A null or empty page yields empty text, and pages without a host are
    grouped as one host. A page with no template, or with only duplicates of itself to compare with, is treated as all
    slots and scored on its own text. A layout missing from the supplied `templates` falls back to the template of its
    host's most common layout. Rows with null or duplicate ids are all returned, and other columns are ignored.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_cached = lru_cache(256)(load_template)
        for batch in batches:
            for chunk in map(batch.__getitem__, bounded_slices(batch["html"])):
                pairs = zip(chunk["html"].to_pylist(), chunk["template"].to_pylist())
                texts = [
                    extract_article_text(tokenize_page(html), load_cached(template))
                    for html, template in pairs
                ]
                yield chunk.select(["page_id", "url"]).append_column(
                    "text", pa.array(texts, pa.string())
                )

    df = pages.select(
        "page_id",
        "url",
        sanitize_text("html").alias("html"),
        _site_hash().alias("site"),
    )
    df = df.withColumn(
        "layout",
        xxhash64("site", map_slices(col("html"), _compute_layout_signatures, "long")),
    )
    schema = df.select("page_id", "url").schema.toNullable().add("text", "string")
    df = _join_templates(
        df, infer_templates(pages) if templates is None else templates, "layout"
    )
    if templates is not None:
        most_common_template = max_by("template", struct("pages", "layout")).alias(
            "template"
        )
        site_templates = templates.groupBy("site").agg(
            F.sum("pages").alias("pages"), most_common_template
        )
        df = _join_templates(
            df.withColumnRenamed("template", "own"), site_templates, "site"
        )
        df = df.withColumn("template", coalesce("own", "template"))
    return df.select("page_id", "url", "html", "template").mapInArrow(
        extract_batches, schema
    )


def _site_hash() -> Column:
    return xxhash64(url_host("url"))


def _aggregate_token_stats(tokens: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate statistics per token within each group. The output can be re-aggregated."""
    return tokens.groupBy(*group_cols, *_TOKEN_COLUMNS).agg(
        *(
            F.sum(name).alias(name)
            for name in ("pages", "uses", "vector", "place", "chars")
        ),
        *(F.min(name).alias(name) for name in ("least_uses", "furniture")),
        *(F.max(name).alias(name) for name in ("most_uses", "frames")),
    )


def _filter_frequent_tokens(tokens: DataFrame, min_pages: int) -> DataFrame:
    """Keep tokens on at least `min_pages` pages of their layout, or of their host if the layout has too little data."""
    min_content_pages = F.min(when(~col("furniture"), col("pages")))
    is_sparse = (F.max("pages") < min_pages) | (F.max("pages") == min_content_pages)
    sparse_layouts = materialize(
        tokens.groupBy("layout")
        .agg(is_sparse.alias("thin"))
        .filter("thin")
        .select("layout")
    )
    layout_stats = tokens.withColumn("own_pages", col("pages"))
    sparse_tokens = materialize(
        join_aggregate(layout_stats, sparse_layouts, "layout").select(
            "site", "layout", "role", "own_pages"
        )
    )
    host_stats = _aggregate_token_stats(
        tokens.join(
            sparse_tokens.select("site", "role").distinct(),
            ["site", "role"],
            "left_semi",
        ),
        "site",
    )
    is_frequent = col("pages") >= min_pages
    fallback = join_aggregate(
        sparse_tokens, host_stats.filter(is_frequent), ["site", "role"]
    )
    frequent = join_aggregate(
        layout_stats.filter(is_frequent), sparse_layouts, "layout", "left_anti"
    ).unionByName(fallback)
    # A frame found only on duplicates of one page gives no evidence of which text is static.
    return materialize(
        frequent.withColumn("frames", col("frames") & (col("pages") > col("own_pages")))
    )


def _drop_optional_text(tokens: DataFrame) -> DataFrame:
    """Drop text found on only some of its parent element's pages. It never nests, and it grows with layout size."""
    elements = tokens.filter(~col("is_text"))
    parents = materialize(
        elements.select("layout", col("role").alias("parent"), "pages")
    )
    return elements.unionByName(
        salt_hot_keys_and_join(
            tokens.filter("is_text"), parents, parents.columns, "role", "left_semi"
        )
    )


def _join_templates(df: DataFrame, templates: DataFrame, key: str) -> DataFrame:
    """Left join templates, salting hot keys that would fill a task on their own. There is at most one per task."""
    num_tasks = get_max_parallelism(df.sparkSession)
    total_pages = templates.agg(F.sum("pages")).first()[0] or 0
    is_hot = col(key).isin(
        [
            row[key]
            for row in templates.filter(col("pages") * num_tasks > total_pages)
            .select(key)
            .collect()
        ]
    )
    df = df.withColumn(
        "salt",
        when(is_hot, pmod(F.hash("page_id", "url"), lit(num_tasks))).otherwise(0),
    )
    salts = explode(sequence(lit(0), when(is_hot, num_tasks - 1).otherwise(0))).alias(
        "salt"
    )
    return df.join(
        templates.select(key, salts, "template"), [key, "salt"], "left"
    ).drop("salt")


def _compute_layout_signatures(pages: pa.Array) -> pa.Array:
    return pa.array(
        [
            detect_page_layout(tokenize_page(html)).signature
            for html in pages.to_pylist()
        ],
        pa.int64(),
    )


def _iter_token_occurrences(pages: Iterator[tuple]) -> Iterator[tuple]:
    """Yield one `_OCCURRENCE_SCHEMA` row for each distinct token of each page."""
    for site, page, html in pages:
        tokens, depths, stats_by_role = tokenize_page(html), [], {}
        signature, frame, is_boilerplate = detect_page_layout(tokens)
        for pos, (token, num_chars) in enumerate(
            zip(tokens, count_non_link_chars(tokens, [False] * len(tokens)))
        ):
            depths.append(depths[token.parent] + 1 if pos else 0)
            if token.role not in stats_by_role:
                parent = tokens[token.parent].role if pos else None
                stats_by_role[token.role] = [
                    parent,
                    depths[-1],
                    not token.tag,
                    pos in frame,
                    is_boilerplate[pos],
                    pos,
                    0,
                    0,
                ]
            stats_by_role[token.role][-2] += 1
            stats_by_role[token.role][-1] += num_chars
        yield from (
            (site, signature, page, role, *stats)
            for role, stats in stats_by_role.items()
        )
