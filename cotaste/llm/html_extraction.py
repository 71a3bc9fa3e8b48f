"""Extract the main text of web pages by removing each site's template.

The first pass hashes the element subtrees of every page and counts, per host, how many pages contain each subtree.
The second pass removes the recurring subtrees. Parsing twice is cheaper than shuffling the pages by host, which
would also skew the job by putting the largest site in a single task.

Frequency counts cannot detect boilerplate that varies between pages, such as adverts and reader comments, or the
template of a host with few pages. Those are removed by the markup heuristics in `html_page`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cotaste.llm.html_page import Page
from cotaste.llm.rows import (
    wrap_input_row,
    deduplicate_by_id,
    sanitise_text,
    unwrap_input_row,
)
from cotaste.operators.skew import size_aware_join, skew_join
from cotaste.sources.scratch import materialize, stored_result

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of a site's template.

    A subtree must appear on at least `min_pages` of a host's pages and on at least `min_share` of them. The share is
    ignored once it appears on `min_pages_at_any_share` pages, since a large host may have many layouts. Inside an
    element marked up as the article, `min_share_in_article` is always required, because a paragraph quoted by many
    articles is still content. Pages with the same main text count once, so duplicates are not mistaken for a template.
    """

    min_pages: int = 5
    min_share: float = 0.4
    min_share_in_article: float = 0.9
    min_pages_at_any_share: int = 50


DEFAULT_TEMPLATE_RULE = TemplateRule()


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = DEFAULT_TEMPLATE_RULE
) -> DataFrame:
    """Add the main `text` and `n_template_subtrees` to (page_id, url, html) rows, replacing those columns if present.

    Character references are decoded, and whitespace and block boundaries collapse to single spaces. The text is empty
    if html is null or has no main content. A page whose url is null or has no host is treated as having no template.
    Rows are first deduplicated with `deduplicate_by_id`. Empty input returns no rows.
    """
    wrapped_df = wrap_input_row(deduplicate_by_id(pages, "page_id", "html"), "page_id")
    host = F.nullif(F.lower(F.regexp_extract("row.url", _HOST_PATTERN, 1)), F.lit(""))
    with_host_df = wrapped_df.select("page_id", host.alias("host"), "row.html").filter(
        "host IS NOT NULL"
    )
    with_template_df = size_aware_join(
        wrapped_df, template_subtrees(with_host_df, rule), ["page_id"], "left"
    )
    return unwrap_input_row(
        with_template_df,
        text=_extract_page_text("row.html", "template", "site_wide"),
        n_template_subtrees=F.zeroifnull(F.array_size("template")).cast("bigint"),
    )


@stored_result
def template_subtrees(
    pages: DataFrame, rule: TemplateRule = DEFAULT_TEMPLATE_RULE
) -> DataFrame:
    """Return the recurring subtree hashes of (page_id, host, html) rows as (page_id, template, site_wide)."""
    page_hashes_df = materialize(
        pages.withColumn("outline", _hash_page_subtrees("html")).select(
            "page_id", "host", "outline.*"
        )
    )
    subtrees_df = page_hashes_df.select(
        "page_id", "host", "content", F.explode("subtrees").alias("subtree")
    )
    host_counts_df = materialize(
        page_hashes_df.groupBy("host").agg(
            F.count_distinct("content").alias("host_pages")
        )
    )
    subtree_counts_df = subtrees_df.groupBy("host", "subtree").agg(
        F.count_distinct("content").alias("pages")
    )
    recurring_df = skew_join(
        subtree_counts_df.filter(F.col("pages") >= rule.min_pages),
        host_counts_df,
        ["host"],
        costly_rows=True,
    )
    shares_df = recurring_df.select(
        "host",
        "subtree",
        "pages",
        (F.col("pages") / F.col("host_pages")).alias("share"),
    )
    is_template = (F.col("share") >= rule.min_share) | (
        F.col("pages") >= rule.min_pages_at_any_share
    )
    matches_df = skew_join(
        subtrees_df,
        materialize(shares_df.filter(is_template).drop("pages")),
        ["host", "subtree"],
    )
    return matches_df.groupBy("page_id").agg(
        F.collect_list("subtree").alias("template"),
        F.collect_list(
            F.when(F.col("share") >= rule.min_share_in_article, F.col("subtree"))
        ).alias("site_wide"),
    )


def _hash_page_subtrees(html_col: str) -> Column:
    """Return a struct of a page's main text hash (`content`) and its subtree hashes (`subtrees`)."""

    def hash_page(page: Page) -> tuple[int, list[int]]:
        return xxh3_64_intdigest(page.main_text().encode()) >> 1, list(page.subtrees())

    @F.arrow_udf("struct<content: bigint, subtrees: array<bigint>>")
    def hash_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {"content": pa.int64(), "subtrees": pa.list_(pa.int64())}
        )
        for html_batch in batches:
            yield pa.array(
                [hash_page(Page(html.as_py())) for html in html_batch], result_type
            )

    return hash_pages(sanitise_text(html_col))


def _extract_page_text(html_col: str, template_col: str, site_wide_col: str) -> Column:
    @F.arrow_udf("string")
    def extract(
        html_batch: pa.Array, template_batch: pa.Array, site_wide_batch: pa.Array
    ) -> pa.Array:
        texts = [
            Page(html.as_py()).main_text(
                set(template_hashes or ()), set(site_wide_hashes or ())
            )
            for html, template_hashes, site_wide_hashes in zip(
                html_batch, template_batch.to_pylist(), site_wide_batch.to_pylist()
            )
        ]
        return pa.array(texts, pa.string())

    return extract(sanitise_text(html_col), template_col, site_wide_col)
