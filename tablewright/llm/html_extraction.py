"""Extract the main text of web pages by removing each site's template.

A site wraps every article in the same menus, notices and footers, whatever markup it uses for them. The first
pass hashes every element subtree, and Spark counts the hashes per host. The second pass removes the subtrees
that recur on many of the host's pages and extracts the article from the remainder. Pages are parsed twice rather
than persisted between passes, so only hashes are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import compress

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, unique_column_name
from tablewright.llm.frames import make_text_udf, with_struct_fields
from tablewright.llm.html_tree import Page, parse_page
from tablewright.llm.page_layout import Layout, covered_block_mask
from tablewright.llm.urls import url_host
from tablewright.operators.joins import attach
from tablewright.sources.scratch import ScratchSpace, pin

# Sentinel subtree key emitted for every page, used to count the pages per host. Real subtree keys are non-negative.
_WHOLE_PAGE = -1

# Templates with more keys than this are not joined in full to every page. Each page gets only the keys it contains.
LARGE_TEMPLATE = 1000


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of a host's template.

    A subtree must occur on at least ``min_pages`` and at least ``min_share`` of the host's pages. Inside a declared
    article, ``min_share_in_article`` applies instead, because authors often reuse paragraphs. Outside an article,
    ``min_pages_at_any_share`` pages also qualify, because each section or language of a large host has its own
    template.
    """

    min_pages: int = 4
    min_share: float = 0.5
    min_share_in_article: float = 0.9
    min_pages_at_any_share: int = 100

    def __post_init__(self) -> None:
        if (
            min(self.min_pages, self.min_pages_at_any_share) < 2
            or min(self.min_share, self.min_share_in_article) <= 0
        ):
            raise ValueError("A template needs at least two pages and a positive share")


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    separator: str = "\n",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add ``text``, each page's article text, and ``n_template_blocks``, the number of template blocks removed.

    Character references are decoded, whitespace within a block is collapsed to single spaces, and blocks are joined
    in page order with ``separator``. Pages are parsed in full, regardless of length or malformed markup.

    Null or empty HTML produces empty text. A page without a host has no template. Pages on the same host with the
    same main text are counted once, so duplicate rows and mirrors do not cause an article to be treated as a template.
    Each input row produces one output row, and an empty input returns no rows. Existing columns with the output
    names are overwritten.
    """
    host = unique_column_name(pages, "_host")
    template_column = unique_column_name(pages, "_template")
    with ScratchSpace(pages.sparkSession) as scratch:
        template_keys = _find_template_subtrees(
            pages, rule, url_column, html_column, scratch
        )
        with_host = pages.withColumn(host, url_host(col(url_column)))
        joined = _join_templates(
            with_host, template_keys, host, html_column, template_column, scratch
        )
    extract_udf = make_text_udf(
        partial(_extract_main_texts, separator), "text string, n_template_blocks bigint"
    )
    return with_struct_fields(
        joined, extract_udf(col(html_column), col(template_column))
    ).drop(host, template_column)


def _find_template_subtrees(
    pages: DataFrame,
    rule: TemplateRule,
    url_column: str,
    html_column: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return a (``host``, ``subtree``) row for each subtree key in a host's template."""
    with_host = pages.select(
        url_host(col(url_column)).alias("host"), col(html_column).alias("html")
    ).filter("host <> ''")
    counts = (
        _explode_subtrees(with_host)
        .groupBy("host", "subtree")
        .agg(F.count_distinct("content").alias("pages"))
    )
    frequent = scratch.pin(counts.filter(F.col("pages") >= rule.min_pages))
    is_total = F.col("subtree") == _WHOLE_PAGE
    in_article = F.col("subtree") % 2 == 1
    totals = frequent.filter(is_total).select(
        "host", F.col("pages").alias("host_pages")
    )
    required_share = F.when(in_article, rule.min_share_in_article).otherwise(
        rule.min_share
    )
    meets_share = F.col("pages") >= required_share * F.col("host_pages")
    meets_count = ~in_article & (F.col("pages") >= rule.min_pages_at_any_share)
    with_totals = attach(frequent.filter(~is_total), totals, ["host"], "inner")
    return scratch.pin(
        with_totals.filter(meets_share | meets_count).select("host", "subtree")
    )


def _join_templates(
    pages: DataFrame,
    template_keys: DataFrame,
    host: str,
    html_column: str,
    template_column: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``template_column``, an array of the host's template keys that includes at least those on the page.

    A host can have any number of sections. Pages of hosts with large templates are parsed an extra time to find
    the keys they contain, so that the work per page does not grow with the size of the host.
    """
    large_hosts = scratch.pin(
        template_keys.groupBy("host").count().filter(F.col("count") > LARGE_TEMPLATE)
    )
    small_templates = attach(template_keys, large_hosts, ["host"]).filter(
        F.isnull("count")
    )
    per_host = pin(
        small_templates.groupBy("host")
        .agg(F.collect_list("subtree"))
        .toDF(host, template_column)
    )
    joined = attach(pages, per_host, [host])
    if large_hosts.isEmpty():
        return joined

    page_key = F.xxhash64(col(host), col(html_column))
    keyed = pages.select(
        col(host).alias("host"), page_key.alias("page"), col(html_column).alias("html")
    )
    occurrences = scratch.pin(
        _explode_subtrees(attach(keyed, large_hosts, ["host"], "left_semi")).drop(
            "content"
        )
    )
    matched = attach(occurrences, template_keys, ["host", "subtree"], "left_semi")
    page = unique_column_name(pages, "_page")
    page_template = unique_column_name(pages, "_own_template")
    per_page = pin(
        matched.groupBy("page").agg(F.collect_set("subtree")).toDF(page, page_template)
    )
    joined = attach(
        joined.withColumn(page, page_key),
        per_page,
        [page],
        hot_keys_from=pages.withColumn(page, page_key),
    )
    return joined.withColumn(
        template_column, F.coalesce(col(template_column), col(page_template))
    ).drop(page, page_template)


def _explode_subtrees(pages: DataFrame) -> DataFrame:
    """Explode each page's ``html`` into one row per ``subtree`` key, with the hash of its main text as ``content``."""
    hashed = with_struct_fields(
        pages,
        make_text_udf(_hash_subtrees, "content bigint, subtrees array<bigint>")("html"),
    )
    return hashed.withColumn("subtree", F.explode("subtrees")).drop("html", "subtrees")


def _analyze_page(markup: bytes) -> tuple[Page, Layout, list[int]]:
    """Return the parsed page, its layout and its subtree keys.

    A key is the subtree's hash, with the lowest bit indicating whether the subtree is in the article.
    """
    page = parse_page(markup.decode(errors="replace"))
    layout = Layout(page)
    return (
        page,
        layout,
        [
            subtree.hash & ~1 | layout.article[subtree.blocks.start]
            for subtree in page.subtrees
        ],
    )


def _hash_subtrees(markups: list[bytes]) -> dict[str, object]:
    content_hashes, subtree_keys = [], []
    for page, layout, keys in map(_analyze_page, markups):
        main_text = "\n".join(
            block.text for block in compress(page.blocks, layout.main)
        )
        content_hashes.append(xxhash.xxh3_64_intdigest(main_text) >> 1)
        subtree_keys.append([_WHOLE_PAGE, *set(keys)])
    return {"content": content_hashes, "subtrees": subtree_keys}


def _extract_main_texts(
    separator: str, markups: list[bytes], templates: pa.Array
) -> dict[str, object]:
    texts, removed_counts = [], []
    for (page, layout, keys), template_keys in zip(
        map(_analyze_page, markups), templates.to_pylist()
    ):
        template = set(template_keys or ())
        template_mask = covered_block_mask(
            page,
            (subtree for subtree, key in zip(page.subtrees, keys) if key in template),
        )
        main_blocks = (
            block
            for block, is_main, is_template in zip(
                page.blocks, layout.main, template_mask
            )
            if is_main and not is_template
        )
        texts.append(separator.join(block.text for block in main_blocks))
        removed_counts.append(sum(template_mask))
    return {"text": texts, "n_template_blocks": removed_counts}
