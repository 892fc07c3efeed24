"""The main text of web pages, by removing each site's template.

Menus, footers and notices are the same on many pages of a site, while articles are not.
Every page is read into elements, and each element's subtree is hashed.  Spark counts on how many
different pages of a host each subtree occurs, and those on many of its pages are cut out.  An
article that mostly consists of such subtrees is a copy and stays whole.  Parts that
say what they are, such as ``nav`` elements or advert boxes, go from sites with few pages as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.common import stored
from adsift.llm.markup import BLOCKS, Element, blocks, elements, parse
from adsift.operators.common import null_safe_join
from adsift.session import ship_package
from adsift.sources.tables import read_table

MIN_PAGES = 10  # different pages of a host that share a template's subtree, at least
MIN_SHARE = 0.1  # the same as a share of the host's different pages

MAIN = ("article", "main")
# Elements that never hold an article's text.
OTHER_TAGS = {"aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object",
              "script", "select", "style", "svg", "template", "textarea", "title"}
# Blocks that are a template's only as parts of a larger one: short ones recur in ordinary text.
SINGLE = {"body", "html", "head", "li", "p", "h1", "h2", "h3", "h4", "h5", "h6", "td", "th", "tr", "thead", "tbody", "tfoot", "caption",
          "dt", "dd", "figcaption", "summary", "hr", "pre", "blockquote", *MAIN}
# Words in an element's class, id or role that say the same.
OTHER_WORDS = re.compile(
    r"ad|ads|advert|advertisement|banner|breadcrumbs?|comments?|complementary|consent|cookies?|footer|login|"
    r"menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|search|share|sharing|sidebar|social|sponsored|"
    r"subscribe|toolbar")
OTHER_LABELS = re.compile(rf"(?:.*[-_])?(?:{OTHER_WORDS.pattern})(?:[-_].*)?")


def _is_other(element: Element) -> bool:
    if element.tag in OTHER_TAGS:
        return True
    return element.tag not in ("html", "body", *MAIN[1:]) and any(map(OTHER_LABELS.fullmatch, element.label.split()))


def _is_other_inside(element: Element) -> bool:
    """The same within an article, whose headings have ids such as ``market-share``."""
    return element.tag in OTHER_TAGS or any(map(OTHER_WORDS.fullmatch, element.names.split()))


def subtrees(page: Element) -> set[int]:
    """Digests of the block elements that may belong to a site's template."""
    return {e.digest for e in elements(page, lambda e: e.tag != "head") if e.tag in BLOCKS - SINGLE and not e.holds_main}


def main_text(page: Element, template: set[int]) -> str:
    """All text of a page without its template's subtrees and the parts that say what they are.

    Without a template, this is the text of the main element, or else of the articles, if there are any.
    """
    def shared(element: Element) -> bool:
        return element.digest in template and not element.holds_main

    def inside(element: Element) -> bool:
        return not _is_other_inside(element)

    def unshared(element: Element) -> bool:
        return inside(element) and not shared(element)

    def article(element: Element) -> list[str] | None:
        if element.tag not in MAIN or element.tag == "main" and element.holds_main:
            return None
        whole = blocks(element, inside)
        rest = blocks(element, unshared) if template else whole
        return rest if 2 * sum(map(len, rest)) > sum(map(len, whole)) else whole

    def part(element: Element) -> list[str] | None:
        return blocks(element, unshared, article) if element.tag == "main" and element.holds_main else article(element)

    # Outside of articles, a page header is no part of the text.
    def outside(element: Element) -> bool:
        return element.tag != "header" and not _is_other(element) and not shared(element)

    # Where nothing is known of the site's template, only the page's own markup can tell it from the text.
    for tag in () if template else ("main", "article"):
        found = [e for e in elements(page, lambda e: e.tag != tag and not _is_other(e)) if e.tag == tag and not _is_other(e)]
        if texts := [line for e in found for line in part(e)]:
            return "\n\n".join(texts)
    return "\n\n".join(blocks(page, outside, part))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """The main text of every page.

    Returns one row per input row: ``page_id``, ``url`` and ``text``, whose blocks are separated by an
    empty line.  White space within a block is one space.  Null html counts as empty and gives an
    empty text.  Copies of a page count once when templates are sought.  Pages whose url has no
    host share no template.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce(pages[html_col].cast("string"), F.lit(""))
    host = F.lower(F.try_parse_url(pages[url_col], F.lit("HOST")))
    pages = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url"), host.alias("host"), html.alias("html"),
                         F.xxhash64(html).alias("html_hash"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(subtrees(parse(html.as_py()))) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["host"], batch["html_hash"], pa.array(found, pa.list_(pa.int64()))],
                                             names=["host", "html_hash", "subtrees"])

    hosts = pages.select("host", "html_hash", "html").where("host is not null")
    found = hosts.mapInArrow(digests, "host string, html_hash bigint, subtrees array<bigint>")
    found = stored(found.select("host", "html_hash", F.explode("subtrees").alias("subtree")).distinct(), "subtrees")
    sizes = hosts.select("host", "html_hash").distinct().groupBy("host").agg((F.count("*") * min_share).alias("least"))
    shared = found.groupBy("host", "subtree").count().where(F.col("count") >= min_pages)
    templates = stored(shared.join(sizes, "host").where(F.col("count") >= F.col("least")).select("host", "subtree"), "templates")
    cuts = stored(found.join(templates, ["host", "subtree"]).groupBy("host", "html_hash")
                  .agg(F.collect_set("subtree").alias("template")),
                  "page-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(parse(html.as_py()), set(cut.as_py() or ())) for html, cut in zip(batch["html"], batch["template"])]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    joined = null_safe_join(pages, cuts, ["host", "html_hash"], "left").select("page_id", "url", "html", "template")
    types = {f.name: f.dataType.simpleString() for f in joined.schema}
    return joined.mapInArrow(extract, f"page_id {types['page_id']}, url {types['url']}, text string")


def extract_main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page and its length."""
    text = extract_main_text(read_table(spark, tables_dir, "pages"))
    return text.withColumn("n_chars", F.char_length("text").cast("long"))
