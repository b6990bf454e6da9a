"""Extract the host and visible text from crawled web pages."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpulse.llm.batches import compute_text_features

HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
# Content that is not rendered: comments, scripts and styles.
HIDDEN_CONTENT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script\s*>|\z)|style\b.*?(?:</style\s*>|\z))"
# Opening and closing tags that produce a line break.
LINE_BREAK_PATTERN = (
    r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dt|footer|h[1-6]|header|hr|li|main|nav|p|pre|section"
    r"|td|th|title|tr)\b[^<>]*>"
)
TAG_PATTERN = r"<[A-Za-z/!?][^<>]*>"
_CONTENT_START_PATTERN = r"<(?:main|article)(?:\s[^<>]*)?>"
# Boilerplate: everything outside <main> and <article> on pages that have them, and layout elements on any page.
OUTSIDE_CONTENT_PATTERN = rf"(?is)\A.*?{_CONTENT_START_PATTERN}|</(?:main|article)\s*>.*?(?:{_CONTENT_START_PATTERN}|\z)"
PAGE_LAYOUT_PATTERN = "(?is)" + "|".join(
    rf"<{tag}[\s>].*?</{tag}\s*>" for tag in ("aside", "footer", "header", "nav")
)
# Common HTML entities. The ampersand must come last to avoid double decoding.
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def parse_pages(pages: DataFrame, with_content: bool = False) -> DataFrame:
    """Parse rows of ``page_id``, ``url`` and ``html`` into ``page_id``, ``host`` and visible ``text``; nulls propagate.

    ``with_content`` adds the page's ``main_content`` as ``content``.
    """
    extractors = (
        {"text": visible_text, "content": main_content}
        if with_content
        else {"text": visible_text}
    )
    has_html = F.col("html").isNotNull().alias("has_html")
    html_pages = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        has_html,
        F.col("html").alias("text"),
    )
    parsed = compute_text_features(
        html_pages,
        ["page_id", "host", "has_html"],
        ", ".join(f"{name} string" for name in extractors),
        lambda html: [extract(html) for extract in extractors.values()],
    )
    return parsed.select(
        "page_id",
        "host",
        *(F.when(F.col("has_html"), F.col(name)).alias(name) for name in extractors),
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    return F.nullif(F.lower(F.regexp_extract(F.trim(url), HOST_PATTERN, 1)), F.lit(""))


def visible_text(html: pa.Array) -> pa.Array:
    """Extract the visible text of each page, with one line per block element and no empty lines.

    Arrow's regex engine never backtracks and scans between tags several times faster than Spark's.
    """
    for pattern, replacement in (
        (HIDDEN_CONTENT_PATTERN, ""),
        (LINE_BREAK_PATTERN, "\n"),
        (TAG_PATTERN, ""),
        (r"\n\n+", "\n"),
    ):
        html = pc.replace_substring_regex(html, pattern, replacement)
    text = pc.ascii_trim(html, "\n")
    for entity, character in HTML_ENTITIES.items():
        text = pc.replace_substring(text, entity, character)
    return text


def main_content(html: pa.Array) -> pa.Array:
    """Extract each page's text without boilerplate elements, falling back to all visible text if nothing remains."""
    content_html = html
    for pattern, replacement in (
        (HIDDEN_CONTENT_PATTERN, ""),
        (OUTSIDE_CONTENT_PATTERN, "\n"),
        (PAGE_LAYOUT_PATTERN, "\n"),
    ):
        content_html = pc.replace_substring_regex(content_html, pattern, replacement)
    content = visible_text(content_html)
    fallback_html = pc.if_else(pc.match_substring_regex(content, r"\S"), None, html)
    return pc.coalesce(visible_text(fallback_html), content)
