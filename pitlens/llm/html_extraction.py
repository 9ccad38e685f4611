"""Extract the main text of web pages by removing each site's template.

Every element subtree of every page is hashed. Spark counts the pages per host that contain each
hash, and frequent subtrees are removed. Frequency alone misses boilerplate that varies between
pages, such as ads and reader comments, and does not work for hosts with only a page or two.
Elements that the markup identifies as outside the article are therefore removed as well.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_set,
    count_distinct,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    when,
)

from pitlens.llm.arrays import Lists, hash_spans
from pitlens.llm.batches import (
    limit_arrow_batch_bytes,
    map_texts,
    sanitize_utf8,
    iter_slices,
    make_struct_array,
)
from pitlens.llm.columns import expand_struct
from pitlens.llm.html_tree import HEADING_TAGS, Element, Page
from pitlens.operators.relational import unique_column_name
from pitlens.operators.skew import skew_join
from pitlens.storage import materialize, materialize_with_cleanup

# Tags, ARIA roles and class or id keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies search share sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)
_PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" and "tag-cookies" do not identify an element's own role.
_MODIFIER = re.compile(r"\b(has|with|without|no|category|tag)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Broadcast templates with at most this many hashes in total, to avoid shuffling the pages.
_MAX_BROADCAST_HASHES = 500_000


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count and fraction of a host's pages for a subtree to be part of its template.

    Attributes:
        min_pages, min_share: thresholds for layout subtrees.
        min_prose_pages, min_prose_share: thresholds for paragraphs, headings and anything inside
            the article. These are stricter because different articles can share a sentence.
    """

    min_pages: int = 3
    min_share: float = 0.02
    min_prose_pages: int = 5
    min_prose_share: float = 0.8


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    host = regexp_extract(
        url, r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?(\[.*?]|[^/?#:\s]*)", 1
    )
    return nullif(lower(host), lit(""))


def learn_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return each ``host`` with its ``template``, an array of its recurring subtree hashes.

    Pages with the same main text count once, so an article served under many URLs is not mistaken
    for a template. Template size is bounded by the average number of subtrees per page divided by
    the smaller of ``min_share`` and ``min_prose_share``.
    """

    def build_templates() -> DataFrame:
        pages_with_host = pages.select(
            extract_host(col("url")).alias("host"), "html"
        ).dropna()
        hashes = map_texts(
            "html", _hash_subtrees, "story long, layout array<long>, prose array<long>"
        )
        page_hashes = materialize(expand_struct(pages_with_host, hashes).drop("html"))

        def explode_subtrees(kind: str) -> DataFrame:
            is_prose = lit(kind == "prose").alias("is_prose")
            return page_hashes.select(
                "host", "story", is_prose, explode(kind).alias("subtree")
            )

        def select_threshold(prose_threshold: float, layout_threshold: float) -> Column:
            return when(col("is_prose"), prose_threshold).otherwise(layout_threshold)

        n_pages = count_distinct("story")
        frequent_subtrees = (
            explode_subtrees("layout")
            .union(explode_subtrees("prose"))
            .groupBy("host", "subtree", "is_prose")
            .agg(n_pages.alias("pages"))
            .where(
                col("pages")
                >= select_threshold(thresholds.min_prose_pages, thresholds.min_pages)
            )
        )
        host_totals = materialize(
            page_hashes.groupBy("host").agg(n_pages.alias("all_pages"))
        )
        min_share = select_threshold(thresholds.min_prose_share, thresholds.min_share)
        return (
            skew_join(materialize(frequent_subtrees), host_totals, "host", "inner")
            .where(col("pages") / col("all_pages") >= min_share)
            .groupBy("host")
            .agg(collect_set("subtree").alias("template"))
        )

    return materialize_with_cleanup(build_templates)


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add the main ``text`` of each page's full ``html``, using the output of ``learn_templates``.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. ``n_chars`` is the text length and ``n_template_blocks`` is the number of blocks
    removed as part of the template. These three columns overwrite any with the same names.

    Null or empty HTML yields an empty text, and malformed HTML is parsed on a best-effort basis.
    No template is applied if the host is missing or unknown. Duplicate pages get the same text.
    """

    def extract_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for markups, hashes in batches:
            for row_slice in iter_slices(markups):
                template_hashes = Lists.of_arrow(hashes[row_slice])
                layouts = (_Layout(markup) for markup in markups[row_slice].to_pylist())
                texts, removed_counts = zip(
                    *(
                        layout.main_text(set(template_hashes[i].tolist()))
                        for i, layout in enumerate(layouts)
                    )
                )
                yield make_struct_array(
                    text=texts,
                    n_chars=[*map(len, texts)],
                    n_template_blocks=removed_counts,
                )

    limit_arrow_batch_bytes()
    host_col = unique_column_name(pages, "host")
    template_col = unique_column_name(pages, "template")
    pages_with_host = pages.withColumn(host_col, extract_host(col("url")))
    templates = templates.select("host", "template").toDF(host_col, template_col)
    if (
        templates.agg(F.sum(size(template_col))).first()[0] or 0
    ) <= _MAX_BROADCAST_HASHES:
        joined = pages_with_host.join(broadcast(templates), host_col, "left")
    else:
        joined = skew_join(pages_with_host, templates, host_col)
    extract_udf = arrow_udf(
        extract_batches, "text string, n_chars long, n_template_blocks long"
    )
    return expand_struct(joined, extract_udf(sanitize_utf8("html"), template_col)).drop(
        host_col, template_col
    )


def _hash_subtrees(markups: pa.Array) -> pa.Array:
    """Hash each page's main text, layout subtrees and prose subtrees."""
    layouts = [_Layout(markup) for markup in markups.to_pylist()]
    texts = Lists.of_utf8(pa.array(layout.main_text(set())[0] for layout in layouts))
    hash_list_type = pa.list_(pa.int64())
    return make_struct_array(
        story=hash_spans(texts.values, texts.bounds[:-1], texts.bounds[1:]).view(
            "int64"
        ),
        layout=pa.array(
            (layout.subtrees(prose=False) for layout in layouts), hash_list_type
        ),
        prose=pa.array(
            (layout.subtrees(prose=True) for layout in layouts), hash_list_type
        ),
    )


class _Layout:
    """A page's boilerplate, article and prose elements, classified from its markup alone."""

    def __init__(self, markup: str | None):
        self._page = Page(markup or "")
        self._chrome: set[Element] = set()
        self._article_of: dict[Element, Element] = {}
        self._prose: set[Element] = set()

        labels = {element: _extract_labels(element) for element in self._page.elements}
        main_ancestors = _collect_ancestors(
            element for element in labels if "<main>" in labels[element]
        )
        headline_ancestors = _collect_ancestors(
            element for element in labels if element.tag == "h1"
        )
        main_ancestors |= _collect_ancestors(filter(_is_article, headline_ancestors))

        for element, element_labels in labels.items():
            article = self._article_of.get(element.parent)
            is_boilerplate = _is_boilerplate(
                element,
                element_labels,
                article is not None,
                element in headline_ancestors,
            )
            if (
                element.parent in self._chrome
                or is_boilerplate
                and element not in main_ancestors
            ):
                self._chrome.add(element)
            elif (
                "<main>" in element_labels
                or element.tag == "article"
                and not _is_article(article)
            ):
                article = element
            if article:
                self._article_of[element] = article
            if (
                article
                or element.tag in _PARAGRAPH_TAGS
                or element.tag == "div"
                and not element_labels
            ):
                self._prose.add(element)

    def subtrees(self, prose: bool) -> list[int]:
        """Return the distinct prose subtree hashes, or the layout ones if ``prose`` is false."""
        text_elements = (
            element for element in self._page.elements if element.digest is not None
        )
        return list(
            {
                self._key(element)
                for element in text_elements
                if (element in self._prose) == prose
            }
        )

    def main_text(self, template: set[int]) -> tuple[str, int]:
        """Return the main text and the number of template blocks removed."""
        removed = set()
        for element in self._page.elements:
            if (
                element.parent in removed
                or element.digest
                and self._key(element) in template
            ):
                removed.add(element)
        blocks = [block for block in self._page.blocks if block[0] not in removed]
        n_removed = len(self._page.blocks) - len(blocks)

        blocks = [block for block in blocks if block[0] not in self._chrome]
        article_scores: Counter[Element] = Counter()
        for element, text, link_chars in blocks:
            if element in self._article_of:
                article_scores[self._article_of[element]] += len(text) - link_chars
        if article_scores:
            main_article = max(article_scores, key=article_scores.get)
            texts = [
                text
                for element, text, _ in blocks
                if self._article_of.get(element) is main_article
            ]
        else:
            texts = [
                text for _, text, link_chars in blocks if 2 * link_chars <= len(text)
            ]
        return "\n".join(texts), n_removed

    def _key(self, element: Element) -> int:
        """Return the subtree's template key.

        Prose and layout use different keys, so a recurring menu never removes a matching heading.
        """
        return ~element.digest if element in self._prose else element.digest


def _extract_labels(element: Element) -> set[str]:
    """Return the class, id and role tokens, plus ``<main>`` or ``<hidden>`` where applicable."""
    labels = {"<main>"} if element.tag == "main" else set()
    for name, raw_value in _ATTRIBUTE.findall(element.attributes):
        name, value = name.lower(), raw_value.strip("\"'")
        if (name, value) == ("role", "main"):
            labels.add("<main>")
        elif name in ("class", "id", "role"):
            labels.update(
                word.lower() for word in _WORD.findall(_MODIFIER.sub(r"\1", value))
            )
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            labels.add("<hidden>")
    return labels


def _is_article(element: Element | None) -> bool:
    return element is not None and element.tag == "article"


def _collect_ancestors(elements: Iterable[Element]) -> set[Element]:
    ancestors = set()
    for element in elements:
        while (element := element.parent) and element not in ancestors:
            ancestors.add(element)
    return ancestors


def _is_boilerplate(
    element: Element, labels: set[str], in_article: bool, has_headline: bool
) -> bool:
    """Return whether the markup identifies an element as boilerplate.

    An element containing a headline is exempt from keyword matching, unless it is the site header.
    """
    if element.tag in _BOILERPLATE_TAGS or "<hidden>" in labels:
        return True
    if element.tag == "header" or labels & {"header", "masthead"}:
        return not in_article
    return not has_headline and (
        element.tag == "form" or bool(labels & _BOILERPLATE_KEYWORDS)
    )
