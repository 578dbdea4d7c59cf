"""Extract the main text of web pages using a wrapper inferred from all pages of the same host.

A wrapper (:mod:`botsieve.llm.wrappers`) records which text belongs to a site's template, which slots contain mostly
links, and how much prose each remaining slot contains on average. The article is the region of the layout where that
prose is concentrated, excluding anything the markup identifies as boilerplate.

Inference never collects a host's pages into one task. Each task pre-aggregates its pages by host and shape, the partial
wrappers are merged per salt bucket, and the buckets are merged per host. This avoids skew even when one host has a
third of the pages.

Element names that occur on few of a host's pages, such as a unique id on each article's container, are treated as
slots, like variable text. These containers align, so they do not grow the wrapper. Every page is matched against its
host's full wrapper, whose size affects only how many rows store it and how it is joined to the page.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Container, Generator, Iterable, Iterator
from functools import lru_cache, partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, sha2, struct

from botsieve.functions.expressions import aliased_columns, with_columns
from botsieve.functions.skew import get_shuffle_partitions
from botsieve.llm.page_outline import (
    ADVERT_NAMES,
    HEADINGS,
    TextBlock,
    Element,
    parse_outline,
    run_trampoline,
)
from botsieve.llm.tasks import (
    map_batches,
    to_utf8_bytes,
    with_computed_columns,
    with_struct_fields,
)
from botsieve.llm.wrappers import (
    Term,
    from_json,
    generalise,
    get_element_label,
    match,
    build_page_term,
    to_json,
)
from botsieve.sources.scratch import ScratchTable, materialize

MAX_WRAPPER_TERMS = 1500

_HOST_EXPR = "lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1))"
_PART_SCHEMA = "host string, part long, pieces array<string>"
# Every page has this label, so its count equals the host's page count.
_ROOT_LABEL = "body"
_SALT_BUCKETS = 64
_WRAPPER_BATCH_SIZE = 512
_LABEL_BATCH_SIZE = 50_000
_ARTICLE_BATCH_SIZE = 64

# Tags, and words in class names, ids and roles, that mark content as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    """alert alertdialog aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup recommended related replies reply respond search share sharing
    side sidebar signup social subscribe toolbar topbar trending widget""".split()
)
# These also match as the suffix of a compound name, such as "topnav".
_BOILERPLATE_SUFFIXES = ("banner", "comments", "footer", "menu", "nav", "sidebar")
# Common headings of boilerplate sections, with spaces and digits removed.
_BOILERPLATE_CAPTION = re.compile(
    "(readers?|users?|visitors?|recent|latest)?comments|(leave|add|post)a(comment|reply)|what(our)?readers(say|think)"
    "|(related|more|popular|recent)(articles|links|news|posts|stories)|you(may|might)alsolike"
)
# These mark a comment section, unless the element has its own paragraphs, in which case it is part of the article.
_DISCUSSION_NAMES = frozenset("discussion feedback reactions responses thread".split())
# Names that mark a header or container as belonging to the article.
_ARTICLE_NAMES = frozenset("article content entry post story".split())
_CONTAINER_NAMES = _ARTICLE_NAMES | frozenset("blog layout page".split())
# Tags used for prose rather than page layout.
_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
_TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())

_MENU_LINK_SHARE = 0.7
# Names on less than this fraction of a host's pages, or on only one of several, are page-specific rather than site-wide.
_SITE_NAME_SHARE = 0.01
# Constant text on less than this fraction of a host's pages may just be an article that was crawled twice.
_TEMPLATE_SHARE = 0.25
# The article search descends into a child with at least this fraction of its parent's prose. The threshold is lower
# for the child containing the title, since comments are often longer than the article.
_DOMINANT_SHARE, _TITLED_SHARE = 0.6, 0.15
# <article> elements with less than this fraction of the largest one's prose are treated as teasers.
_TEASER_SHARE = 0.25
# An element with the page's first heading and this fraction of its prose must contain the article.
_CONTAINER_SHARE = 0.9


def infer_wrappers(pages: DataFrame, max_terms: int = MAX_WRAPPER_TERMS) -> DataFrame:
    """Infer each host's wrapper from the ``url`` and ``html`` of its pages, returning ``host, piece, wrapper``.

    Each wrapper is stored in full as JSON chunks of up to ``max_terms`` terms, with ``piece`` numbering them from 0.
    Pages without a host are ignored.
    """
    with_host_df = pages.select(
        *aliased_columns(host=_HOST_EXPR), to_utf8_bytes("html").alias("html")
    ).filter("host <> ''")
    labelled_df = with_host_df.join(materialize(_site_labels(with_host_df)), "host")
    wrappers = map_batches(labelled_df, partial(_merge_shapes, max_terms), _PART_SCHEMA)
    for num_buckets in (_SALT_BUCKETS, 1):
        sorted_df = (
            with_columns(wrappers, lane=f"part % {num_buckets}")
            .repartition("host", "lane")
            .sortWithinPartitions("host", "lane", "part")
        )
        wrappers = map_batches(
            sorted_df, partial(_merge_salted_wrappers, max_terms), _PART_SCHEMA
        )
    return materialize(
        wrappers.selectExpr("host", "posexplode(pieces) AS (piece, wrapper)")
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add or replace ``text`` with the text blocks of each page's article, one per line in document order.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are excluded.
    HTML entities are decoded, and whitespace within a block is collapsed to one space. Null HTML, or a page without
    an article, yields an empty string. Duplicate rows are preserved. If ``wrappers`` from :func:`infer_wrappers`
    is not provided, it is inferred from ``pages``.
    """
    wrappers_df = infer_wrappers(pages) if wrappers is None else wrappers
    per_host_df = wrappers_df.groupBy("host").agg(
        *aliased_columns(
            pieces="count(*)", wrapper="IF(count(*) = 1, min(wrapper), NULL)"
        )
    )
    # A materialized table has a known size, so Spark broadcasts it only if it is small, and otherwise splits skewed hosts.
    hosts_table = ScratchTable(per_host_df, large="count_if(pieces > 1)")
    with_host_df = pages.select(
        *aliased_columns(host=_HOST_EXPR), struct("*").alias("row")
    )
    joined_df = with_host_df.join(hosts_table.rows, "host", "left")
    html = to_utf8_bytes("row.html")
    if hosts_table.figures["large"]:
        joined_df = joined_df.select("*", sha2(html, 256).alias("digest"))
        large_wrapper_pages_df = joined_df.filter("pieces > 1").select(
            "host", "digest", html.alias("html")
        )
        joined_df = joined_df.join(
            materialize(_extract_articles_salted(large_wrapper_pages_df, wrappers_df)),
            ["host", "digest"],
            "left",
        )
    else:
        joined_df = with_columns(joined_df, article="string(NULL)")

    def extract_batch(*columns: pa.Array) -> list:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        texts = (
            (
                main_text(page.decode(errors="replace"), *_parse_wrapper(wrapper))
                if article is None
                else article
            )
            for page, wrapper, article in rows
        )
        return [list(texts)]

    extracted_df = with_computed_columns(
        joined_df, extract_batch, "text string", html, col("wrapper"), col("article")
    )
    return with_struct_fields(extracted_df, struct("text"), beside="row.*")


def main_text(
    html: str, wrapper: Term | None = None, labels: Container[str] | None = None
) -> str:
    """Extract one page's article using its host's wrapper. Pass the wrapper's ``labels`` to avoid recomputing them."""
    body = parse_outline(html)
    slots = match(
        wrapper, build_page_term(body, wrapper and (labels or wrapper.labels()))
    )
    return "\n".join(
        block.text
        for block in _Page(body, slots, wrapper.pages if wrapper else 0).article()
    )


class _Page:
    """A page whose text blocks are weighted by the average amount of prose in their wrapper slots."""

    def __init__(
        self, body: Element, slots: Iterable[tuple[Term, Term]], host_pages: int
    ):
        self._body = body
        self._template_pages = max(2, _TEMPLATE_SHARE * host_pages)
        self._weight: dict[Element | TextBlock, float] = {}
        self._heading_weight: dict[Element, float] = {}
        self._tags: dict[Element, set[str]] = {}
        self._menu_blocks: set[TextBlock] = set()
        self._remarks: set[Element] = set()
        self._slots = [
            (slot, page_term.blocks) for slot, page_term in slots if page_term.blocks
        ]

    def article(self) -> list[TextBlock]:
        """Return the blocks of the main text in document order."""
        self._weigh_blocks(with_template=True)
        run_trampoline(
            self._drop_furniture(self._body, self._weigh(self._body), in_article=False)
        )
        # If no text varies, the host has only duplicates of this page, so the wrapper cannot identify the template.
        for with_template in (False, True):
            self._weigh_blocks(with_template)
            self._weigh(self._body)
            regions = self._regions()
            if any(self._weight[region] for region in regions):
                break
        return [block for region in regions for block in self._from_title(region)]

    def _weigh_blocks(self, with_template: bool) -> None:
        for slot, blocks in self._slots:
            is_template = (
                slot.wording is not None and slot.pages >= self._template_pages
            )
            avg_prose_chars = (
                (slot.chars - slot.link_chars) / slot.pages
                if with_template or not is_template
                else 0
            )
            if slot.link_chars > _MENU_LINK_SHARE * slot.chars:
                self._menu_blocks.update(blocks)
                avg_prose_chars = 0
            self._weight.update(dict.fromkeys(blocks, avg_prose_chars / len(blocks)))

    def _weigh(self, root: Element) -> float:
        for element in _elements_bottom_up(root):
            total_weight = heading_weight = 0.0
            for child in element.children:
                total_weight += self._weight[child]
                if isinstance(child, Element):
                    heading_weight += self._heading_weight[child] + self._weight[
                        child
                    ] * (child.opening.tag in HEADINGS)
            self._weight[element], self._heading_weight[element] = (
                total_weight,
                heading_weight,
            )
        return self._weight[root]

    def _tags_of(self, root: Element) -> set[str]:
        """Return the tags of an element and its descendants before boilerplate removal."""
        if root not in self._tags:
            for element in _elements_bottom_up(root):
                child_tags = (
                    self._tags[child]
                    for child in element.children
                    if isinstance(child, Element)
                )
                self._tags[element] = {element.opening.tag}.union(*child_tags)
        return self._tags[root]

    def _drop_furniture(
        self, element: Element, page_weight: float, in_article: bool
    ) -> Generator:
        content_children = []
        for child in _skip_boilerplate_sections(element):
            if isinstance(child, Element):
                tag, names, hidden, _ = child.opening
                if hidden or tag in _BOILERPLATE_TAGS or child in self._remarks:
                    continue
                is_header = tag == "header" or "header" in names
                if (
                    is_header
                    and tag not in _PROSE_TAGS
                    and (in_article or _is_article_header(child, element))
                ):
                    content_children += (
                        node
                        for node in _iter_elements(child)
                        if node.opening.tag in HEADINGS
                    )
                    continue
                is_likely_boilerplate = (
                    _has_boilerplate_name(child)
                    or tag == "form"
                    or (is_header and not in_article)
                )
                if is_likely_boilerplate and not self._wraps_article(
                    child, page_weight
                ):
                    continue
                if tag == "article":
                    self._remarks.update(self._remarks_on(child))
                yield self._drop_furniture(
                    child, page_weight, in_article or tag in ("article", "main")
                )
            content_children.append(child)
        element.children = content_children

    def _wraps_article(self, element: Element, page_weight: float) -> bool:
        """Return whether a form, or an element named like ``sidebar-layout``, is actually the page's main container."""
        tags = self._tags_of(element)
        if "main" in tags or (
            "h1" in tags
            and ("article" in tags or self._weight[element] > page_weight / 2)
        ):
            return True
        if element.opening.tag != "form" and _CONTAINER_NAMES.isdisjoint(
            element.opening.names
        ):
            return False
        if "p" not in tags or self._weight[element] <= _CONTAINER_SHARE * page_weight:
            return False
        headings = (
            node for node in _iter_elements(self._body) if node.opening.tag in HEADINGS
        )
        return (
            not _find_outermost(self._body, "h1")
            and next(headings, None) in element.descendants()
        )

    def _remarks_on(self, article: Element) -> list[Element]:
        """Return reader comments, which HTML marks up as articles nested in an article with its own body text."""
        nested_articles = [
            node
            for node in _find_outermost(article, "article")
            if "h1" not in self._tags_of(node)
        ]
        outer_weight = (
            self._running_text(article) - sum(map(self._running_text, nested_articles))
            if nested_articles
            else 0
        )
        return (
            nested_articles
            if outer_weight >= _TITLED_SHARE * self._weight[article]
            else []
        )

    def _regions(self) -> list[Element]:
        """Return the ``<article>`` elements, falling back to the innermost container with most of the prose."""
        region = max(
            _find_outermost(self._body, "main"),
            key=self._weight.get,
            default=self._body,
        )
        headings = (
            node
            for node in _iter_elements(region)
            if node.opening.tag in HEADINGS and self._weight[node]
        )
        title = min(headings, key=lambda heading: heading.opening.tag, default=None)
        articles = _find_outermost(region, "article")
        if title and title.opening.tag == "h1":
            # Teasers and comments are often marked up as articles too, but never contain the page title.
            articles = [
                article for article in articles if _find_outermost(article, "h1")
            ]
        if articles:
            min_weight = _TEASER_SHARE * max(map(self._weight.get, articles))
            return [
                article for article in articles if self._weight[article] >= min_weight
            ]
        title_ancestors = set()
        for element in _elements_bottom_up(region):
            if title in element.children or not title_ancestors.isdisjoint(
                element.children
            ):
                title_ancestors.add(element)
        while child := self._holder_of_article(region, title, title_ancestors):
            region = child
        return [region]

    def _holder_of_article(
        self, element: Element, title: Element | None, title_ancestors: set[Element]
    ) -> Element | None:
        """Return the child to descend into, or ``None`` if that would lose the title or other parts of the article."""
        weighted_children = [child for child in element.children if self._weight[child]]
        containers = [
            child
            for child in weighted_children
            if isinstance(child, Element) and child.opening.tag not in _PROSE_TAGS
        ]
        title_container = next(
            (container for container in containers if container in title_ancestors),
            None,
        )
        best = max(containers, key=self._weight.get, default=None)
        # An article body has paragraphs as direct children, whereas each comment has its own container.
        is_article_body = (
            title_container
            and _has_paragraphs(title_container)
            and not _has_paragraphs(best)
        )
        if title_container and (
            title_container is best or title.opening.tag == "h1" or is_article_body
        ):
            best, meets_threshold = (
                title_container,
                self._running_text(title_container)
                >= _TITLED_SHARE * self._weight[element],
            )
        else:
            meets_threshold = (
                containers == weighted_children
                and best
                and self._weight[best] >= _DOMINANT_SHARE * self._weight[element]
            )
        if not meets_threshold:
            return None
        has_matching_sibling = (
            sum(container.opening == best.opening for container in containers) > 1
        )
        return (
            None
            if has_matching_sibling
            and (best.opening.names or best.opening.tag == "section")
            else best
        )

    def _running_text(self, element: Element) -> float:
        return self._weight[element] - self._heading_weight[element]

    def _from_title(self, region: Element) -> list[TextBlock]:
        """Return the region's prose blocks, excluding any template text before its title."""
        blocks = list(self._prose(region))
        start = next(
            (index for index, block in enumerate(blocks) if self._weight[block]), 0
        )
        is_title = start and any(
            blocks[start] in title.children for title in _find_outermost(region, "h1")
        )
        return blocks[start:] if is_title else blocks

    def _prose(self, region: Element) -> Iterator[TextBlock]:
        """Yield the region's text blocks, skipping link lists and containers with only template text."""
        stack = [(region, child) for child in reversed(region.children)]
        while stack:
            element, child = stack.pop()
            if isinstance(child, TextBlock):
                if child not in self._menu_blocks or self._belongs_to_prose(element):
                    yield child
            elif self._weight[child] or self._belongs_to_prose(child):
                stack += [
                    (child, grandchild) for grandchild in reversed(child.children)
                ]

    def _belongs_to_prose(self, element: Element) -> bool:
        tag = element.opening.tag
        if tag in ("ul", "ol"):
            return self._menu_blocks.isdisjoint(element.descendants())
        return tag in _PROSE_TAGS or tag in _TABLE_TAGS


def _iter_elements(element: Element) -> Iterator[Element]:
    return (node for node in element.descendants() if isinstance(node, Element))


def _elements_bottom_up(root: Element) -> list[Element]:
    """Return an element and its descendant elements, with children before their parents."""
    elements = [root]
    for element in elements:
        elements += [child for child in element.children if isinstance(child, Element)]
    return elements[::-1]


def _is_article_header(header: Element, parent: Element) -> bool:
    """Return whether a header has an article-related name or is the first child of a container with paragraphs."""
    if not _ARTICLE_NAMES.isdisjoint(header.opening.names):
        return True
    return (
        parent.opening.tag != "body"
        and parent.children[0] is header
        and _has_paragraphs(parent)
    )


def _has_boilerplate_name(element: Element) -> bool:
    caption = _get_caption(element)
    names = (*element.opening.names, caption)
    if not _BOILERPLATE_NAMES.isdisjoint(names) or _BOILERPLATE_CAPTION.fullmatch(
        caption
    ):
        return True
    if any(name.endswith(_BOILERPLATE_SUFFIXES) for name in element.opening.names):
        return True
    is_container = element.opening.tag in ("div", "section", "ol", "ul")
    return (
        is_container
        and not _DISCUSSION_NAMES.isdisjoint(names)
        and not _has_paragraphs(element)
    )


def _has_paragraphs(element: Element) -> bool:
    return any(
        isinstance(child, Element) and child.opening.tag == "p"
        for child in element.children
    )


def _get_caption(element: Element) -> str:
    """Return a container's leading heading, such as "Comments (3)", normalized to lowercase letters only."""
    return (
        _get_subheading(element.children[0])
        if element.opening.tag in ("div", "section") and element.children
        else ""
    )


def _get_subheading(node: Element | TextBlock) -> str:
    if (
        isinstance(node, Element)
        and node.opening.tag in HEADINGS
        and node.opening.tag != "h1"
    ):
        text = "".join(
            child.text for child in node.children if isinstance(child, TextBlock)
        )
        return "".join(filter(str.isalpha, text)).lower()
    return ""


def _skip_boilerplate_sections(element: Element) -> Iterator[Element | TextBlock]:
    """Yield the children, skipping from a heading like "3 comments" to the next heading of the same or higher rank."""
    caption_tag = None
    for child in element.children:
        tag = child.opening.tag if isinstance(child, Element) else None
        if tag in HEADINGS and tag <= (caption_tag or tag):
            caption_tag = (
                tag if _BOILERPLATE_CAPTION.fullmatch(_get_subheading(child)) else None
            )
        elif caption_tag and tag and (tag == "main" or _find_outermost(child, "h1")):
            caption_tag = None
        if not caption_tag:
            yield child


def _find_outermost(element: Element, tag: str) -> list[Element]:
    matches, stack = [], element.children[::-1]
    while stack:
        if isinstance(node := stack.pop(), Element):
            if node.opening.tag == tag:
                matches.append(node)
            else:
                stack += node.children[::-1]
    return matches


@lru_cache(maxsize=64)
def _parse_wrapper(stored: str | None) -> tuple[Term | None, frozenset[str] | None]:
    wrapper = from_json([stored]) if stored else None
    return wrapper, wrapper and wrapper.labels()


def _site_labels(pages: DataFrame) -> DataFrame:
    """Return each host's frequent ``labels``. Their number is bounded in proportion to its mean labels per page."""
    label_counts_df = materialize(
        map_batches(pages, _count_labels, "host string, label string, pages long")
    )
    page_counts_df = (
        label_counts_df.filter(f"label = '{_ROOT_LABEL}'")
        .groupBy("host")
        .agg(*aliased_columns(host_pages="sum(pages)"))
    )
    return (
        materialize(
            label_counts_df.groupBy("host", "label").agg(
                *aliased_columns(pages="sum(pages)")
            )
        )
        .join(materialize(page_counts_df), "host")
        .filter(
            f"pages >= greatest(least(2, host_pages), {_SITE_NAME_SHARE} * host_pages)"
        )
        .groupBy("host")
        .agg(*aliased_columns(labels="concat_ws(' ', collect_list(label))"))
    )


def _count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Count a partition's pages per host and label, covering the root label and those of named elements."""
    counts = Counter()

    def flush() -> list:
        rows = [(*key, page_count) for key, page_count in counts.items()]
        counts.clear()
        return list(zip(*rows, strict=True))

    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
            elements = _iter_elements(
                parse_outline(html.as_py().decode(errors="replace"))
            )
            labels = {
                _ROOT_LABEL,
                *(
                    get_element_label(element)
                    for element in elements
                    if element.opening.names
                ),
            }
            counts.update((host, label) for label in labels)
            if len(counts) >= _LABEL_BATCH_SIZE:
                yield flush()
    if counts:
        yield flush()


@lru_cache(maxsize=64)
def _parse_labels(labels: str) -> frozenset[str]:
    return frozenset(labels.split())


def _merge_shapes(max_terms: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Merge a partition's pages into partial wrappers by host and shape. Pages of the same shape align unambiguously."""
    partial_wrappers: dict[tuple[str, int], Term] = {}

    def flush() -> list:
        rows = [
            (*key, to_json(wrapper, max_terms))
            for key, wrapper in partial_wrappers.items()
        ]
        partial_wrappers.clear()
        return list(zip(*rows, strict=True))

    for row in _iter_rows(batches):
        page = build_page_term(
            parse_outline(row["html"].decode(errors="replace")),
            _parse_labels(row["labels"]),
        )
        key = row["host"], zlib.crc32(page.shape().encode())
        partial_wrappers[key] = (
            generalise(partial_wrappers[key], page) if key in partial_wrappers else page
        )
        if len(partial_wrappers) >= _WRAPPER_BATCH_SIZE:
            yield flush()
    if partial_wrappers:
        yield flush()


def _merge_salted_wrappers(
    max_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Merge the partial wrappers for each host and salt bucket in a single streaming pass.

    Wrappers of the same shape are merged first, so the result does not depend on how the pages were partitioned.
    """

    def merge_bucket(rows: Iterator[dict]) -> list[str]:
        shape_groups = groupby(rows, itemgetter("part"))
        shape_wrappers = (
            reduce(generalise, (from_json(row["pieces"]) for row in group))
            for _, group in shape_groups
        )
        return to_json(reduce(generalise, shape_wrappers), max_terms)

    buckets = groupby(_iter_rows(batches), itemgetter("host", "lane"))
    for output_rows in batched(
        ((*key, merge_bucket(rows)) for key, rows in buckets), _WRAPPER_BATCH_SIZE
    ):
        yield list(zip(*output_rows, strict=True))


def _extract_articles_salted(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract the ``article`` for each ``host`` and ``digest`` when the wrapper is too large to join to every page.

    A host's pages are hashed into salt buckets. Its wrapper chunks are replicated to each bucket and sorted first.
    """
    num_buckets = get_shuffle_partitions(pages.sparkSession)
    salted_df = with_columns(pages, lane=f"pmod(xxhash64(digest), {num_buckets})")
    sorted_df = (
        wrappers.join(salted_df.select("host", "lane").distinct(), "host")
        .unionByName(
            salted_df.dropDuplicates(["host", "digest"]), allowMissingColumns=True
        )
        .repartition(num_buckets, "host", "lane")
        .sortWithinPartitions("host", "lane", asc_nulls_last("piece"))
    )
    return map_batches(
        sorted_df, _match_salted_pages, "host string, digest string, article string"
    )


def _match_salted_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    def iter_articles() -> Iterator[tuple]:
        groups = groupby(
            _iter_rows(batches),
            lambda row: (row["host"], row["lane"], row["piece"] is None),
        )
        for (host, _, is_page_group), rows in groups:
            if not is_page_group:
                wrapper = from_json(row["wrapper"] for row in rows)
                labels = wrapper.labels()
                continue
            for row in rows:
                yield host, row["digest"], main_text(
                    row["html"].decode(errors="replace"), wrapper, labels
                )

    for output_rows in batched(iter_articles(), _ARTICLE_BATCH_SIZE):
        yield list(zip(*output_rows, strict=True))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
