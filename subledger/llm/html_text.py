"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density". Main content has many characters per
tag and little link text, and is found in the element whose children have the highest total density.

Density is computed in two passes. The first locates the article's core, with names like "sidebar" only lowering a
block's score. Suspected boilerplate that does not contain the core is then removed, and the second pass selects
content from the remaining elements.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum
from html import unescape
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from subledger.llm.columns import with_struct_fields
from subledger.llm.tasks import sliced_udf

# Tags grouped by their role in the HTML content model.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = HEADING_TAGS | set("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Elements that are never part of an article.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Blocks that hold body text, blocks whose class, id and role do not indicate boilerplate, and record containers.
TEXT_BLOCK_TAGS = HEADING_TAGS | set("blockquote dl figure ol p pre table ul".split())
NAME_CHECK_EXEMPT_TAGS = HEADING_TAGS | set(
    "caption tbody td tfoot th thead tr".split()
)
RECORD_TAGS = {"article", "blockquote", "div", "li"}
# Keywords in a class, id or role: those that indicate boilerplate, and those that only describe layout.
ADVERT_WORDS = set(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | set("""
    banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies respond
    responses share sidebar social subscribe widget
""".split())
LAYOUT_WORDS = set("""
    area articles bar block bottom box button buttons container inner item items left link links list main outer page
    panel posts primary right secondary section site slot top unit wrap wrapper
""".split())
# Minimum length of a complete article. A block this long may be the article regardless of its name.
MIN_ARTICLE_CHARS = 300


class BoilerplateLikelihood(Enum):
    """How strongly a block's tag and names indicate boilerplate. Values weight density when locating the article."""

    NONE = 1.0
    HEADER = 0.5
    POSSIBLE = 0.3
    LIKELY = 0.2
    STRONG = 0.02


# Possessive quantifiers and optional terminators keep matching linear-time, even on malformed markup.
MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) [^>]*+ (?: (?<=/)> | .*?(?:</\1[^>]*+>?|\Z) )
           | (/?)([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+ )*+) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*+=\s*+("[^"]*+|'[^']*+|\S++)""", re.IGNORECASE
)
# Tokenizes names like "mainNav" or "side-bar". Skips "has-sidebar", "tag-social" etc., which don't name the element.
NAME_WORD_PATTERN = re.compile(
    r"\b(?:has|with|no|category|tag)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)"
)
# Python rejects integer strings with thousands of digits. Eight digits are enough to exceed the Unicode range.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])|.*?display\s*:\s*none""",
    re.DOTALL | re.IGNORECASE,
)


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    in_link: bool = False
    article: "_Element | None" = None
    main: "_Element | None" = None
    is_furniture: bool = False
    suspicion: BoilerplateLikelihood = BoilerplateLikelihood.NONE
    is_landmark: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    densest: "_Element | None" = None


# A text run: (block number, containing element, text).
_TextRun = tuple[int, _Element, str]


def _decode_entities(text: str) -> str:
    return (
        unescape(OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def _classify_boilerplate(tag: str, attributes: str) -> BoilerplateLikelihood:
    """Classify by tag and names. A name's last word counts most: "post-comments" is LIKELY, "related-work" POSSIBLE."""
    raw_names = (
        " ".join(NAME_ATTRIBUTE_PATTERN.findall(attributes)).split()
        if attributes and tag not in NAME_CHECK_EXEMPT_TAGS
        else ()
    )
    tokenized_names = (
        [word for word in map(str.lower, NAME_WORD_PATTERN.findall(name)) if word]
        for name in raw_names
    )
    names = [
        keywords
        for words in tokenized_names
        if (keywords := [word for word in words if word not in LAYOUT_WORDS])
    ]
    words = {word for name in names for word in name}
    last_words = {name[-1] for name in names}
    if tag not in BLOCK_TAGS:
        return (
            BoilerplateLikelihood.STRONG
            if last_words & ADVERT_WORDS
            else BoilerplateLikelihood.NONE
        )
    if words and words <= BOILERPLATE_WORDS:
        return BoilerplateLikelihood.STRONG
    if tag == "form" or last_words & BOILERPLATE_WORDS:
        return BoilerplateLikelihood.LIKELY
    if tag == "header" or "header" in last_words:
        return BoilerplateLikelihood.HEADER
    return (
        BoilerplateLikelihood.POSSIBLE
        if words & BOILERPLATE_WORDS
        else BoilerplateLikelihood.NONE
    )


def _create_element(tag: str, attributes: str, parent: _Element) -> _Element:
    element = _Element(
        tag,
        parent,
        parent.block,
        parent.in_link or tag == "a",
        parent.article,
        parent.main,
    )
    element.is_furniture = (
        parent.is_furniture
        or tag in BOILERPLATE_TAGS
        or bool(attributes and HIDDEN_ATTRIBUTE_PATTERN.match(attributes))
    )
    if not element.is_furniture and (attributes or tag in ("form", "header")):
        element.suspicion = _classify_boilerplate(tag, attributes)
    if tag in BLOCK_TAGS:
        element.block = element
        element.article = element if tag == "article" else parent.article
        element.main = element if tag == "main" else parent.main
        if not element.is_furniture and (
            tag == "main" or tag == "h1" and element.article
        ):
            (element if tag == "main" else element.article).is_landmark = True
    return element


def _parse_html(html: str) -> tuple[list[_Element], list[_TextRun]]:
    """Return the elements (body first) and text runs in document order. Tolerates missing or misplaced end tags."""
    current = body = _Element("body")
    body.block = body
    elements, runs, open_by_tag = [body], [], defaultdict(list)
    block_number = position = 0

    def close_element(element: _Element) -> None:
        nonlocal current
        while current is not element.parent:
            current = open_by_tag[current.tag].pop().parent

    for markup in MARKUP_PATTERN.finditer(html):
        if position < markup.start():
            runs.append(
                (
                    block_number,
                    current,
                    _decode_entities(html[position : markup.start()]),
                )
            )
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        tag_stack = open_by_tag[tag]
        if tag in BLOCK_TAGS:
            block_number += 1
            if is_end_tag and tag_stack:
                close_element(tag_stack[-1])
            while not is_end_tag and (
                current.block.tag == "p"
                or current.block.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                close_element(current.block)
        elif tag == "br":
            runs.append((block_number, current, " "))
        elif (
            tag_stack
            and (is_end_tag or tag == "a")
            and (tag_stack[-1].block is current.block or tag in BOILERPLATE_TAGS)
        ):
            close_element(tag_stack[-1])
        if not is_end_tag:
            elements.append(_create_element(tag, attributes, current))
            if tag not in VOID_TAGS and not (
                tag in BOILERPLATE_TAGS and attributes.endswith("/")
            ):
                tag_stack.append(current := elements[-1])
    runs.append((block_number, current, _decode_entities(html[position:])))
    return elements, runs


def _with_ancestors(elements: Iterable[_Element]) -> set[_Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _with_descendants(
    elements: list[_Element], roots: Iterable[_Element]
) -> set[_Element]:
    visited = set(roots)
    for element in elements:
        if element.parent in visited:
            visited.add(element)
    return visited


def _flag_comment_sections(elements: list[_Element]) -> None:
    """Flag same-tag siblings in a separate container after a complete article as comments, regardless of name."""
    article_indices = (
        index
        for index, element in enumerate(elements)
        if element.tag == "article" and element.chars >= MIN_ARTICLE_CHARS
    )
    if (start := next(article_indices, None)) is None:
        return
    subtree = _with_descendants(elements, [elements[start]])
    ancestors = _with_ancestors([elements[start]])
    after_article = [
        element
        for element in elements[start + len(subtree) :]
        if element.parent not in ancestors
    ]
    records = [
        element
        for element in after_article
        if element.tag in RECORD_TAGS and element.chars
    ]
    sibling_counts = Counter((record.parent, record.tag) for record in records)
    for record in records:
        if sibling_counts[record.parent, record.tag] > 1 and not record.is_landmark:
            record.suspicion = record.parent.suspicion = BoilerplateLikelihood.STRONG


def _find_densest_path(
    elements: list[_Element], protected: set[_Element]
) -> list[_Element]:
    """Return the element with the highest total weighted child density, then its chain of top-scoring children."""
    weights = {elements[0]: 1.0}
    scores = defaultdict(dict)
    for element in elements[1:]:
        is_excluded = element.suspicion is BoilerplateLikelihood.STRONG and (
            protected or element.chars < MIN_ARTICLE_CHARS
        )
        local_weight = (
            1 if element in protected else 0 if is_excluded else element.suspicion.value
        )
        weights[element] = weights[element.parent] * local_weight
        if (score := weights[element] * element.density) > 0:
            scores[element.parent][element] = score
    path = [
        max(
            scores, key=lambda parent: sum(scores[parent].values()), default=elements[0]
        )
    ]
    while child_scores := scores.get(path[-1]):
        path.append(max(child_scores, key=child_scores.get))
    return path


def _drop_boilerplate(elements: list[_Element]) -> list[_Element]:
    """Drop suspected boilerplate unless it contains a landmark, the first article or part of the densest path.

    Elements rated only HEADER or POSSIBLE are kept inside an article or main element.
    """
    _flag_comment_sections(elements)
    strong_boilerplate = _with_descendants(
        elements,
        (
            element
            for element in elements
            if element.suspicion is BoilerplateLikelihood.STRONG
        ),
    )
    articles = [
        element
        for element in elements
        if element.tag == "article" and element.parent not in strong_boilerplate
    ]
    protected = _with_ancestors(
        [element for element in elements if element.is_landmark] + articles[:1]
    )
    densest_path = _find_densest_path(elements, protected)
    protected |= _with_ancestors(densest_path)
    densest_subtree = _with_descendants(elements, {densest_path[0]} - {elements[0]})
    for element in elements[1:]:
        in_article_or_main = element.article or element.main
        is_allowed = (
            element.suspicion is BoilerplateLikelihood.NONE
            or element.suspicion is BoilerplateLikelihood.HEADER
            and in_article_or_main
            or element.suspicion is BoilerplateLikelihood.POSSIBLE
            and (in_article_or_main or element in densest_subtree)
        )
        element.is_furniture = (
            element.parent.is_furniture or not is_allowed and element not in protected
        )
    return [element for element in elements if not element.is_furniture]


def _compute_text_density(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Set each element's composite text density, its child blocks' density sum, and its block with the highest sum."""
    body = elements[0]
    for element in elements:
        element.chars = element.link_chars = element.tags = element.links = (
            element.density
        ) = element.density_sum = 0
        element.densest = None
    for _, element, text in runs:
        element.chars += (chars := len(text.strip()))
        element.link_chars += chars * element.in_link
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.tags += element.tags + 1
        parent.links += element.links + (element.tag == "a")

    page_link_ratio = body.link_chars / (body.chars or 1)
    for element in reversed(elements):
        if not (chars := element.chars):
            continue
        tags = element.tags or 1
        links = element.links or 1
        link_chars = element.link_chars or 1
        base = math.log(
            chars / (chars - element.link_chars or 1) * link_chars
            + page_link_ratio * chars
            + math.e
        )
        element.density = (
            chars / tags * math.log(chars / link_chars * tags / links, base)
        )
        if element.block is element and (
            not element.densest or element.density_sum > element.densest.density_sum
        ):
            element.densest = element
        if element.densest and (parent := element.parent):
            parent.density_sum += element.density
            if (
                not parent.densest
                or element.densest.density_sum >= parent.densest.density_sum
            ):
                parent.densest = element.densest


def _find_dense_roots(elements: list[_Element], scope: _Element) -> set[_Element]:
    """Return the block with the highest density sum in ``scope`` and in each branch that meets the density threshold.

    The threshold is the minimum density along the path from ``scope`` to its highest-sum block.
    """
    if not (element := scope.densest):
        return set()
    threshold = scope.density
    while element is not scope:
        threshold, element = min(threshold, element.density), element.parent
    dense_elements = {scope}
    for element in elements:
        if (
            element.parent in dense_elements
            and element.densest
            and element.density >= threshold
        ):
            dense_elements.add(element)
    return {element.densest for element in dense_elements}


def _find_content_roots(elements: list[_Element]) -> set[_Element]:
    """Select content roots from the whole body by density. Landmarks can only extend the selection.

    The top-scoring landmark adds its own roots, since a headline and lead may be too short to meet the page-level
    threshold. A root inside an article or main element expands to that element; other roots keep their sibling
    text blocks.
    """
    roots = _find_dense_roots(elements, elements[0])
    if landmarks := [
        element for element in elements if element.is_landmark and element.densest
    ]:
        roots |= _find_dense_roots(
            elements, max(landmarks, key=lambda element: element.densest.density_sum)
        )
    containers = {root.parent for root in roots if not (root.article or root.main)} | {
        root.main for root in roots
    }
    sibling_blocks = (
        element
        for element in elements[1:]
        if element.parent in containers and element.tag in TEXT_BLOCK_TAGS
    )
    expanded_roots = {root.article or root.main or root for root in roots}
    return expanded_roots | {
        element for element in sibling_blocks if 2 * element.link_chars < element.chars
    }


def _is_menu(element: _Element) -> bool:
    """Return whether a block is mostly short links. Thresholds are stricter in articles to preserve source lists."""
    min_links, max_label_chars = (6, 12) if element.article or element.main else (3, 25)
    is_link_block = (
        element.block is element
        and element.tag != "p"
        and element.link_chars > 0.8 * element.chars
    )
    return (
        is_link_block
        and element.links >= min_links
        and element.link_chars < max_label_chars * element.links
    )


def html_to_main_text(html: str) -> str:
    all_elements, runs = _parse_html(html)
    elements = [element for element in all_elements if not element.is_furniture]
    _compute_text_density(elements, runs)
    if len(filtered_elements := _drop_boilerplate(elements)) < len(elements):
        _compute_text_density(elements := filtered_elements, runs)
    content = _find_content_roots(elements)
    for element in elements:
        if element.parent in content and not _is_menu(element):
            content.add(element)
    runs_by_block = groupby((run for run in runs if run[1] in content), itemgetter(0))
    blocks = (
        " ".join("".join(text for _, _, text in block).split())
        for _, block in runs_by_block
    )
    return "\n\n".join(filter(None, blocks))


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add or replace ``text`` with the article, including its headline, extracted from the full ``html``.

    Menus, page headers and footers, sidebars, notices, ads, forms, scripts, styles and user comments are removed.
    Character references are decoded, whitespace within a block collapses to one space, and blocks are joined in
    document order with a blank line. A page that is null or has no content yields an empty string. Each row is
    processed independently, without a shuffle, in time linear in its length regardless of nesting depth.
    Empty input produces an empty DataFrame.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                html_to_main_text(html.decode(errors="replace"))
                for html in html_batch.to_pylist()
            ],
            pa.string(),
        )

    return with_struct_fields(
        pages_df,
        struct(
            sliced_udf(pages_df.sparkSession, extract_batch, "string")("html").alias(
                "text"
            )
        ),
    )
