"""Extract the main text of web pages using the line-block distribution function (Chen, 2010).

Stripping the markup produces one line per text block, with blank lines at container boundaries. Text density,
the sum of line lengths over a sliding window, rises sharply where body text starts and drops to zero where it
ends; the lines in between are kept. Lines are weighted by their markup: links, boilerplate and anything outside
an explicitly marked article have zero weight.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from itertools import chain, count, groupby
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tablewright.llm.columns import text_or_empty
from tablewright.runtime import freeze_worker_gc

# HTML tags grouped by layout role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset("article center div header main td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote body br caption dd details dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 hr li nav ol p pre section summary table th tr ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button canvas dialog footer iframe menu nav noscript object script select style svg "
    "template textarea title".split()
)
SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
# Words in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share side sidebar social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A class such as "has-sidebar" describes the layout around the text, not the element itself.
LAYOUT_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python raises when parsing an integer with thousands of digits, and no valid code point is that long.
OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
BLANKS_PER_CONTAINER = 2
# Elements nested deeper than this are treated as part of their parent.
MAX_PATH_DEPTH = 64


class Container(NamedTuple):
    """A layout element: its tag, its class or id, and its sequence number in the page."""

    tag: str
    name: str | None
    number: int = 0


class ElementContext(NamedTuple):
    """Parser state for an open element, including the state inherited from its ancestors."""

    tag: str = ""
    path: tuple[Container, ...] = ()
    furniture: bool = False
    suspects: frozenset[int] = (
        frozenset()
    )  # possible boilerplate: forms and elements with a boilerplate name
    article: int = 0  # 1 inside the page's main element, 2 inside an article
    link: bool = False
    headline: bool = False


class Line(NamedTuple):
    """A text block, its non-link character count, and the context of the element it starts in."""

    text: str
    weight: int
    place: ElementContext

    @property
    def look(self) -> list[Container]:
        """The container path with sequence numbers cleared, so paths compare by tag and name only."""
        return [container._replace(number=0) for container in self.place.path]


Block = list[tuple[str, ElementContext]]


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    words = (
        word
        for name in names
        if not LAYOUT_NAME.search(name)
        for word in NAME_WORD.findall(name)
    )
    return not BOILERPLATE_NAMES.isdisjoint(map(str.lower, words))


def _enter_element(
    tag: str, attributes: dict[str, str | None], number: int, parent: ElementContext
) -> ElementContext:
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    is_main = tag == "main" or attributes.get("role") == "main"
    is_hidden = "hidden" in attributes or bool(
        HIDDEN_STYLE.search(attributes.get("style") or "")
    )
    is_suspect = tag == "form" or (
        attributes and tag not in ("html", "body") and _has_boilerplate_name(attributes)
    )
    # Ignore containers inside an article so they don't split its text.
    extends_path = (
        tag in CONTAINER_TAGS
        and parent.article < 2
        and len(parent.path) < MAX_PATH_DEPTH
    )
    name = attributes.get("class") or attributes.get("id")
    return ElementContext(
        tag,
        (*parent.path, Container(tag, name, number)) if extends_path else parent.path,
        parent.furniture
        or is_hidden
        or tag in BOILERPLATE_TAGS
        or (tag == "header" and not parent.article),
        (
            parent.suspects | {number}
            if is_suspect and len(parent.suspects) < MAX_PATH_DEPTH
            else parent.suspects
        ),
        max(parent.article, 2 * is_article, int(is_main)),
        parent.link or (tag == "a" and "href" in attributes),
        parent.headline or tag == "h1",
    )


class _TextBlockParser(HTMLParser):
    """Collects a page's text blocks, skipping obvious boilerplate. Tolerates missing and duplicate end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = [[]]
        self._open = [ElementContext()]
        self._open_tags = Counter()
        self._numbers = count(1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_block_at(tag)
        if tag in BLOCK_TAGS and tag != "br":
            self._close("p")
        if tag in SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        if tag not in VOID_TAGS:
            self._open.append(
                _enter_element(tag, dict(attrs), next(self._numbers), self._open[-1])
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end_block_at(tag)
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].furniture:
            self.blocks[-1].append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def _end_block_at(self, tag: str) -> None:
        if tag in BLOCK_TAGS and self.blocks[-1]:
            self.blocks.append([])

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1


def _find_content_wrappers(blocks: Sequence[Block]) -> set[int]:
    """Find suspected boilerplate elements that contain a headline and most of the text, e.g. a page-wide form."""
    chars_by_element, with_headline, total_chars = Counter(), set(), 0
    for data, context in chain.from_iterable(blocks):
        total_chars += (n_chars := len(data.strip()))
        for number in context.suspects:
            chars_by_element[number] += n_chars
        if context.headline:
            with_headline |= context.suspects
    return {
        number for number in with_headline if 2 * chars_by_element[number] > total_chars
    }


def _extract_lines(html: str) -> Iterator[Line]:
    parser = _TextBlockParser()
    parser.feed(OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    wrappers = _find_content_wrappers(parser.blocks)
    for block in parser.blocks:
        fragments = [
            (data, context) for data, context in block if context.suspects <= wrappers
        ]
        if text := " ".join("".join(data for data, _ in fragments).split()):
            link_chars = sum(
                len(data.strip()) for data, context in fragments if context.link
            )
            yield Line(text, max(0, len(text) - link_chars), fragments[0][1])


def _insert_blank_lines(lines: Sequence[Line]) -> Iterator[Line | None]:
    """Yield the lines, with None (a blank line) at container boundaries and in place of non-content lines.

    Consecutive single-line containers with the same tag and name are treated as paragraphs and not separated.
    """
    article_level = max((line.place.article for line in lines), default=0)
    line_counts = Counter(container for line in lines for container in line.place.path)
    prev = []
    for line in lines:
        path = [
            node if line_counts[node] > 1 else node._replace(number=0)
            for node in line.place.path
        ]
        yield from [None] * BLANKS_PER_CONTAINER * (
            len(prev) + len(path) - 2 * len(commonprefix([prev, path]))
        )
        is_prose = (
            2 * line.weight >= len(line.text)
            or line.place.headline
            or (article_level and line.weight)
        )
        yield line if is_prose and line.place.article == article_level else None
        prev = path


def _find_dense_regions(
    lines: Sequence[Line | None], window: int
) -> Iterator[tuple[int, list[Line]]]:
    """Yield the peak density and the lines of each contiguous region with nonzero text density."""
    weights = [line.weight + 1 if line else 0 for line in lines]
    window_sums = (sum(weights[i : i + window]) for i in range(len(lines)))
    for has_text, region in groupby(
        zip(window_sums, lines), key=lambda pair: pair[0] > 0
    ):
        if has_text:
            densities, region_lines = zip(*region)
            yield max(densities), [line for line in region_lines if line]


def _total_weight(lines: Sequence[Line]) -> int:
    return sum(line.weight for line in lines)


def main_text(html: str, window: int = 3, min_density: int = 100) -> str:
    """Return the article text of a single page, one line per text block.

    A region is a candidate if some `window` lines contain at least `min_density` characters; on sparser pages the
    threshold drops to the page's peak density. The article is the first candidate with text after a headline, or
    else the one with the highest total weight. A headline immediately before it is included, as are regions that
    continue its container after a gap.
    """
    regions = list(
        _find_dense_regions(
            list(_insert_blank_lines(list(_extract_lines(html)))), window
        )
    )
    if not regions:
        return ""
    threshold = min(min_density, max(peak for peak, _ in regions))
    candidates = [lines for peak, lines in regions if peak >= threshold]
    headlined = next(
        (
            lines
            for lines in candidates
            if any(line.place.headline for line in lines[:-1])
        ),
        None,
    )
    article = headlined or max(candidates, key=_total_weight)
    top_line = max(article, key=lambda line: line.weight)
    # An unnamed container that also contains the headline is the whole article; others may be one of several parts.
    is_unnamed = not any(container.name for container in top_line.look[-1:])
    is_complete = is_unnamed and any(
        line.place.headline and line.place.path == top_line.place.path
        for line in article
    )

    def continues_article(line: Line) -> bool:
        return (
            line.place.path == top_line.place.path
            if is_complete
            else line.look == top_line.look
        )

    result, previous = [], []
    for _, lines in regions:
        if lines is article or any(map(continues_article, lines)):
            result += (
                lines
                if result or headlined
                else [*(line for line in previous if line.place.headline), *lines]
            )
        previous = lines
    return "\n".join(line.text for line in result)


def extract_main_text(
    pages: DataFrame, window: int = 3, min_density: int = 100
) -> DataFrame:
    """Extract the main text from each page's `html`, returning `page_id`, `url`, `text` and `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null, empty and boilerplate-only pages produce an empty string. Rows are processed independently without a
    shuffle, so null or duplicate ids and URLs pass through. Ties between equally weighted regions go to the first.
    """
    html_df = pages.select("page_id", "url", text_or_empty("html").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        for batch in batches:
            texts = pa.array(
                (main_text(doc.as_py(), window, min_density) for doc in batch["text"]),
                batch["text"].type,
            )
            yield batch.set_column(2, "text", texts)

    return html_df.mapInArrow(extract, html_df.schema).withColumn(
        "n_chars", length("text").cast("long")
    )
