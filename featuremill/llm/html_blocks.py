"""Split a web page into text blocks and compute shallow features for each block and its neighbours."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

TEXT_FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
)

# Markup features: "furniture" is the boilerplate score and "landmark" is the main content score. On pages without
# landmarks, "in_core" indicates whether the block is in the container with the most unlinked words.
FEATURES = (*TEXT_FEATURES, "tag_rank", "furniture", "landmark", "in_core")

# Tags grouped by how they affect text flow.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = set(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = set("p blockquote pre figcaption caption".split())
ITEM_TAGS = set("li dd dt td th".split())
LIST_TAGS = set("ul ol dl table thead tbody tfoot tr figure".split())
BOILERPLATE_TAGS = set("aside button dialog footer form header label menu nav".split())
CONTAINER_TAGS = set(
    "address article body center details div fieldset hgroup hr html legend main section summary".split()
)
WRAPPER_TAGS = set("article div form main".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | PROSE_TAGS
    | ITEM_TAGS
    | LIST_TAGS
    | BOILERPLATE_TAGS
    | CONTAINER_TAGS
)
TAG_RANKS = {
    **dict.fromkeys(ITEM_TAGS, 1),
    **dict.fromkeys(PROSE_TAGS, 2),
    **dict.fromkeys(HEADING_TAGS, 3),
    "h1": 4,
}

# Keywords in classes, ids and roles: strong boilerplate hints, weak hints that could also name an article section,
# and neutral layout terms. A name containing any other word, such as "side-effects", is not treated as a hint.
BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement adverts aside breadcrumb breadcrumbs comment comments complementary
    contentinfo cookie disqus footer gdpr masthead menu menubar modal nav navbar navigation newsletter pager pagination
    popup promo sidebar signup sponsor sponsored subscribe teaser teasers toolbar topbar widget widgets""".split()
)
WEAK_BOILERPLATE_WORDS = set(
    """alert banner consent cookies copyright dialog discussion foot header notice recommended related replies reply
    responses search share sharing side social tags""".split()
)
LAYOUT_WORDS = set(
    """area article articles bar block body bottom box button buttons col column container content entry form global
    inner item js left links list main outer page panel post posts primary right row secondary section site slot text
    top unit user wrap wrapper""".split()
)
CONTENT_NAME_PATTERN = re.compile(r"\b(article|content|entry|main|post|story)\b")
NAME_SPLIT_PATTERN = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
TRUNCATED_TAG_PATTERN = re.compile(r"</?[A-Za-z][^<>]*+\Z")
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{8})0*+([0-9]{0,8})[0-9]*+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

DOUBTFUL, FURNITURE = 1, 2
NAMED_CONTENT, MAIN, ARTICLE = 1, 2, 3
HEADLINE_BONUS = 4


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning blocks ``first`` to ``end`` (exclusive). ``box`` is its nearest ancestor container."""

    tag: str
    box: Element | None
    block_tag: str
    first: int
    end: int = 0
    landmark: int = 0
    furniture: int = 0
    is_unseen: bool = False
    is_link: bool = False


class Block(NamedTuple):
    """A run of text uninterrupted by block-level tags."""

    text: str
    words: int
    link_density: float
    holder: Element


class BlockParser(HTMLParser):
    """Collects blocks and elements. Unclosed elements end with their parents, and unmatched end tags are ignored."""

    def __init__(self) -> None:
        super().__init__()
        self.stack = [Element("html", None, "html", 0)]
        self.open_tags: Counter[str] = Counter()
        self.elements = list(self.stack)
        self.blocks: list[Block] = []
        self.pending: list[str] = []
        self.link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent = self.stack[-1]
        # Implied end tags: any block closes an open paragraph, and a new list item or link closes the previous one.
        if (parent.block_tag == "p" and tag in BLOCK_TAGS) or (
            parent.block_tag == tag and tag in ITEM_TAGS
        ):
            self.handle_endtag(parent.block_tag)
        elif tag == "a":
            self.handle_endtag(tag)
        parent = self.stack[-1]
        is_block = tag in BLOCK_TAGS or tag in INVISIBLE_TAGS
        element = Element(
            tag, _nearest_container(parent), tag if is_block else parent.block_tag, 0
        )
        element.is_unseen = parent.is_unseen or tag in INVISIBLE_TAGS
        element.is_link = parent.is_link
        element.furniture = FURNITURE * (tag in BOILERPLATE_TAGS)
        element.landmark = {"article": ARTICLE, "main": MAIN}.get(tag, 0)
        if attrs and tag not in ("html", "body"):
            self._read_attributes(element, {name: value or "" for name, value in attrs})
        if _is_block_boundary(element):
            self._end_block()
        if tag == "br" and not element.is_unseen:
            self.pending.append(" ")
        if tag not in VOID_TAGS:
            element.first = len(self.blocks)
            self.stack.append(element)
            self.open_tags[tag] += 1
            self.elements.append(element)

    def _read_attributes(self, element: Element, attributes: dict[str, str]) -> None:
        element.is_link |= element.tag == "a" and "href" in attributes
        element.is_unseen |= "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        names = " ".join(
            attributes[name]
            for name in ("class", "id", "role", "itemprop")
            if name in attributes
        )
        is_code = self.open_tags["pre"] or self.open_tags["code"]
        if (
            names
            and element.tag != "a"
            and element.tag not in HEADING_TAGS
            and not is_code
        ):
            element.furniture = max(
                [element.furniture, *map(_boilerplate_hint, names.split())]
            )
            if element.tag in BLOCK_TAGS and CONTENT_NAME_PATTERN.search(
                NAME_SPLIT_PATTERN.sub(" ", names).lower()
            ):
                element.landmark = max(
                    element.landmark,
                    MAIN if attributes.get("role") == "main" else NAMED_CONTENT,
                )

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self._close_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        parent = self.stack[-1]
        if not parent.is_unseen:
            self.pending.append(data)
            if parent.is_link:
                self.link_chars += len("".join(data.split()))

    def close(self) -> None:
        super().close()
        while self.stack:
            self._close_element()

    def _close_element(self) -> str:
        element = self.stack[-1]
        if _is_block_boundary(element):
            self._end_block()
        self.stack.pop().end = len(self.blocks)
        self.open_tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if words := "".join(self.pending).split():
            text = " ".join(words)
            self.blocks.append(
                Block(
                    text,
                    len(words),
                    self.link_chars / (len(text) - len(words) + 1),
                    self.stack[-1],
                )
            )
        self.pending, self.link_chars = [], 0


def _boilerplate_hint(name: str) -> int:
    keywords = set(NAME_SPLIT_PATTERN.sub(" ", name).lower().split()) - LAYOUT_WORDS
    if not keywords or keywords - BOILERPLATE_WORDS - WEAK_BOILERPLATE_WORDS:
        return 0
    return FURNITURE if keywords & BOILERPLATE_WORDS else DOUBTFUL


def _is_block_boundary(element: Element) -> bool:
    return not element.is_unseen and element.tag in BLOCK_TAGS


def _nearest_container(element: Element) -> Element:
    return (
        element if element.tag in CONTAINER_TAGS or element.tag == "td" else element.box
    )


def _coverage_mask(elements: Iterable[Element], n_blocks: int) -> list[bool]:
    """Return a mask of the blocks contained in any of ``elements``."""
    deltas = [0] * (n_blocks + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


def _boilerplate_scores(blocks: list[Block], elements: list[Element]) -> list[int]:
    """Return the highest boilerplate score among each block's ancestors, ignoring page-level wrappers.

    Headlines inside a main or article landmark score 0.
    """
    cum_words = [0, *accumulate(block.words for block in blocks)]
    in_main = _coverage_mask(
        (element for element in elements if element.landmark == MAIN), len(blocks)
    )
    in_article = _coverage_mask(
        (element for element in elements if element.landmark >= MAIN), len(blocks)
    )
    is_headline = [
        block.holder.block_tag == "h1" and block.link_density < 1 for block in blocks
    ]
    cum_headlines = [0, *accumulate(is_headline)]
    cum_main = [0, *accumulate(in_main)]

    def is_page_wrapper(element: Element) -> bool:
        start, end = element.first, element.end
        has_content = (
            cum_headlines[end] > cum_headlines[start]
            or 0 < cum_main[-1] == cum_main[end] - cum_main[start]
        )
        return (
            element.tag in WRAPPER_TAGS
            and has_content
            and 2 * (cum_words[end] - cum_words[start]) > cum_words[-1]
        )

    flagged = [
        element
        for element in elements
        if element.furniture and not is_page_wrapper(element)
    ]
    strongly_flagged = (
        element for element in flagged if element.furniture == FURNITURE
    )
    flags = zip(
        _coverage_mask(flagged, len(blocks)),
        _coverage_mask(strongly_flagged, len(blocks)),
        is_headline,
        in_article,
    )
    return [
        0 if headline and in_content else any_hint + strong_hint
        for any_hint, strong_hint, headline, in_content in flags
    ]


def _landmark_scores(
    blocks: list[Block], unlinked_words: list[float], elements: list[Element]
) -> list[int]:
    """Score blocks by the page's top-ranked landmarks: +rank inside them, -rank outside, or 0 if there are none.

    A landmark that starts with a link and is not the longest of its rank is excluded as a teaser for another page.
    """
    cum_words = [0, *accumulate(unlinked_words)]
    sizes = {
        element: cum_words[element.end] - cum_words[element.first]
        for element in elements
        if element.landmark
    }
    top_rank, max_size = max(
        ((element.landmark, size) for element, size in sizes.items() if size),
        default=(0, 0),
    )
    candidates = (
        element
        for element, size in sizes.items()
        if element.landmark == top_rank and size
    )
    landmarks = (
        element
        for element in candidates
        if sizes[element] == max_size or blocks[element.first].link_density < 1
    )
    return [
        top_rank if inside else -top_rank
        for inside in _coverage_mask(landmarks, len(blocks))
    ]


def _core_content_mask(blocks: list[Block], unlinked_words: list[float]) -> list[bool]:
    """Return a mask of the blocks in the highest-scoring container.

    Containers are scored by the unlinked words in them and in their direct child containers, with a bonus for
    containing or directly following a headline. If the best container's parent starts with a headline and is not
    ``html`` or ``body``, the parent is used instead.
    """
    scores: Counter[Element] = Counter()
    boosted = set()
    for i, (block, n_words) in enumerate(zip(blocks, unlinked_words)):
        container = _nearest_container(block.holder)
        scores[container] += n_words * (
            1 if block.holder.block_tag in TAG_RANKS else 0.75
        )
        if container.box:
            scores[container.box] += n_words * (
                0.5 if block.holder.block_tag in TAG_RANKS else 0.75
            )
        if n_words and block.holder.block_tag == "h1":
            boosted |= {
                container,
                *(
                    _nearest_container(next_block.holder)
                    for next_block in blocks[i + 1 : i + 2]
                ),
            }
    core = max(
        scores,
        key=lambda container: scores[container]
        * (HEADLINE_BONUS if container in boosted else 1),
    )
    parent = core.box
    if (
        parent
        and parent.tag not in ("html", "body")
        and blocks[parent.first].holder.block_tag == "h1"
    ):
        core = parent
    return _coverage_mask([core], len(blocks))


def page_blocks(html: str) -> tuple[list[str], list[tuple[float, ...]]]:
    """Return the text and ``FEATURES`` of each visible block, in document order."""
    parser = BlockParser()
    # Match browsers: treat marked sections as comments up to the next ">", and decode oversized references as U+FFFD.
    parser.feed(
        LONG_CHAR_REF_PATTERN.sub(
            r"&#0\1", TRUNCATED_TAG_PATTERN.sub("", html).replace("<![", "<! [")
        )
    )
    parser.close()
    blocks = parser.blocks
    if not blocks:
        return [], []
    boilerplate_scores = _boilerplate_scores(blocks, parser.elements)
    word_counts = [block.words for block in blocks]
    densities = [block.link_density for block in blocks]
    unlinked_words = [
        n * (1 - density) * (score < FURNITURE)
        for n, density, score in zip(word_counts, densities, boilerplate_scores)
    ]
    landmark_scores = _landmark_scores(blocks, unlinked_words, parser.elements)
    features = zip(
        word_counts,
        densities,
        [0, *word_counts],
        [0, *densities],
        [*word_counts[1:], 0],
        [*densities[1:], 0],
        [TAG_RANKS.get(block.holder.block_tag, 0) for block in blocks],
        boilerplate_scores,
        landmark_scores,
        [
            inside and not score
            for inside, score in zip(
                _core_content_mask(blocks, unlinked_words), landmark_scores
            )
        ],
    )
    return [block.text for block in blocks], list(features)
