"""Parse HTML pages into one flat forest of block elements and text nodes, in document order."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import compress
from typing import NamedTuple

import numpy as np

# Semantic cues, matched against a node's tag or the tokens of its class, id or role.
TAG_CUES = {
    "article": "article main",
    "title": "h1",
    "heading": "h1 h2 h3 h4 h5 h6",
    "paragraph": "p pre blockquote figcaption",
    "list": "ul ol li dl dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "clutter": "nav aside footer menu dialog",
    "header": "header",
    "form": "form",
}
TOKEN_CUES = {
    "content": "article body content entry hentry main post prose story text",
    "clutter": (
        "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb "
        "breadcrumbs byline complementary consent contentinfo cookie cookies copyright dialog "
        "disclaimer foot footer gdpr legal login masthead menu meta modal nav navbar navigation "
        "newsletter notice overlay pager pagination popular popup promo recommended related search "
        "share sharing side sidebar signup skip social sponsor sponsored subscribe tags toolbar "
        "topbar trending widget"
    ),
    "header": "head header",
    "comment": "comment comments discussion disqus feedback replies reply respond responses",
}
CUES = list(dict.fromkeys([*TAG_CUES, *TOKEN_CUES]))

# HTML void elements, elements that are not rendered as text, and block-level elements.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BLOCK_TAGS = set(" ".join(TAG_CUES.values()).split()) | set(
    "address center details div fieldset figure hgroup legend section summary".split()
)

# The open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{20,};?")


def _build_cue_bitmasks(cues: dict[str, str]) -> dict[str, int]:
    bitmasks: Counter[str] = Counter()
    for cue, names in cues.items():
        bitmasks.update(dict.fromkeys(names.split(), 1 << CUES.index(cue)))
    return dict(bitmasks)


_TAG_BITS = _build_cue_bitmasks(TAG_CUES)
_TOKEN_BITS = _build_cue_bitmasks(TOKEN_CUES)


class DomForest(NamedTuple):
    """DOM nodes in pre-order. Node ``i``'s subtree is ``i:end[i]``; a root is its own ``parent``.

    ``cues`` is a bitmask over ``CUES``. Only leaves have ``text``, which is never blank.
    """

    parent: np.ndarray
    end: np.ndarray
    cues: np.ndarray
    link_chars: np.ndarray
    text: list[str]

    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.parent == np.arange(len(self.parent)))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])


def parse_pages(pages: Iterable[str]) -> DomForest:
    """Parse pages of any nesting depth, repairing malformed markup much as a browser would."""
    nodes: list[list] = []
    for page in pages:
        _PageParser(nodes).read(page)
    *numeric_fields, text = zip(*nodes)
    return _collapse_wrappers(DomForest(*map(np.array, numeric_fields), list(text)))


def _collapse_wrappers(forest: DomForest) -> DomForest:
    """Remove elements that have no cues and wrap exactly one other element.

    Sites nest any number of these for styling, so they carry no signal about the text inside.
    """
    parent, end, cues, link_chars, text = forest
    node = np.arange(len(parent))
    is_wrapper = (
        (cues == 0) & (parent != node) & (end > node + 2) & (np.roll(end, -1) == end)
    )
    outermost = np.maximum.accumulate(np.where(np.roll(is_wrapper, 1), 0, node))
    keep_mask = ~is_wrapper
    new_index = np.append(0, np.cumsum(keep_mask))
    fields = new_index[parent[outermost]], new_index[end], cues, link_chars
    return DomForest(
        *(field[keep_mask] for field in fields), list(compress(text, keep_mask))
    )


class _OpenElement(NamedTuple):
    tag: str
    block: int
    block_tag: str
    in_link: bool
    unseen: bool


class _PageParser(HTMLParser):
    """Parser that appends a page's nodes to ``nodes``, each as a list of ``DomForest`` fields."""

    def __init__(self, nodes: list[list]) -> None:
        super().__init__()
        self._nodes = nodes
        self._open = [_OpenElement("", self._add(len(nodes)), "", False, False)]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = 0

    def read(self, page: str) -> None:
        self.feed(_OVERLONG_CHAR_REF_PATTERN.sub("�", page))
        # Don't flush an incomplete tag or comment from a truncated download as text.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()
        while self._open:
            self._close_last()

    def parse_html_declaration(self, i: int) -> int:
        """Skip ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_run()
            return
        if tag in _BLOCK_TAGS:
            while (open_block := self._open[-1].block_tag) in (
                "p",
                *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
            ):
                self.handle_endtag(open_block)
        _, block, block_tag, in_link, in_hidden = self._open[-1]
        attr_map = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS or ("-" in tag and block_tag != "p"):
            self._end_run()
            attr_values = [
                attr_map.get(name, "") for name in ("class", "id", "role", "itemprop")
            ]
            cues = _TAG_BITS.get(tag, 0)
            for token in _TOKEN.findall(
                " ".join(attr_values if tag in _BLOCK_TAGS else [tag, *attr_values])
            ):
                cues |= _TOKEN_BITS.get(token.lower(), 0)
            block, block_tag = self._add(block, cues), tag
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attr_map
            or _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))
        )
        in_link = in_link or tag == "a"
        in_hidden = in_hidden or bool(is_hidden)
        self._open.append(_OpenElement(tag, block, block_tag, in_link, in_hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the element and its open descendants. Inline tags never close a visible block."""
        is_inline = tag not in _BLOCK_TAGS and "-" not in tag
        while self._open_tags[tag]:
            innermost = self._open[-1]
            if (
                is_inline and innermost.tag in _BLOCK_TAGS and not innermost.unseen
            ) or self._close_last() == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._run.append(data)
            if self._open[-1].in_link:
                self._link_chars += len(data.strip())

    def _close_last(self) -> str:
        tag, block, block_tag, _, _ = self._open[-1]
        if tag == block_tag:
            self._end_run()
            self._nodes[block][1] = len(self._nodes)
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self._add(self._open[-1].block, 0, min(self._link_chars, len(text)), text)
        self._run, self._link_chars = [], 0

    def _add(
        self, parent: int, cues: int = 0, link_chars: int = 0, text: str = ""
    ) -> int:
        self._nodes.append([parent, len(self._nodes) + 1, cues, link_chars, text])
        return len(self._nodes) - 1
