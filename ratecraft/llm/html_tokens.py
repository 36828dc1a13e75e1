"""Tokenize a web page into tags and words, each with the feature that determines its weight.

Scripts, styles, metadata and comments produce no tokens. Boilerplate (``furniture``) elements,
such as menus and adverts, are identified by tag name or attributes and produce one tag and no
words. Runtime is linear in page size, even for malformed or deeply nested markup.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe|template)(?=[\s>])(?![^>]*/>)
             .*?(?:</\1[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# HTML elements grouped by their role in page layout.
METADATA_TAGS = frozenset("base head link meta".split())
VOID_TAGS = frozenset("area br col embed hr img input source track wbr".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset(
    "blockquote dd dl figure li ol table tbody tfoot thead tr ul".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        "address article aside body br caption center details dialog div dt fieldset figcaption "
        "footer form header hgroup hr html main menu nav p pre section summary td th".split()
    )
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
# Open elements that a start tag implicitly closes. Any block also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role that indicate boilerplate, a header, article content or a teaser.
BOILERPLATE_WORDS = frozenset(
    "ad ads banner byline complementary consent contentinfo copyright dialog disclaimer foot gdpr "
    "login masthead menu modal nav navbar navigation notice pager pagination popup promo related "
    "replies reply respond share sharing side signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
# These stems indicate boilerplate even as substrings, as in "commentlist".
BOILERPLATE_STEM = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|footer|newsletter|sidebar"
)
# Classes that describe an element's topic or neighbours rather than its role, e.g. "tag-cookies".
DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:category|has|no|tag|topic|with|without)[-_]\S*+"
)
HEADER_WORDS = frozenset(["head", "header"])
ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])
TEASER_WORDS = frozenset(["card", "excerpt", "preview", "teaser"])
MENU_LINKS = 3
WORD_KINDS = ("word", "link")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element's properties, complete once closed. ``end`` is its end tag's event index."""

    name: str
    block: "Element | None" = None
    furniture: bool = False
    suspect: bool = False
    landmark: int = 0
    hints: frozenset[str] = frozenset()
    end: int = 0
    words: int = 0
    links: int = 0
    text_blocks: int = 0
    has_text: bool = False
    has_prose: bool = False
    has_blocks: bool = False
    has_title: bool = False

    def kind(self, n_page_words: int) -> str:
        """Return the token kind used to weight this element's tags."""
        # A form, or a class such as "sidebar-layout", may also wrap the article itself.
        wraps_article = self.has_title and 3 * self.words >= n_page_words
        has_only_links = self.links >= MENU_LINKS and not self.has_prose
        is_menu = has_only_links and self.name in ("ul", "ol", "div", "td")
        if self.furniture or is_menu or (self.suspect and not wraps_article):
            return "furniture"
        if self.name not in BLOCK_TAGS:
            return "inline"
        if not self.has_blocks:
            return "leaf"
        return "list" if self.name in LIST_TAGS else "container"


@dataclass
class TokenizedPage:
    """A page's ``(kind, block name, count, block ID)`` tokens and its text by block ID.

    A run of words is stored as one token with a word count. ``marked`` holds the non-overlapping
    spans, from first word to last, of the elements marked up as articles.
    """

    tokens: list[tuple[str, str, int, int]] = field(default_factory=list)
    blocks: defaultdict[int, list[str]] = field(
        default_factory=partial(defaultdict, list)
    )
    marked: list[range] = field(default_factory=list)

    def article(self) -> range:
        """Return the marked span with more than half of the page's words, or an empty range."""
        word_counts = [
            count if kind in WORD_KINDS else 0 for kind, _, count, _ in self.tokens
        ]
        half = sum(word_counts) / 2
        spans = (
            span
            for span in self.marked
            if sum(word_counts[span.start : span.stop]) > half
        )
        return next(spans, range(0))

    def block_text(self, block_id: int) -> str:
        """Return a block's text with character references decoded and whitespace collapsed."""
        return " ".join("".join(self.blocks.get(block_id, ())).split())

    def text(self, span: range) -> str:
        """Return the full text of the blocks that overlap a token span, one block per line."""
        if not span:
            return ""
        block_ids = range(self.tokens[span[0]][3], self.tokens[span[-1]][3] + 1)
        return "\n".join(filter(None, map(self.block_text, block_ids)))


@dataclass(slots=True)
class _ArticleMarker:
    """An element marked up as an article, with its full token span and the span of its words."""

    element: Element
    tokens: range
    words: range


def tokenize(source: str) -> TokenizedPage:
    """Parse an HTML page into tokens, text blocks and article spans."""
    tree, page = _Tree(source), TokenizedPage()
    tokens = page.tokens
    run_indices = []
    landmark_starts = {}
    markers = []
    wrappers = _find_paragraph_wrappers(tree)
    index, block_id, wrapper_end = 0, 0, -1
    while index < len(tree.events):
        event = tree.events[index]
        if isinstance(event, Element):
            kind = event.kind(tree.root.words)
            if event in wrappers:
                wrapper_end = event.end
            if index <= wrapper_end and (kind, event.name) == ("container", "div"):
                kind = "leaf"
            block_id += event.name in BLOCK_TAGS
            tokens.append(
                (kind, event.name if event.name in BLOCK_TAGS else "", 1, block_id)
            )
            if kind == "furniture":
                index = event.end
            elif event.landmark and index < event.end:
                landmark_starts[event] = len(run_indices), len(tokens) - 1
            elif event in landmark_starts:
                first_run, start = landmark_starts[event]
                if first_run < len(run_indices):
                    span = range(run_indices[first_run], run_indices[-1] + 1)
                    markers.append(
                        _ArticleMarker(event, range(start, len(tokens)), span)
                    )
        else:
            kind, name, n_words, text = event
            page.blocks[block_id].append(text)
            if n_words:
                run_indices.append(len(tokens))
                tokens.append((kind, name, n_words, block_id))
        index += 1
    page.marked = _merge_article_spans(_keep_innermost_markers(markers), page)
    return page


def _find_paragraph_wrappers(tree: "_Tree") -> set[Element]:
    """Find similar adjacent ``div`` elements that each wrap one text block, like paragraphs."""
    tags = (
        (index == event.end, event)
        for index, event in enumerate(tree.events)
        if isinstance(event, Element) and event.kind(tree.root.words) == "container"
    )
    wrappers = set()
    for (prev_is_end, prev), (curr_is_end, curr) in pairwise(tags):
        similar = prev.name == curr.name == "div" and prev.hints == curr.hints
        if (
            prev_is_end
            and not curr_is_end
            and similar
            and prev.text_blocks == curr.text_blocks == 1
        ):
            wrappers.update((prev, curr))
    return wrappers


def _keep_innermost_markers(markers: list[_ArticleMarker]) -> list[_ArticleMarker]:
    """Keep the innermost nested ``article``, or else ``main``. Expects markers in closing order."""
    selected, last_start = [], {}
    for marker in markers:
        rank, start = marker.element.landmark, marker.tokens.start
        if not any(
            prev_rank >= rank and prev_start > start
            for prev_rank, prev_start in last_start.items()
        ):
            while selected and selected[-1].tokens.start > start:
                selected.pop()
            selected.append(marker)
            last_start[rank] = start
    return selected


def _merge_article_spans(
    markers: list[_ArticleMarker], page: TokenizedPage
) -> list[range]:
    """Return the markers' spans, merging similar elements with no word or container between them.
    Elements marked as teasers are never merged.
    """
    spans = [marker.words for marker in markers[:1]]
    for prev_marker, marker in pairwise(markers):
        prev, curr = prev_marker.element, marker.element
        similar = (prev.name, prev.hints) == (
            curr.name,
            curr.hints,
        ) and not prev.hints & TEASER_WORDS
        gap_kinds = {
            kind
            for kind, *_ in page.tokens[prev_marker.tokens.stop : marker.tokens.start]
        }
        should_merge = similar and gap_kinds.isdisjoint(("container", *WORD_KINDS))
        spans.append(
            range(spans.pop().start, marker.words.stop)
            if should_merge
            else marker.words
        )
    return spans


def _extract_hints(name: str, attributes: dict[str, str]) -> frozenset[str]:
    """Extract keywords from class, id and role. Skip a heading's id, which repeats its text."""
    keys = ("class", "role") if name in HEADING_TAGS else ("class", "id", "role")
    hint_text = DESCRIPTIVE_CLASS.sub(
        "", " ".join(attributes.get(key, "") for key in keys)
    )
    return frozenset(map(str.lower, NAME_PART.findall(hint_text)))


class _Tree:
    """Parse a page into ``events`` of text runs and balanced tags, inserting missing end tags."""

    def __init__(self, source: str) -> None:
        self.root = Element("html")
        self.root.block = self.root
        self.events: list[Element | tuple[str, str, int, str]] = []
        self._stack = [self.root]
        self._open: defaultdict[str, list[Element]] = defaultdict(list)
        parts = MARKUP.split(source)
        self._text(parts[0])
        for slash, name, attributes, text in zip(
            *(parts[start::5] for start in (2, 3, 4, 5))
        ):
            if slash:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
            if text:
                self._text(text)
        if len(self._stack) > 1:
            self._close(self._stack[1])

    def _text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        parent = self._stack[-1]
        n_words = len(text.split())
        name = parent.block.name
        is_link = self._open["a"] and name not in HEADING_TAGS
        parent.words += n_words
        parent.block.has_text |= n_words > 0
        parent.has_prose |= not is_link and any(map(str.isalnum, text))
        self.events.append(("link" if is_link else "word", name, n_words, text))

    def _start(self, name: str, attributes: str) -> None:
        if name in METADATA_TAGS:
            return
        element = Element(
            name, links=int(name == "a"), has_title=name in ("h1", "main")
        )
        if name in VOID_TAGS or (attributes.endswith("/") and name != "a"):
            element.end = len(self.events)
            self.events.append(element)
            return
        if name in BLOCK_TAGS:
            while self._stack[-1].block.name in ("p", *IMPLIED_END_TAGS.get(name, ())):
                self._close(self._stack[-1].block)
            self._stack[-1].block.has_blocks = True
        element.block = element if name in BLOCK_TAGS else self._stack[-1].block
        self._classify(element, attributes)
        self._stack.append(element)
        self._open[name].append(element)
        self.events.append(element)

    def _classify(self, element: Element, attributes: str) -> None:
        name, hints = element.name, frozenset()
        element.furniture = name in BOILERPLATE_TAGS
        element.landmark = 2 if name == "article" else int(name == "main")
        if attributes and name not in ("html", "body", "main"):
            values = {
                key.lower(): text.strip("\"'")
                for key, text in ATTRIBUTE.findall(attributes)
            }
            style = values.get("style", "").replace(" ", "")
            element.furniture |= "hidden" in values or "display:none" in style
            if values.get("role") == "main" or values.get("itemprop") == "articleBody":
                element.landmark = max(element.landmark, 1)
            # In code blocks, classes such as "comment" are only used for syntax highlighting.
            if not self._open["pre"] and not self._open["code"]:
                hints = _extract_hints(name, values)
        element.hints = hints
        boilerplate_match = hints & BOILERPLATE_WORDS or any(
            map(BOILERPLATE_STEM.search, hints)
        )
        element.suspect = name == "form" or bool(boilerplate_match)
        if name == "header" or (hints & HEADER_WORDS and name not in HEADING_TAGS):
            is_article_header = (
                self._open["article"] or self._open["main"] or hints & ARTICLE_WORDS
            )
            element.furniture |= not is_article_header

    def _end(self, name: str) -> None:
        if self._open[name]:
            element = self._open[name][-1]
            ends_blocks = (
                name in BLOCK_TAGS
                or name == "a"
                or element.furniture
                or element.suspect
            )
            if ends_blocks or element.block is self._stack[-1].block:
                self._close(element)
        elif name in ("p", "br"):
            self._start("br", "")

    def _close(self, target: Element) -> None:
        element = None
        while element is not target:
            element = self._stack.pop()
            self._open[element.name].pop()
            element.end = len(self.events)
            self.events.append(element)
            parent = self._stack[-1]
            parent.words += element.words
            parent.links += element.links
            element.text_blocks += element.has_text
            parent.text_blocks += element.text_blocks
            parent.has_prose |= element.has_prose
            parent.has_title |= element.has_title
