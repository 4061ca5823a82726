"""Split an HTML page into text blocks annotated with features of the surrounding markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Page zones: default, article, boilerplate and hidden. An element inherits its parent's zone or
# moves to a higher-numbered one.
PAGE, ARTICLE, FURNITURE, UNSEEN = range(4)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Words that indicate boilerplate when they start or end a class, id or role name.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Names with these prefixes are modifiers, not boilerplate markers, e.g. "has-sidebar", "tag-menu".
QUALIFIERS = frozenset("category has no tag with without".split())
# Maps elements with an optional end tag to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Block(NamedTuple):
    text: str
    link_density: float
    zone: int
    tag: str
    parent: int


class _Element(NamedTuple):
    tag: str
    zone: int
    number: int
    # Stack depth of the nearest block element: this element or one of its ancestors.
    block_depth: int


def split_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat "<![" as a comment, but HTMLParser fails on unknown marked sections.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: int
) -> int:
    hidden = "display:none" in (attributes.get("style") or "").replace(" ", "")
    if (
        parent_zone == UNSEEN
        or tag in INVISIBLE_TAGS
        or hidden
        or "hidden" in attributes
    ):
        return UNSEEN
    if tag == "main" or attributes.get("role") == "main":
        return ARTICLE
    boilerplate_markers = {tag} & BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body"):
        for name in " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role")
        ).split():
            parts = [part.lower() for part in NAME_PART_PATTERN.findall(name)]
            if parts and parts[0] not in QUALIFIERS:
                boilerplate_markers |= {parts[0], parts[-1]} & BOILERPLATE_WORDS
    if parent_zone == ARTICLE:
        boilerplate_markers.discard("header")
    if boilerplate_markers:
        return FURNITURE
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    return max(parent_zone, ARTICLE if is_article else PAGE)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", PAGE, 0, 0)]
        self._n_open = Counter()
        self._n_elements = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS or tag == "br" and self._after_break:
            self.end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(
                self._open[self._open[-1].block_depth].tag, ()
            ):
                self._close(self._open[self._open[-1].block_depth].tag)
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self.handle_endtag("a")
        if tag not in VOID_TAGS:
            parent = self._open[-1]
            depth = len(self._open) if tag in BLOCK_TAGS else parent.block_depth
            self._n_elements += 1
            self._n_open[tag] += 1
            zone = _classify_zone(tag, dict(attrs), parent.zone)
            self._open.append(_Element(tag, zone, self._n_elements, depth))

    def handle_endtag(self, tag):
        if self._n_open[tag]:
            self._close(tag)
        elif tag == "p":
            self.end_block()

    def handle_data(self, data):
        element = self._open[-1]
        if (
            element.zone == UNSEEN
            or element.zone == FURNITURE != self._open[element.block_depth].zone
        ):
            return
        self._pieces.append(data)
        self._after_break &= data.isspace()
        if self._n_open["a"]:
            self._link_chars += sum(map(len, data.split()))

    def end_block(self):
        if words := "".join(self._pieces).split():
            depth = self._open[-1].block_depth
            element = self._open[depth]
            parent = self._open[self._open[max(depth - 1, 0)].block_depth]
            text = " ".join(words)
            link_density = self._link_chars / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(text, link_density, element.zone, element.tag, parent.number)
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _close(self, tag):
        """Close the innermost ``tag`` and any unclosed elements nested inside it."""
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
