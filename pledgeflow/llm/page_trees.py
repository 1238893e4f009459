"""Web pages as trees of elements, with the features that tell an article from what surrounds it."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# As in browsers, a quote only opens a value right after the equals sign, and a tag that the page ends in runs to its end.
_ATTRIBUTES = r"""(?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+)*+"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|[^<]+|<", re.DOTALL)
_ATTRIBUTE = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
RAW = frozenset("script style template noscript iframe svg textarea title select button".split())
#: Those in which ``<`` begins no tag but their own end tag.
PLAIN = frozenset("script style noscript iframe textarea title".split())
_PLAIN_MARKS = {tag: re.compile(rf"<!(?=--)|-->|<(/?){tag}(?=[\s/>])", re.IGNORECASE) for tag in PLAIN}
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that a new one of the same group ends without an end tag, up to the given container.
_ENDS = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr"), "th": ("td th", "tr")}
_ENDS = {tag: (frozenset(ended.split()), frozenset(within.split())) for tag, (ended, within) in _ENDS.items()}

TAG_GROUPS = [
    frozenset(group.split())
    for group in ("p", "h1 h2 h3 h4 h5 h6", "li ul ol dl dt dd", "article main", "nav menu", "footer header", "aside", "form fieldset label", "a", "table tbody tr td th", "blockquote pre figure", "section div")
]
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement alert author banner bar breadcrumb breadcrumbs byline comment comments consent cookie copyright footer"
    " form header login menu meta nav navbar navigation newsletter notice pagination popup privacy promo recommended related reply"
    " respond search share sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    depth: int
    content: bool
    other: bool
    #: Texts and child elements in page order; a space stands for a line break.
    parts: list = field(default_factory=list)
    children: int = 0
    chars: int = 0
    linked: int = 0
    size: int = 1
    stops: int = 0
    attributes: str = ""


def _after_plain(html: str, tag: str, start: int) -> int:
    """The offset behind the end tag of a plain element whose content begins at ``start``.

    As in browsers, a script that a comment in a script holds may have its own end tag.
    """
    comment = inner = False
    for mark in _PLAIN_MARKS[tag].finditer(html, start):
        if mark[1] is None:
            comment = mark[0] == "<!"
            inner = inner and comment
        elif mark[1] and not inner:
            return html.find(">", mark.end()) + 1 or len(html)
        else:
            inner = comment and not mark[1] and tag == "script"
    return len(html)


def parse_page(html: str) -> list[Element]:
    """All elements in page order, the root first; missing end tags are supplied as browsers do."""
    nodes = [Element("", -1, 0, False, False)]
    path, skip, position = [0], "", 0
    open_tags: Counter[str] = Counter()
    skipped: Counter[str] = Counter()

    def close(at: int) -> None:
        open_tags.subtract(nodes[i].tag for i in path[at:])
        del path[at:]

    while match := _TOKEN.match(html, position):
        position = match.end()
        closing, name, attributes = match.groups()
        if name is None:
            text = match[0]
            if not skip and text[:2] not in ("<!", "<?"):
                nodes[path[-1]].parts.append(text)
            continue
        tag = name.lower()
        # Inside svg, elements of these names hold markup.
        if tag in PLAIN and skip != "svg" and not closing and not attributes.endswith("/"):
            position = _after_plain(html, tag, position)
        elif skip and not closing:
            if tag not in VOID and (tag != skip or tag == "svg") and not attributes.endswith("/"):
                skipped[tag] += 1
        elif skip and skipped[tag]:
            skipped[tag] -= 1
        elif skip and tag == skip:
            skip = ""
        elif closing:
            # An element without an end tag ends with the one around it, but a template holds on to its end.
            if open_tags[tag] and skip != "template":
                skip = ""
                at = len(path) - 1
                while nodes[path[at]].tag != tag:
                    at -= 1
                close(at)
        elif tag in RAW:
            skip = "" if attributes.endswith("/") else tag
            skipped.clear()
        elif tag in VOID:
            nodes[path[-1]].parts.append(" ")
        else:
            ended, within = (frozenset("p"), BLOCKS - {"p"}) if tag in BLOCKS and tag not in _ENDS else _ENDS.get(tag, (frozenset(), BLOCKS))
            for at in range(len(path) - 1, 0, -1) if any(open_tags[t] for t in ended) else ():
                if nodes[path[at]].tag in ended:
                    close(at)
                elif nodes[path[at]].tag in within:
                    break
            words = {word.lower() for value in _ATTRIBUTE.findall(attributes) for word in _WORD.findall(value)} if attributes else ()
            content, other = (not CONTENT_WORDS.isdisjoint(words), not OTHER_WORDS.isdisjoint(words)) if words else (False, False)
            parent = path[-1]
            nodes.append(Element(tag, parent, len(path), content, other, attributes=attributes))
            nodes[parent].parts.append(len(nodes) - 1)
            nodes[parent].children += 1
            path.append(len(nodes) - 1)
            open_tags[tag] += 1
    for node in reversed(nodes):
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part.strip())
                node.stops += part.count(".") + part.count(",")
        if node.tag == "a":
            node.linked = node.chars
        if node.parent >= 0:
            above = nodes[node.parent]
            above.chars += node.chars
            above.linked += node.linked
            above.size += node.size
            above.stops += node.stops
    return nodes


def features(nodes: list[Element]) -> list[list[float]]:
    """One row per element: its tag, attribute words, depth, text density, links, and place among its siblings."""
    rows: list[list[float]] = []
    places = [0] * len(nodes)
    inherited = [(0, 0, 0)] * len(nodes)
    for i, node in enumerate(nodes):
        above = nodes[node.parent] if i else node
        # Nearest enclosing hints: content words, other words, and tags that never hold an article.
        near = inherited[node.parent] if i else (0, 0, 0)
        hints = (
            int(node.content or node.tag in TAG_GROUPS[3] or near[0]),
            int(node.other or near[1]),
            int(node.tag in ("nav", "menu", "footer", "header", "aside", "form") or near[2]),
        )
        inherited[i] = hints
        places[node.parent] += 1
        rows.append(
            [
                next((k for k, group in enumerate(TAG_GROUPS) if node.tag in group), -1),
                node.content,
                node.other,
                *hints,
                min(node.depth, 12),
                node.chars,
                node.chars / node.size,
                node.linked / (node.chars or 1),
                node.stops / (node.chars or 1),
                node.children,
                above.children,
                places[node.parent] / (above.children or 1),
                node.chars / (above.chars or 1),
            ]
        )
    return rows


def text_blocks(nodes: list[Element], kept: list[bool]) -> list[str]:
    """The texts of kept elements, one for each block, white space inside turned into single spaces."""
    blocks: list[str] = []
    open_: list[str] = []

    def close() -> None:
        if text := " ".join(unescape("".join(open_)).split()):
            blocks.append(text)
        open_.clear()

    work: list = [0]
    while work:
        item = work.pop()
        if item is None:
            close()
        elif isinstance(item, tuple):
            if item[1]:
                open_.append(item[0])
        else:
            node = nodes[item]
            if node.tag in BLOCKS:
                close()
                work.append(None)
            work.extend((part, kept[item]) if isinstance(part, str) else part for part in reversed(node.parts))
    close()
    return blocks
