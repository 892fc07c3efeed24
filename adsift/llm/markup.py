"""A forgiving reader of HTML: elements with their digests, and the text of what is kept."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from html import unescape

import xxhash

# A comment, a declaration, or a tag whose quoted attributes may hold ">".  The first two may lack their end.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.S)
_LABEL = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
          "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
          "tfoot", "th", "thead", "tr", "ul"}
# Open elements that a new one ends, and those beyond which it does not reach.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = {"ul", "ol", "dl", "table"}


class Element:
    """An element with its parts (text and elements) in order.

    ``digest`` depends on its tags and text only, not on attributes, so that the same menu counts as
    the same on every page.  ``label`` holds its class, id and role, ``names`` leaves out the id.  ``holds_main`` tells whether an article or main element is inside.
    """

    __slots__ = ("tag", "label", "names", "parts", "digest", "holds_main")

    def __init__(self, tag: str, label: str = "", names: str = ""):
        self.tag, self.label, self.names, self.parts, self.digest, self.holds_main = tag, label, names, [], 0, False

    def close(self) -> None:
        seen = [self.tag]
        for part in self.parts:
            if isinstance(part, str):
                seen.append(" ".join(part.split()))
            else:
                seen.append(f"<{part.digest}>")
                self.holds_main |= part.holds_main or part.tag in ("article", "main")
        self.digest = xxhash.xxh64_intdigest("\n".join(filter(None, seen))) - (1 << 63)


def parse(html: str) -> Element:
    """The tree of a page.  Missing and stray tags are read as browsers mostly do."""
    root = Element("#page")
    open_elements, at = [root], 0
    depths: defaultdict[str, list[int]] = defaultdict(list)  # where elements of each tag are open

    def close_to(depth: int) -> None:
        while len(open_elements) > depth:
            element = open_elements.pop()
            element.close()
            if open_elements:
                depths[element.tag].pop()

    def innermost(tags: set[str]) -> int:
        return max((depths[tag][-1] for tag in tags if depths[tag]), default=0)

    def close_last(tags: set[str], limits: set[str]) -> None:
        depth = innermost(tags)
        if depth and depth > innermost(limits):
            close_to(depth)

    while match := _TOKEN.search(html, at):
        if match.start() > at:
            open_elements[-1].parts.append(unescape(html[at:match.start()]))
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if match[1]:
            close_last({tag}, set())
            continue
        if tag in BLOCKS:
            close_last({"p"}, BLOCKS - {"p"})
        if tag in ENDS:
            close_last(ENDS[tag], LISTS)
        labels = [(key.lower(), (a or b or c).lower()) for key, a, b, c in _LABEL.findall(match[3])] if match[3] else []
        element = Element(tag, " ".join(v for _, v in labels), " ".join(v for key, v in labels if key != "id"))
        open_elements[-1].parts.append(element)
        if tag in RAW:
            end = re.compile(rf"</{tag}[^>]*(?:>|\Z)", re.I).search(html, at)
            element.parts.append(html[at:end.start() if end else len(html)])
            element.close()
            at = end.end() if end else len(html)
        elif tag in EMPTY:
            element.close()
        else:
            depths[tag].append(len(open_elements))
            open_elements.append(element)
    open_elements[-1].parts.append(unescape(html[at:]))
    close_to(0)
    return root


def elements(root: Element, enter: Callable[[Element], bool]) -> Iterator[Element]:
    """All elements below ``root`` in page order, without looking inside those that ``enter`` refuses."""
    waiting = [root]
    while waiting:
        element = waiting.pop()
        yield element
        if enter(element):
            waiting += [part for part in reversed(element.parts) if not isinstance(part, str)]


def blocks(root: Element, keep: Callable[[Element], bool], read: Callable[[Element], list[str] | None] = lambda e: None) -> list[str]:
    """Text of each block below ``root``, in page order, without the elements that ``keep`` refuses.

    Where ``read`` returns an element's blocks, they are taken as they are.
    """
    found, text, waiting = [], [], [root]

    def end_block() -> None:
        if line := " ".join("".join(text).split()):
            found.append(line)
        text.clear()

    while waiting:
        part = waiting.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            text.append(part)
        elif part.tag == "br":
            text.append(" ")
        elif part is root or keep(part):
            if part is not root and (own := read(part)) is not None:
                end_block()
                found += own
                continue
            if part.tag in BLOCKS:
                end_block()
                waiting.append(None)
            waiting += reversed(part.parts)
    end_block()
    return found
