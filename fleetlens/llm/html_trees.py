"""Web pages as trees of blocks: what stands in which container, without markup inside the blocks."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

#: Elements that start a block of their own. All others are part of the line they stand in.
BLOCKS = frozenset("""html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr
td th blockquote pre figure figcaption address header footer nav aside form fieldset details summary center hr dialog menu
search hgroup""".split())
#: Elements whose content is no text of the page.
SILENT = frozenset("head script style noscript template svg math iframe object canvas audio video select textarea button title".split())
#: Elements whose content is read as text up to their end tag.
RAW = frozenset("script style textarea title iframe xmp noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that starts ends an open one of these, unless a container listed with it stands in between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.DOTALL)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class Element:
    """A container: `label` is its tag with its class, id and role. Texts are elements labelled `#`."""

    label: str
    kids: list[Element] = field(default_factory=list)
    text: str = ""
    linked: int = 0


def _label(tag: str, attributes: str) -> str:
    if "=" not in attributes:
        return tag
    names = {re.sub(r"\d+", "", n).lower() for found in NAMES.findall(attributes) for n in "".join(found).split()}
    return ".".join([tag, *sorted(names - {""})])


def parse_page(source: str) -> Element:
    """The tree of a page's blocks. Missing end tags are added as browsers do; end tags of nothing are ignored."""
    root = Element("page")
    stack, silent, links = [("", root)], [], 0
    parts, linked, at = [], 0, 0

    def end_text() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            stack[-1][1].kids.append(Element("#", text=text, linked=min(linked, len(text))))
        parts, linked = [], 0

    def close(tags: set[str], within: set[str]) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in tags:
                end_text()
                del stack[k:]
                return
            if stack[k][0] in within:
                return

    while at < len(source):
        found = TOKEN.search(source, at)
        stop = found.start() if found else len(source)
        if stop > at and not silent:
            parts.append(source[at:stop])
            linked += (stop - at) * (links > 0)
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if tag in silent:
                del silent[silent.index(tag):]
            elif not silent and tag in BLOCKS:
                close({tag}, set())
            elif tag == "a":
                links = 0
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source)
        elif tag in SILENT:
            if not found[3].endswith("/"):
                silent.append(tag)
        elif tag in BLOCKS:
            silent = [] if tag == "body" else silent
            if silent:
                continue
            close({"p"}, {"td", "th", "li", "div", "article", "section"})
            close(*ENDS.get(tag, (set(), set())))
            end_text()
            if tag not in VOID:
                box = Element(_label(tag, found[3]))
                stack[-1][1].kids.append(box)
                stack.append((tag, box))
        elif tag == "br" and not silent:
            parts.append(" ")
        elif tag == "a":
            links = 1
    end_text()
    return root
