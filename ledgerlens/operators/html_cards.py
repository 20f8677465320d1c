"""Article cards out of stored listing pages, parsed on executors.

Spark has no tolerant HTML parser (``xpath`` needs well-formed XML), so pages go through
``mapInPandas`` in Arrow batches and each page is parsed with the standard library's
``html.parser`` into a small element tree. The tree follows the usual lenient rules: void
elements take no children, an end tag closes the most recent open element of that name, and a
stray end tag is ignored; unclosed tags stay open until an ancestor closes.

Selection rules are parameters: a card selector chain (the first selector that matches anything
on the page wins), a title chain, a link rule and a date chain, searched in document order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr "
    "basefont bgsound frame keygen menuitem nextid spacer".split()
)

# Text-only elements whose content is not part of the visible text.
NON_TEXT_ELEMENTS = frozenset(["script", "style", "template"])


@dataclass
class Element:
    tag: str
    attrs: dict
    children: list = field(default_factory=list)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self):
        """This element's descendants in document order (not itself)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))

    def strings(self):
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                if node.tag not in NON_TEXT_ELEMENTS:
                    stack.extend(reversed(node.children))
            else:
                yield node


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#root", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(el)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(el)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        kids = self.stack[-1].children
        if kids and isinstance(kids[-1], str):
            kids[-1] += data
        else:
            kids.append(data)

    def handle_comment(self, data):
        """A comment parts the text before it from the text after it."""
        self.stack[-1].children.append("")


def parse_html(html: str) -> Element:
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


@dataclass(frozen=True)
class Selector:
    """``tag`` with an optional required class and an optional required attribute."""

    tag: str
    cls: str | None = None
    attr: str | None = None

    def matches(self, el: Element) -> bool:
        if el.tag != self.tag:
            return False
        if self.cls is not None and self.cls not in el.classes():
            return False
        if self.attr is not None and self.attr not in el.attrs:
            return False
        return True


def _first(el: Element, chain: Sequence[Selector]) -> Element | None:
    for sel in chain:
        for d in el.iter():
            if sel.matches(d):
                return d
    return None


def stripped_text(el: Element) -> str:
    """Text nodes, each trimmed, empty ones dropped, joined with no separator."""
    return "".join(s.strip() for s in el.strings() if s.strip())


@dataclass(frozen=True)
class CardRules:
    cards: tuple[Selector, ...] = (Selector("div", "post-content"), Selector("article"), Selector("div", "inc42-card"))
    title: tuple[Selector, ...] = (Selector("h2"), Selector("h3"), Selector("a", "post-title"))
    link: Selector = Selector("a", attr="href")
    date: tuple[Selector, ...] = (Selector("time"), Selector("span", "date"))
    no_date: str = "unknown"


CARD_SCHEMA = (
    "page_id bigint, fetched_at timestamp_ntz, selector int, card_no int, has_title boolean, "
    "headline string, date string, url string"
)


def extract_cards(html: str, rules: CardRules) -> tuple[int | None, list[tuple]]:
    """(index of the winning card selector or None, [(card_no, has_title, headline, date, url)])."""
    root = parse_html(html)
    for i, sel in enumerate(rules.cards):
        cards = [el for el in root.iter() if sel.matches(el)]
        if cards:
            out = []
            for n, card in enumerate(cards, start=1):
                title = _first(card, rules.title)
                if title is None:
                    out.append((n, False, None, None, None))
                    continue
                link = _first(card, (rules.link,))
                date = _first(card, rules.date)
                out.append((
                    n,
                    True,
                    stripped_text(title),
                    stripped_text(date) if date is not None else rules.no_date,
                    link.attrs.get(rules.link.attr, "") if link is not None else "",
                ))
            return i, out
    return None, []


def cards_mapper(rules: CardRules = CardRules()):
    """A ``mapInPandas`` function: pages (page_id, fetched_at, html) to one row per card.

    A page where no card selector matches yields one row with NULL ``selector`` and ``card_no``,
    so page-level counts survive the flattening. The fetch time is carried through, so no join
    back to the pages is needed (which also keeps the function usable on a stream).
    """
    cols = ["page_id", "fetched_at", "selector", "card_no", "has_title", "headline", "date", "url"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for page_id, fetched_at, html in zip(pdf["page_id"], pdf["fetched_at"], pdf["html"]):
                sel, cards = extract_cards(html or "", rules)
                if sel is None:
                    rows.append((page_id, fetched_at, None, None, None, None, None, None))
                for c in cards:
                    rows.append((page_id, fetched_at, sel, *c))
            out = pd.DataFrame(rows, columns=cols)
            if out.empty:
                out = pdf.iloc[0:0][["page_id", "fetched_at"]].reindex(columns=cols)
            yield out.astype({"page_id": "int64", "selector": "Int32", "card_no": "Int32", "has_title": "boolean"})

    return run
