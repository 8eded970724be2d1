"""A small HTML tree for the extraction operators, built on the standard library's parser.

It runs inside Python workers, one page at a time, and follows the lenient rules of a
``html.parser`` tree: tag names are lower-cased; an end tag closes everything back to the
nearest open element of that name and is ignored when there is none; void elements take no
children; entities are decoded. No element is closed implicitly (an open ``<p>`` is not closed
by the next ``<p>``). Comments, scripts and styles contribute no text. Every walk is iterative,
because unclosed tags nest deeply.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT = frozenset(("script", "style"))

# Text node kinds: readable text, raw script/style text, and comments or declarations.
TEXT, RAW, OTHER = 0, 1, 2


class Text:
    __slots__ = ("value", "kind", "parent")

    def __init__(self, value: str, kind: int, parent: "Element | None"):
        self.value = value
        self.kind = kind
        self.parent = parent


class Element:
    __slots__ = ("name", "attrs", "children", "parent")

    def __init__(self, name: str | None, attrs: dict[str, str], parent: "Element | None"):
        self.name = name
        self.attrs = attrs
        self.children: list[Element | Text] = []
        self.parent = parent


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element(None, {}, None)
        self.stack: list[Element] = [self.root]
        self.open_counts: dict[str, int] = {}

    def _add_text(self, data: str, kind: int) -> None:
        cur = self.stack[-1]
        kids = cur.children
        if kids and isinstance(kids[-1], Text) and kids[-1].kind == kind and kind != OTHER:
            kids[-1].value += data
        else:
            kids.append(Text(data, kind, cur))

    def handle_starttag(self, tag, attrs):
        cur = self.stack[-1]
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs}, cur)
        cur.children.append(el)
        if tag not in VOID:
            self.stack.append(el)
            self.open_counts[tag] = self.open_counts.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        cur = self.stack[-1]
        cur.children.append(Element(tag, {k: ("" if v is None else v) for k, v in attrs}, cur))

    def handle_endtag(self, tag):
        if not self.open_counts.get(tag):
            return
        while len(self.stack) > 1:
            el = self.stack.pop()
            self.open_counts[el.name] -= 1
            if el.name == tag:
                break

    def handle_data(self, data):
        kind = RAW if self.stack[-1].name in RAW_TEXT else TEXT
        self._add_text(data, kind)

    def handle_comment(self, data):
        self._add_text(data, OTHER)

    def handle_decl(self, decl):
        self._add_text(decl, OTHER)

    def handle_pi(self, data):
        self._add_text(data, OTHER)

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            # The standard parser gives up at a declaration it does not know; it is a comment.
            return self.parse_bogus_comment(i)

    def unknown_decl(self, data):
        self._add_text(data, OTHER)


def parse(html: str | None) -> Element:
    """Parse a page into a tree whose root is a nameless document element."""
    builder = _Builder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


class Selector:
    """A tag name (None matches any tag) and attribute tests that must all hold.

    ``class`` holds when it equals one class token or the whole class attribute; any other
    attribute must equal the value exactly.
    """

    __slots__ = ("tag", "attrs", "value_kind")

    def __init__(self, tag: str | None, attrs: dict[str, str] | None, value_kind: str | None):
        self.tag = tag
        self.attrs = attrs or {}
        self.value_kind = value_kind

    def matches(self, el: Element) -> bool:
        if self.tag is not None and el.name != self.tag:
            return False
        for name, want in self.attrs.items():
            have = el.attrs.get(name)
            if have is None:
                return False
            if name == "class":
                if want != have and want not in have.split():
                    return False
            elif have != want:
                return False
        return True

    @property
    def matches_everything(self) -> bool:
        return self.tag is None and not self.attrs


def iter_elements(container: Element):
    """Descendant elements of ``container`` in document order, never the container itself."""
    stack = list(reversed(container.children))
    while stack:
        node = stack.pop()
        if isinstance(node, Element):
            yield node
            if node.children:
                stack.extend(reversed(node.children))


def find(container: Element | None, sel: Selector) -> Element | None:
    if container is None:
        return None
    for el in iter_elements(container):
        if sel.matches(el):
            return el
    return None


def find_all(container: Element, sel: Selector) -> list[Element]:
    return [el for el in iter_elements(container) if sel.matches(el)]


def outermost(container: Element, sel: Selector) -> list[Element]:
    """Outermost matches in document order; a match inside another match is not listed."""
    out: list[Element] = []
    stack = list(reversed(container.children))
    while stack:
        node = stack.pop()
        if isinstance(node, Element):
            if sel.matches(node):
                out.append(node)
            elif node.children:
                stack.extend(reversed(node.children))
    return out


#: What was changed in a tree, in order: an element, the parent it had and its place there (None
#: if it stayed there).
Changes = list[tuple[Element, Element, int | None]]


def restore(changes: Changes) -> None:
    """Put a tree back into the state it had before ``changes``."""
    while changes:
        el, parent, place = changes.pop()
        if place is not None:
            parent.children.insert(place, el)
        el.parent = parent


def scope(doc: Element, sel: Selector, changes: Changes | None = None) -> tuple[Element, int]:
    """Narrow a page to the subtrees matching ``sel``: a new document root holding every
    outermost match. A selector with no tag and no tests keeps the whole page."""
    if sel.matches_everything:
        return doc, sum(1 for k in doc.children if isinstance(k, Element))
    kept = outermost(doc, sel)
    root = Element(None, {}, None)
    root.children = list(kept)
    for el in kept:
        if changes is not None:
            changes.append((el, el.parent, None))
        el.parent = root
    return root, len(kept)


def text_of(node: Element) -> str:
    """All descendant text joined with nothing between, untrimmed."""
    parts: list[str] = []
    stack = list(reversed(node.children))
    while stack:
        cur = stack.pop()
        if isinstance(cur, Text):
            if cur.kind == TEXT:
                parts.append(cur.value)
        elif cur.children and cur.name not in RAW_TEXT:
            stack.extend(reversed(cur.children))
    return "".join(parts)


def string_of(el: Element) -> str | None:
    """Text of an element whose only child, recursively, is a text node; else None."""
    node = el
    while True:
        if len(node.children) != 1:
            return None
        child = node.children[0]
        if isinstance(child, Text):
            return child.value if child.kind == TEXT else None
        node = child


def remove(el: Element, changes: Changes | None = None) -> None:
    parent = el.parent
    if parent is not None:
        kids = parent.children
        for i, k in enumerate(kids):
            if k is el:
                del kids[i]
                if changes is not None:
                    changes.append((el, parent, i))
                break
        el.parent = None


def read_value(el: Element, value_kind: str | None) -> str | None:
    if value_kind == "text":
        return text_of(el)
    if value_kind == "string":
        return string_of(el)
    if not value_kind:
        return None
    return el.attrs.get(value_kind)


def take_value(container: Element | None, sel: Selector, changes: Changes | None = None) -> str | None:
    """Find the first match inside ``container``, remove it from the page, then read it."""
    el = find(container, sel)
    if el is None:
        return None
    remove(el, changes)
    return read_value(el, sel.value_kind)
