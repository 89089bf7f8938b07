"""A small, forgiving HTML tree for use inside Spark tasks.

Pages are messy: unclosed ``<p>``, ``<li>`` and table cells, ``</p>`` inside
script strings, comments and entities. One regex scan tokenizes the page (script
and style bodies are raw text, entities are decoded); the builder below closes
elements the way browsers do for the cases seen on the site.

Only what extraction needs is kept: tag, attributes, children in order, and a
document position. Selectors support tag, ``#id``, ``.class`` and ``[attr]``
tests joined by descendant (space) or child (``>``) steps.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Iterator
from contextlib import contextmanager
from html import unescape

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Block starts that close an open paragraph.
P_CLOSERS = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr menu nav ol p pre section table ul".split()
)
# What a start tag ends implicitly: of each group of names the first that is open, if no element of the second set was opened after it.
_TABLE_PARTS = tuple(((part,), frozenset(["table"])) for part in ("tbody", "thead", "tfoot"))
_CELLS = ((("td", "th"), frozenset("tr table".split())),)
ENDS = dict.fromkeys(P_CLOSERS, ((("p",), frozenset("html body table td th ul ol button".split())),)) | {
    "li": ((("li",), frozenset("ul ol table".split())),),
    "tr": ((("tr",), frozenset("table tbody thead tfoot".split())),),
    "td": _CELLS, "th": _CELLS, "tbody": _TABLE_PARTS, "thead": _TABLE_PARTS, "tfoot": _TABLE_PARTS,
    "a": ((("a",), frozenset("td th table li div".split())),),
}


class Element:
    __slots__ = ("tag", "_raw", "_attrs", "_classes", "parent", "children", "pos")

    def __init__(self, tag, raw, parent, pos):
        self.tag = tag
        self._raw = raw  # attribute text of the tag, parsed on first use
        self._attrs = self._classes = None
        self.parent = parent
        self.children = []
        self.pos = pos

    @property
    def attrs(self):
        if self._attrs is None:
            self._attrs = dict(_attrs(self._raw)) if self._raw else {}
        return self._attrs

    @attrs.setter
    def attrs(self, value):
        self._attrs = value
        self._classes = None

    @property
    def classes(self):
        if self._classes is None:
            cls = self.attrs.get("class")
            self._classes = frozenset(cls.split()) if cls else frozenset()
        return self._classes

    def lacks(self, text):
        """Whether no attribute can hold the text; a cheap test before attributes are parsed."""
        raw = self._raw
        return self._attrs is None and (raw is None or (text not in raw and "&" not in raw))

    def get(self, name, default=None):
        return self.attrs.get(name, default)

    def __repr__(self):
        return f"<{self.tag} {self.attrs}>"

    # -- navigation -------------------------------------------------------
    def elements(self):
        """Child elements, in order."""
        return [c for c in self.children if isinstance(c, Element)]

    def iter(self):
        """This element's descendants in document order (not itself)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))

    def next_element(self):
        """The next sibling element, or None."""
        if self.parent is None:
            return None
        sibs = self.parent.children
        i = sibs.index(self)
        for node in sibs[i + 1:]:
            if isinstance(node, Element):
                return node
        return None

    def select(self, selector):
        return select(self, selector)

    def select_one(self, selector):
        found = select(self, selector, first=True)
        return found[0] if found else None

    # -- text -------------------------------------------------------------
    def strings(self):
        """Descendant text nodes in document order."""
        out = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in ("script", "style"):
                stack.extend(reversed(node.children))
        return out

    def text(self):
        """All descendant text, as is."""
        return "".join(self.strings())

    def glued(self):
        """Descendant text nodes, each trimmed, joined with nothing."""
        return "".join(s.strip() for s in self.strings())

    def spaced(self):
        """Descendant text nodes, each trimmed, non-empty ones joined with one space."""
        return " ".join(t for t in (s.strip() for s in self.strings()) if t)

    def own_text(self):
        """Direct text children only."""
        return "".join(c for c in self.children if isinstance(c, str))

    def first_text(self):
        """The first descendant text node, or None."""
        for s in self.strings():
            return s
        return None

    def text_without(self, skip_class):
        """Descendant text, leaving out subtrees of elements with the class."""
        out = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif skip_class not in node.classes and node.tag not in ("script", "style"):
                stack.extend(reversed(node.children))
        return "".join(out)


# One scan over the page: end tags, comments, declarations, and start tags, those of scripts and styles with their raw text.
# Text between matches is character data; a '<' that starts no tag stays text. Most tags have no attributes or only quoted ones, which
# the first two ways to read attributes take without trying others.
_TOKEN = re.compile(
    r"</([a-zA-Z][^\s/>]*+)[^>]*>"
    r"|<!--.*?(?:-->|\Z)"
    r"|<![^>]*>"
    r"|<\?[^>]*>"
    r"|<(?:(?=[sS])((?i:script|style))(?=[\s/>])|([a-zA-Z][^\s/>]*))"
    r"((?=>)|(?:\s+[^\s=/>\"']++=\"[^\"]*+\")++(?=\s*+/?>)"
    r"|(?:\s*[^\s=/>\"']++(?:\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*))?|\s*/(?!>))*)\s*(/)?>"
    r"(?(5)|(?(2)(.*?)(?:</(?i:\2)\s*>|\Z)))",
    re.S,
)
_PARTS = _TOKEN.groups + 1  # the text before a match, and the groups of the match
_ATTR = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
RAW_TEXT_TAGS = ("script", "style")


def _attrs(text: str) -> list[tuple[str, str]]:
    out = []
    for m in _ATTR.finditer(text):
        v = m.group(2)
        if v is None:
            v = m.group(3)
        if v is None:
            v = m.group(4)
        if v is None:
            v = ""
        elif "&" in v:
            v = unescape(v)
        out.append((m.group(1).lower(), v))
    return out


def _open_at(tags: list[str], names: tuple[str, ...], bounds: frozenset[str]) -> int:
    """Where the first of the names that is open stands among the open tags, 0 if none is within the bounds."""
    for name in names:
        if name in tags:
            for i in range(len(tags) - 1, 0, -1):
                if tags[i] == name:
                    return i
                if tags[i] in bounds:
                    break
    return 0


def _end_at(tags: list[str], tag: str) -> int:
    """Where the element that an end tag closes stands among the open tags, 0 if there is none. Cells and rows end within their table."""
    if tag in tags:
        for i in range(len(tags) - 1, 0, -1):
            if tags[i] == tag:
                return i
            if tags[i] == "table" and tag in ("td", "th", "tr"):
                break
    return 0


def _build(html: str, root: Element) -> list[Element]:
    """Fills the tree under root; returns its elements in document order."""
    found: list[Element] = []
    open_, tags, inside = [root], [root.tag], root.children  # open elements, their tags, and the children of the last one
    parts = _TOKEN.split(html)
    parts += [None] * (_PARTS - 1)  # nothing follows the last text
    for text, end, raw_tag, tag, attrs, closed, raw in zip(*[iter(parts)] * _PARTS):
        if text:
            inside.append(unescape(text) if "&" in text else text)
        if end:
            end = end.lower()
            if tags[-1] == end:
                open_.pop()
                tags.pop()
                inside = open_[-1].children
            elif i := _end_at(tags, end):
                del open_[i:], tags[i:]
                inside = open_[-1].children
            continue
        tag = tag or raw_tag
        if not tag:
            continue
        tag = tag.lower()
        for names, bounds in ENDS.get(tag, ()):
            i = _open_at(tags, names, bounds)
            if i:
                del open_[i:], tags[i:]
                inside = open_[-1].children
        el = Element(tag, attrs, open_[-1], len(found))
        found.append(el)
        inside.append(el)
        if raw_tag:
            if raw:
                el.children.append(raw)
        elif not closed and tag not in VOID_TAGS:
            open_.append(el)
            tags.append(tag)
            inside = el.children
    return found


def flow(scope: Element, closed=lambda el: False):
    """Text and elements under scope in document order; scripts, styles and elements that ``closed`` accepts are not entered."""
    stack = list(reversed(scope.children))
    while stack:
        node = stack.pop()
        yield node
        if isinstance(node, Element) and node.tag not in RAW_TEXT_TAGS and not closed(node):
            stack.extend(reversed(node.children))


def parse(html: str | None) -> Element:
    """Parse a page into a tree; a NULL page gives an empty tree."""
    root = Element("#root", None, None, -1)
    root.attrs = {"__all__": _build(html, root) if html else []}
    return root


@contextmanager
def parsed(html: str | None) -> Iterator[Element]:
    """The tree of a page while it is read. Afterwards its elements let go of their parents, so that its memory is free at once.

    Until then the garbage collector rests: it would walk through the growing tree again and again and find nothing.
    """
    collects = gc.isenabled()
    gc.disable()
    root = None
    try:
        root = parse(html)
        yield root
    finally:
        for el in root.attrs["__all__"] if root else ():
            el.parent = None
        if collects:
            gc.enable()


def all_elements(root: Element):
    if root.tag == "#root":
        return root.attrs["__all__"]
    return list(root.iter())


# ---------------------------------------------------------------------------
# selectors

_COMPOUND = re.compile(r"([a-zA-Z0-9_*-]*)((?:[#.][\w-]+|\[[^\]]+\])*)")
_PART = re.compile(r"([#.])([\w-]+)|\[([^\]=]+)(?:=\"?([^\]\"]*)\"?)?\]")
_CACHE: dict = {}


def _compile(selector: str):
    got = _CACHE.get(selector)
    if got is not None:
        return got
    tokens = selector.replace(">", " > ").split()
    steps = []
    comb = " "
    for tok in tokens:
        if tok == ">":
            comb = ">"
            continue
        m = _COMPOUND.fullmatch(tok)
        if not m:
            raise ValueError(f"unsupported selector: {selector!r}")
        tag = m.group(1) or None
        if tag == "*":
            tag = None
        ids, classes, attrs = [], [], []
        for p in _PART.finditer(m.group(2)):
            if p.group(1) == "#":
                ids.append(p.group(2))
            elif p.group(1) == ".":
                classes.append(p.group(2))
            else:
                attrs.append((p.group(3), p.group(4)))
        steps.append((comb, tag, tuple(ids), frozenset(classes), tuple(attrs)))
        comb = " "
    _CACHE[selector] = steps
    return steps


def _match(el, step):
    _, tag, ids, classes, attrs = step
    if tag is not None and el.tag != tag:
        return False
    for i in ids:
        if el.attrs.get("id") != i:
            return False
    if classes and not classes <= el.classes:
        return False
    for name, value in attrs:
        if name not in el.attrs:
            return False
        if value is not None and el.attrs[name] != value:
            return False
    return True


def _matches(el, steps, k, scope):
    """Does el match steps[0..k], with every ancestor step below scope?"""
    if not _match(el, steps[k]):
        return False
    if k == 0:
        return True
    comb = steps[k][0]
    p = el.parent
    if comb == ">":
        return p is not None and p is not scope and p.tag != "#root" and _matches(p, steps, k - 1, scope)
    while p is not None and p is not scope and p.tag != "#root":
        if _matches(p, steps, k - 1, scope):
            return True
        p = p.parent
    return False


def select(scope: Element, selector: str, first: bool = False):
    """Elements under scope matching the selector, in document order."""
    steps = _compile(selector)
    out = []
    last = len(steps) - 1
    tag, classes = steps[last][1], steps[last][3]
    name = next(iter(classes), None)
    for el in (all_elements(scope) if scope.tag == "#root" else scope.iter()):
        if tag is not None and el.tag != tag:
            continue
        if name is not None and el.lacks(name):
            continue
        if _matches(el, steps, last, scope):
            out.append(el)
            if first:
                break
    return out
