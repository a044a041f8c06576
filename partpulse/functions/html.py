"""A small HTML tree for reading captured pages inside Arrow tasks.

Built on the standard library's ``html.parser``: void elements never take
children, a new cell, row or table section closes the open one, and an end
tag closes up to its matching open element (stray end tags are ignored).
Direct ``tr`` children of a table count as body rows, as a browser would wrap
them in ``tbody``. Entities are decoded in text and attribute values; for a
repeated attribute the first value wins.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Opening tag -> (open tags it closes, tags that bound the search).
_IMPLIED_CLOSE = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table", "thead", "tbody", "tfoot"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "option": ({"option"}, {"select", "datalist"}),
}


_TABLE = frozenset(["table"])
_CELLS = frozenset(["td", "th", "table"])
_TABLE_PARTS = frozenset("td th tr thead tbody tfoot table".split())


class Node:
    """An element. It does not know its parent: a tree without circles is freed as soon as its page is read."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []

    def elements(self):
        """Child elements in order."""
        return [c for c in self.children if isinstance(c, Node)]

    def kids(self, tag):
        return [c for c in self.children if isinstance(c, Node) and c.tag == tag]

    def descendants(self):
        """Descendant elements in document order (self excluded)."""
        stack = list(reversed(self.elements()))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))

    def text(self) -> str:
        """All text below the element, concatenated in document order."""
        parts = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        rule = _IMPLIED_CLOSE.get(tag)
        if rule:
            closes, bounds = rule
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in closes:
                    del self.stack[i:]
                    break
                if t in bounds:
                    break
        amap = {}
        for k, v in attrs:
            amap.setdefault(k, "" if v is None else v)
        node = Node(tag, amap)
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        border = _TABLE if tag in _TABLE_PARTS else _CELLS
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return
            if self.stack[i].tag in border:  # a stray end tag closes nothing outside its cell or table
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def body_rows(table: Node):
    """Body rows of a table: ``tr`` children of its ``tbody`` sections and
    direct ``tr`` children, in document order."""
    rows = []
    for child in table.elements():
        if child.tag == "tbody":
            rows.extend(child.kids("tr"))
        elif child.tag == "tr":
            rows.append(child)
    return rows
