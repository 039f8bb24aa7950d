"""A small template language for chat formats, compiled to Python closures.

A template holds text, ``{{ value }}`` and ``{% ... %}`` blocks: ``for x in list``,
``if``/``elif``/``else`` and ``generation``, which marks what a model is to write.
Values are strings, numbers, names, ``x.field``, ``==``, ``!=``, ``+``, ``not``, ``and``,
``or``, brackets and ``value | filter``. Names and fields only ever reach into the
dictionaries that are rendered, and filters are those the caller gives, so a template
can't run anything else.

It is parsed into a syntax tree once. Parts without names are worked out then, and the
rest becomes one closure for each node.
"""

from __future__ import annotations

import re
from collections.abc import Callable

_BLOCKS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_WORDS = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|(\d+)|(\w+)|(==|!=|[-+.|()]))""")
_KEYWORDS = {"and", "or", "not"}


class Output:
    """Rendered text and the spans of it that a model is to write."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.generated: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.parts)


class _Value:
    """Reads one expression into ("constant", value), ("name", name) or (operation, ...)."""

    def __init__(self, source: str, filters: dict[str, Callable[[str], str]]):
        self.words, self.filters, self.source, at = [], filters, source, 0
        source = source.rstrip()
        while at < len(source):
            found = _WORDS.match(source, at)
            if not found:
                raise ValueError(f"can't read {source[at:]!r} in a template")
            self.words.append(next((kind, word) for kind, word in zip(("text", "number", "name", "sign"), found.groups()) if word is not None))
            at = found.end()

    def read(self) -> tuple:
        tree = self.either()
        if self.words:
            raise ValueError(f"{self.source!r} goes on after its end in a template")
        return tree

    def next_is(self, *words: str) -> str | None:
        if self.words and self.words[0][0] in ("name", "sign") and self.words[0][1] in words:
            return self.words.pop(0)[1]
        return None

    def either(self) -> tuple:
        left = self.both()
        while self.next_is("or"):
            left = folded("or", left, self.both())
        return left

    def both(self) -> tuple:
        left = self.opposite()
        while self.next_is("and"):
            left = folded("and", left, self.opposite())
        return left

    def opposite(self) -> tuple:
        return folded("not", self.opposite()) if self.next_is("not") else self.compared()

    def compared(self) -> tuple:
        left = self.joined()
        while sign := self.next_is("==", "!="):
            left = folded(sign, left, self.joined())
        return left

    def joined(self) -> tuple:
        left = self.filtered()
        while self.next_is("+"):
            left = folded("+", left, self.filtered())
        return left

    def filtered(self) -> tuple:
        value = self.single()
        while sign := self.next_is(".", "|"):
            name = self.words.pop(0)[1] if self.words and self.words[0][0] == "name" else None
            if name is None or sign == "|" and name not in self.filters:
                raise ValueError(f"unknown filter or field in {self.source!r}")
            value = ("field", value, name) if sign == "." else folded("filter", value, ("constant", self.filters[name]))
        return value

    def single(self) -> tuple:
        if self.next_is("("):
            value = self.either()
            if not self.next_is(")"):
                raise ValueError(f"a bracket stays open in {self.source!r}")
            return value
        kind, word = self.words.pop(0) if self.words else ("end", "")
        if kind == "text":
            return "constant", word[1:-1]
        if kind == "number":
            return "constant", int(word)
        if kind == "name" and word not in _KEYWORDS:
            return "name", word
        raise ValueError(f"a value is missing in {self.source!r}")


_WORKS = {
    "or": lambda a, b: a or b, "and": lambda a, b: a and b, "not": lambda a: not a, "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b, "+": lambda a, b: a + b, "filter": lambda a, f: f("" if a is None else str(a)),
}


def folded(kind: str, *of: tuple) -> tuple:
    """An operation, or its result where nothing in it depends on what is rendered."""
    if all(part[0] == "constant" for part in of):
        return "constant", _WORKS[kind](*[part[1] for part in of])
    return kind, *of


def parse(source: str, filters: dict[str, Callable[[str], str]]) -> list[tuple]:
    """The syntax tree of a template: a list of text, write, for, if and generation nodes."""
    pieces, at = [], 0
    for found in _BLOCKS.finditer(source):
        pieces += [("text", source[at:found.start()]), ("write", found[1]) if found[1] is not None else ("block", found[2].strip())]
        at = found.end()
    pieces.append(("text", source[at:]))

    def body(*ends: str) -> tuple[list[tuple], str]:
        nodes = []

        def text(more: str) -> None:
            if more and nodes and nodes[-1][0] == "text":
                nodes[-1] = ("text", nodes[-1][1] + more)
            elif more:
                nodes.append(("text", more))

        while pieces:
            kind, inside = pieces.pop(0)
            if kind == "text":
                text(inside)
            elif kind == "write":
                value = _Value(inside, filters).read()
                if value[0] == "constant":
                    text(str(value[1]))
                else:
                    nodes.append(("write", value))
            elif (word := inside.split(None, 1)[0] if inside else "") in ends:
                return nodes, inside
            elif word == "for" and (loop := re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", inside, re.DOTALL)):
                value = _Value(loop[2], filters).read()
                nodes.append(("for", loop[1], value, body("endfor")[0]))
            elif word == "if":
                nodes += choice(inside[2:])
            elif inside == "generation":
                nodes.append(("generation", body("endgeneration")[0]))
            else:
                raise ValueError(f"unexpected block {inside!r} in a template")
        if ends:
            raise ValueError(f"a template ends before {ends[0]!r}")
        return nodes, ""

    def choice(condition: str) -> list[tuple]:
        value = _Value(condition, filters).read()
        then, end = body("elif", "else", "endif")
        other = choice(end[4:]) if end.startswith("elif") else body("endif")[0] if end == "else" else []
        if value[0] == "constant":
            return then if value[1] else other
        return [("if", value, then, other)]

    return body()[0]


def _value(tree: tuple) -> Callable[[dict], object]:
    kind, *of = tree
    if kind == "constant":
        return lambda names, value=of[0]: value
    if kind == "name":
        return lambda names, name=of[0]: names.get(name)
    if kind == "field":
        whole, name = _value(of[0]), of[1]
        return lambda names: found.get(name) if isinstance(found := whole(names), dict) else None
    parts = [_value(part) for part in of]
    if kind in ("and", "or"):  # the right side only counts where the left one leaves it open
        left, right = parts
        return (lambda names: left(names) and right(names)) if kind == "and" else (lambda names: left(names) or right(names))
    work = _WORKS[kind]
    if len(parts) == 1:
        return lambda names, part=parts[0]: work(part(names))
    return lambda names, a=parts[0], b=parts[1]: work(a(names), b(names))


def _body(nodes: list[tuple]) -> Callable[[dict, Output], None]:
    steps = [_step(node) for node in nodes]

    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return run


def _step(node: tuple) -> Callable[[dict, Output], None]:
    kind, *of = node
    if kind == "text":
        return lambda names, out, text=of[0]: out.write(text)
    if kind == "write":
        value = _value(of[0])
        return lambda names, out: out.write("" if (found := value(names)) is None else str(found))
    if kind == "if":
        value, then, other = _value(of[0]), _body(of[1]), _body(of[2])
        return lambda names, out: then(names, out) if value(names) else other(names, out)
    inside = _body(of[-1])
    if kind == "for":
        name, value = of[0], _value(of[1])

        def repeat(names: dict, out: Output) -> None:
            items = value(names) or []
            for i, item in enumerate(items):
                inside(names | {name: item, "loop": {"index": i + 1, "first": i == 0, "last": i == len(items) - 1}}, out)

        return repeat

    def marked(names: dict, out: Output) -> None:
        start = out.length
        inside(names, out)
        out.generated.append((start, out.length))

    return marked


def compiled(source: str, filters: dict[str, Callable[[str], str]] | None = None) -> Callable[[dict], Output]:
    """A function that renders a dictionary of names with the template; a faulty template raises ``ValueError``."""
    run = _body(parse(source, filters or {}))

    def render(names: dict) -> Output:
        out = Output()
        run(names, out)
        return out

    return render
