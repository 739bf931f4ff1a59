"""A small template language for conversations, compiled to Python closures.

    {% for turn in turns %}<|im_start|>{{ turn.role | line }}
    {% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}...{% endif %}
    {% endfor %}

Statements are `for turn in turns` (once in a template), `if`/`elif`/`else` and `generation`, which marks
text that a model learns to write. Expressions know text and numbers, `turn.role`, `turn.text`, `loop.index`,
`loop.first`, `loop.last`, the options given to `compile_template`, `==`, `!=`, `+`, `and`, `or`, `not`,
parentheses and the filters below. Nothing else can be named, called or reached, so a template can't touch
the program that runs it.

A template is parsed into a syntax tree. Whatever doesn't depend on a turn is worked out before the first
conversation: options become constants, constant branches are chosen, and neighbouring texts are joined. What
is left becomes one closure for each node. Turns are taken one at a time, so a conversation of any length can
be rendered as a stream.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from operator import add, eq, ne
from typing import Any


class TemplateError(ValueError):
    """The template breaks the language's rules."""


def escape(text: str) -> str:
    """Keep a text from holding control strings: `<|` becomes `<\\|`, and `<\\|` gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """`escape` for a text that must stay on one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "line": escape_line, "trim": str.strip, "upper": str.upper, "lower": str.lower}
_FIELDS = {"turn": ("role", "text"), "loop": ("index", "first", "last")}


# Syntax tree. Expressions are Constant, Field, Apply; the others are statements.

@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Field:
    owner: str
    name: str


@dataclass(frozen=True)
class Apply:
    """`work` applied to the values of `parts`. `and` and `or` choose between theirs, like Python's."""

    work: Callable
    parts: tuple


@dataclass(frozen=True)
class Show:
    value: Any


@dataclass(frozen=True)
class Choose:
    test: Any
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Learn:
    body: tuple


@dataclass(frozen=True)
class Loop:
    body: tuple


_PIECE = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[|.()+]))""")
_ESCAPES = {"n": "\n", "t": "\t"}


def _tokens(source: str) -> list[tuple[str, Any]]:
    out, at, source = [], 0, source.rstrip()
    while at < len(source):
        found = _TOKEN.match(source, at)
        if not found:
            raise TemplateError(f"unexpected {source[at:].strip()[:20]!r}")
        text, number, name, sign = found.groups()
        if text is not None:
            out.append(("value", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S)))
        elif number is not None:
            out.append(("value", int(number)))
        else:
            out.append(("name", name) if name else ("sign", sign))
        at = found.end()
    return out


class _Expression:
    """Reads one expression by recursive descent, weakest operator first."""

    def __init__(self, source: str, options: Mapping[str, Any], in_loop: bool):
        self.tokens, self.options, self.in_loop = _tokens(source), options, in_loop
        self.source = source.strip()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "value" and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def whole(self) -> Any:
        found = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return found

    def either(self) -> Any:
        left = self.both()
        while self.take("or"):
            left = Apply(_or, (left, self.both()))
        return left

    def both(self) -> Any:
        left = self.negated()
        while self.take("and"):
            left = Apply(_and, (left, self.negated()))
        return left

    def negated(self) -> Any:
        return Apply(_not, (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Any:
        left = self.joined()
        sign = self.take("==", "!=")
        return Apply(eq if sign == "==" else ne, (left, self.joined())) if sign else left

    def joined(self) -> Any:
        left = self.filtered()
        while self.take("+"):
            left = Apply(add, (left, self.filtered()))
        return left

    def filtered(self) -> Any:
        value = self.atom()
        while self.take("|"):
            name = self.tokens.pop(0)[1] if self.tokens else None
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            value = Apply(FILTERS[name], (value,))
        return value

    def atom(self) -> Any:
        if self.take("("):
            inner = self.either()
            if not self.take(")"):
                raise TemplateError(f"a parenthesis isn't closed in {self.source!r}")
            return inner
        kind, value = self.tokens.pop(0) if self.tokens else ("end", None)
        if kind == "value":
            return Constant(value)
        if kind == "name" and value in _FIELDS and self.in_loop and self.take("."):
            name = self.tokens.pop(0)[1] if self.tokens else None
            if name in _FIELDS[value]:
                return Field(value, name)
        elif kind == "name" and value in self.options:
            return Constant(self.options[value])
        raise TemplateError(f"unknown name in {self.source!r}")


def _and(a: Any, b: Any) -> Any:
    return a and b


def _or(a: Any, b: Any) -> Any:
    return a or b


def _not(a: Any) -> bool:
    return not a


def _statements(source: str) -> list[tuple[str, str]]:
    """("text" | "show" | "do", content) in order."""
    out, at = [], 0
    for found in _PIECE.finditer(source):
        out += [("text", source[at:found.start()]),
                ("show", found[1]) if found[1] is not None else ("do", found[2].strip())]
        at = found.end()
    return [s for s in [*out, ("text", source[at:])] if s != ("text", "")]


def parse(source: str, options: Mapping[str, Any] | None = None) -> tuple:
    """The syntax tree of a template, as a tuple of statements."""
    rest, options = _statements(source)[::-1], options or {}
    loops = 0

    def block(ends: tuple[str, ...], in_loop: bool, learning: bool) -> tuple[tuple, str]:
        nonlocal loops
        out: list = []
        while rest:
            kind, content = rest.pop()
            word = content.split(None, 1)[0] if kind == "do" and content else ""
            if kind == "text":
                out.append(Show(Constant(content)))
            elif kind == "show":
                out.append(Show(_Expression(content, options, in_loop).whole()))
            elif word in ends:
                return tuple(out), content
            elif word == "if":
                out.append(branch(content[2:], in_loop, learning))
            elif content == "generation" and not learning:
                out.append(Learn(block(("endgeneration",), in_loop, True)[0]))
            elif re.fullmatch(r"for\s+turn\s+in\s+turns", content) and not in_loop and not learning and not loops:
                loops += 1
                out.append(Loop(block(("endfor",), True, False)[0]))
            else:
                raise TemplateError(f"unexpected statement {content!r}")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return tuple(out), ""

    def branch(test: str, in_loop: bool, learning: bool) -> Choose:
        condition = _Expression(test, options, in_loop).whole()
        then, end = block(("elif", "else", "endif"), in_loop, learning)
        if end.startswith("elif"):
            return Choose(condition, then, (branch(end[4:], in_loop, learning),))
        otherwise = block(("endif",), in_loop, learning)[0] if end == "else" else ()
        return Choose(condition, then, otherwise)

    return block((), False, False)[0]


def fold(node: Any) -> Any:
    """The same tree with everything worked out that no turn can change."""
    if isinstance(node, tuple):
        out: list = []
        for part in map(fold, node):
            for one in part if isinstance(part, tuple) else (part,):
                if isinstance(one, Show) and isinstance(one.value, Constant):
                    text = str(one.value.value)
                    if out and isinstance(out[-1], Show) and isinstance(out[-1].value, Constant):
                        text = out.pop().value.value + text
                    one = Show(Constant(text))
                    if not text:
                        continue
                out.append(one)
        return tuple(out)
    if isinstance(node, Apply):
        parts = tuple(map(fold, node.parts))
        if all(isinstance(p, Constant) for p in parts):
            return Constant(node.work(*(p.value for p in parts)))
        if node.work in (_and, _or) and isinstance(parts[0], Constant):
            return parts[1] if bool(parts[0].value) == (node.work is _and) else parts[0]
        return Apply(node.work, parts)
    if isinstance(node, Show):
        return Show(fold(node.value))
    if isinstance(node, Choose):
        test = fold(node.test)
        if isinstance(test, Constant):
            return fold(node.then if test.value else node.otherwise)
        return Choose(test, fold(node.then), fold(node.otherwise))
    if isinstance(node, (Learn, Loop)):
        return type(node)(fold(node.body))
    return node


@dataclass
class Output:
    """Rendered text so far, and the spans (start, end) in it that a model learns."""

    parts: list[str] = field(default_factory=list)
    size: int = 0
    learnt: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


@dataclass
class _State:
    """What expressions may read."""

    role: str = ""
    text: str = ""
    index: int = 0
    first: bool = False
    last: bool = False


def _value(node: Any) -> Callable[[_State], Any]:
    if isinstance(node, Constant):
        return lambda state, value=node.value: value
    if isinstance(node, Field):
        return lambda state, name=node.name: getattr(state, name)
    parts, work = [_value(p) for p in node.parts], node.work
    if work is _and:
        return lambda state: parts[0](state) and parts[1](state)
    if work is _or:
        return lambda state: parts[0](state) or parts[1](state)
    if len(parts) == 1:
        return lambda state, part=parts[0]: work(part(state))
    return lambda state: work(parts[0](state), parts[1](state))


def _step(node: Any) -> Callable[[_State, Output], None]:
    """The closure of a statement that needs at most one turn."""
    if isinstance(node, tuple):
        steps = [_step(n) for n in node]

        def run(state: _State, out: Output) -> None:
            for step in steps:
                step(state, out)
        return run
    if isinstance(node, Show):
        if isinstance(node.value, Constant):
            return lambda state, out, text=node.value.value: out.write(text)
        value = _value(node.value)
        return lambda state, out: out.write(str(value(state)))
    if isinstance(node, Choose):
        test, then, otherwise = _value(node.test), _step(node.then), _step(node.otherwise)
        return lambda state, out: (then if test(state) else otherwise)(state, out)
    if isinstance(node, Learn):
        body = _step(node.body)

        def learn(state: _State, out: Output) -> None:
            start = out.size
            body(state, out)
            out.learnt.append((start, out.size))
        return learn
    raise TemplateError("a loop over the turns can't stand inside another statement")


Render = Callable[[Iterable[tuple[str, str]], int], Iterable[Output]]


def compile_template(source: str, **options: Any) -> Render:
    """A function of (turns, limit) that renders (role, text) pairs.

    It yields the text in pieces, which are cut after the turn that brings one to `limit` characters or more.
    A conversation without turns gives one piece too.
    """
    tree = fold(parse(source, options))
    at = next((k for k, node in enumerate(tree) if isinstance(node, Loop)), len(tree))
    before, after = _step(tree[:at]), _step(tree[at + 1:])
    body = _step(tree[at].body) if at < len(tree) else None

    def render(turns: Iterable[tuple[str, str]], limit: int) -> Iterable[Output]:
        out, state = Output(), _State()
        before(state, out)
        if body:
            rest = iter(turns)
            turn, number = next(rest, None), 0
            while turn is not None:
                following, number = next(rest, None), number + 1
                body(_State(*turn, number, number == 1, following is None), out)
                turn = following
                if turn is not None and out.size >= limit:
                    yield out
                    out = Output()
        after(state, out)
        yield out

    return render
