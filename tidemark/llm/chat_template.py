"""A small template language for chat formats, compiled to Python functions.

A template is text with three kinds of tags. {{ ... }} prints an expression. {% ... %} holds
`for turn in turns` (exactly one, not inside other tags), `if`, `elif`, `else` and
`generation`, which marks what a model is trained to produce; each is closed by `end` and its
name. {# ... #} is a comment. A minus sign inside a tag's border removes the white space on
that side.

Expressions know strings, whole numbers, true, false, turn.role, turn.text, loop.first,
loop.last, loop.index, loop.length, comparisons, `in`, `and`, `or`, `not`, `~` to join texts,
parentheses and the filters in FILTERS. There is nothing else: no calls, no attributes and no
assignment, so a template from an untrusted source can only arrange a conversation's text.
What doesn't fit raises TemplateError when the template is compiled, never while it runs.

A template is parsed into a tree; operations whose values are known are worked out once, and
branches that can't be taken are dropped. Each remaining node becomes a Python function. The
turns of a conversation are rendered one by one, so it never has to be in memory as a whole.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any, NamedTuple

# Strings that mean something in common chat formats and so must not come from a turn's text.
CONTROL_STRINGS = (
    "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
_ENDINGS = "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS)
_CONTROL = re.compile(rf"([<\[])(\\*)(?={_ENDINGS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_ENDINGS})")


def escape(text: str) -> str:
    """Text without control strings: each gets a backslash after its first character."""
    return _CONTROL.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def one_line(text: str) -> str:
    """Text without line breaks or single backslashes, so that a line can hold it."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def lines_again(text: str) -> str:
    """The text that `one_line` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "one_line": one_line, "trim": str.strip, "upper": str.upper, "lower": str.lower,
}


class TemplateError(ValueError):
    """A template that can't be compiled."""


class Turn(NamedTuple):
    """What a template sees of a turn and its place."""

    role: str
    text: str
    index: int
    length: int


@dataclass
class Output:
    """Rendered text, and the (start, length) of what a model is trained on, in code points."""

    parts: list[str] = field(default_factory=list)
    size: int = 0
    trained: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


Value = Callable[[Turn], Any]
Step = Callable[[Turn, Output], None]

FIELDS: dict[str, Value] = {
    "turn.role": lambda t: t.role,
    "turn.text": lambda t: t.text,
    "loop.index": lambda t: t.index,
    "loop.length": lambda t: t.length,
    "loop.first": lambda t: t.index == 1,
    "loop.last": lambda t: t.index == t.length,
}

# ---------------------------------------------------------------- syntax tree


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Operation:
    apply: Callable[..., Any]
    operands: tuple


@dataclass(frozen=True)
class Print:
    value: Any


@dataclass(frozen=True)
class Choice:
    condition: Any
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


@dataclass(frozen=True)
class Loop:
    body: tuple


def _operation(apply: Callable[..., Any], *operands: Any) -> Any:
    """The operation, or its value when all operands are known."""
    if not all(isinstance(o, Constant) for o in operands):
        return Operation(apply, operands)
    try:
        return Constant(apply(*(o.value for o in operands)))
    except (TypeError, AttributeError) as wrong:
        raise TemplateError(f"values do not fit: {wrong}") from wrong


def _printed(value: Any) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value)


COMPARISONS = {"==": operator.eq, "!=": operator.ne, "in": lambda a, b: _printed(a) in _printed(b)}
TOKEN = re.compile(r"""\s*('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\d+|[A-Za-z_][\w.]*|==|!=|[~|()])""", re.S)
STRING_ESCAPES = {"n": "\n", "t": "\t"}


class _Expression:
    """Reads one expression, the loosest binding operators first."""

    def __init__(self, source: str) -> None:
        self.source = source
        self.tokens: list[str] = []
        place = 0
        while source[place:].strip():
            token = TOKEN.match(source, place)
            if not token:
                raise TemplateError(f"cannot read {source[place:]!r}")
            self.tokens.append(token[1])
            place = token.end()
        self.tokens.reverse()

    def read(self) -> Any:
        value = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[-1]!r} in {self.source!r}")
        return value

    def accept(self, *wanted: str) -> str | None:
        return self.tokens.pop() if self.tokens and self.tokens[-1] in wanted else None

    def either(self) -> Any:
        value = self.both()
        while self.accept("or"):
            value = _operation(lambda a, b: a or b, value, self.both())
        return value

    def both(self) -> Any:
        value = self.negated()
        while self.accept("and"):
            value = _operation(lambda a, b: a and b, value, self.negated())
        return value

    def negated(self) -> Any:
        return _operation(operator.not_, self.negated()) if self.accept("not") else self.compared()

    def compared(self) -> Any:
        value = self.joined()
        if sign := self.accept(*COMPARISONS):
            value = _operation(COMPARISONS[sign], value, self.joined())
        return value

    def joined(self) -> Any:
        value = self.filtered()
        while self.accept("~"):
            value = _operation(lambda a, b: _printed(a) + _printed(b), value, self.filtered())
        return value

    def filtered(self) -> Any:
        value = self.single()
        while self.accept("|"):
            name = self.tokens.pop() if self.tokens else ""
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            value = _operation(lambda text, apply=FILTERS[name]: apply(_printed(text)), value)
        return value

    def single(self) -> Any:
        token = self.tokens.pop() if self.tokens else ""
        if token == "(":
            value = self.either()
            if not self.accept(")"):
                raise TemplateError(f"missing ) in {self.source!r}")
            return value
        if token[:1] in ("'", '"') and token:
            return Constant(re.sub(r"\\(.)", lambda m: STRING_ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.S))
        if token.isdigit():
            return Constant(int(token))
        if token in ("true", "false"):
            return Constant(token == "true")
        if token in FIELDS:
            return Field(token)
        raise TemplateError(f"unknown value {token!r} in {self.source!r}")


TAG = re.compile(r"(\{\{-?.*?-?\}\}|\{%-?.*?-?%\}|\{#.*?#\})", re.S)


def _pieces(source: str) -> list[tuple[str, str]]:
    """(kind, content) of every text, print and statement of the template."""
    pieces: list[tuple[str, str]] = []
    strip = False
    for i, part in enumerate(TAG.split(source)):
        if i % 2 == 0:
            pieces.append(("text", part.lstrip() if strip else part))
            continue
        if part.startswith("{#"):
            strip = False
            continue
        inner = part[2:-2]
        if inner.startswith("-"):
            pieces[-1] = (pieces[-1][0], pieces[-1][1].rstrip())
        strip = inner.endswith("-")
        inner = inner.removeprefix("-").removesuffix("-").strip()
        pieces.append(("print" if part.startswith("{{") else "statement", inner))
    return pieces


class _Parser:
    def __init__(self, source: str) -> None:
        self.pieces = _pieces(source)[::-1]

    def body(self, *ends: str) -> tuple[tuple, str]:
        """Nodes up to a statement that begins with one of `ends`, and that statement."""
        nodes: list[Any] = []
        while self.pieces:
            kind, content = self.pieces.pop()
            if kind == "text":
                nodes += [Print(Constant(content))] if content else []
            elif kind == "print":
                nodes.append(Print(_Expression(content).read()))
            elif content.split(" ")[0] in ends:
                return tuple(nodes), content
            else:
                nodes += self.statement(content)
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return tuple(nodes), ""

    def statement(self, content: str) -> list[Any]:
        if " ".join(content.split()) == "for turn in turns":
            return [Loop(self.body("endfor")[0])]
        if content == "generation":
            return [Generation(self.body("endgeneration")[0])]
        if content.startswith("if "):
            return self.choice(content[3:])
        raise TemplateError(f"unknown statement {content!r}")

    def choice(self, condition: str) -> list[Any]:
        test = _Expression(condition).read()
        then, end = self.body("elif", "else", "endif")
        otherwise: tuple = ()
        if end.startswith("elif "):
            otherwise = tuple(self.choice(end[5:]))
        elif end == "else":
            otherwise, _ = self.body("endif")
        if isinstance(test, Constant):
            return list(then if test.value else otherwise)
        return [Choice(test, then, otherwise)]


# ---------------------------------------------------------------- functions


def _value(node: Any) -> Value:
    if isinstance(node, Constant):
        return lambda turn: node.value
    if isinstance(node, Field):
        return FIELDS[node.name]
    operands = [_value(o) for o in node.operands]
    if len(operands) == 1:
        return lambda turn, a=operands[0]: node.apply(a(turn))
    return lambda turn, a=operands[0], b=operands[1]: node.apply(a(turn), b(turn))


def _step(node: Any) -> Step:
    if isinstance(node, Print):
        if isinstance(node.value, Constant):
            text = _printed(node.value.value)
            return lambda turn, out: out.write(text)
        value = _value(node.value)
        return lambda turn, out: out.write(_printed(value(turn)))
    if isinstance(node, Choice):
        condition, then, otherwise = _value(node.condition), _steps(node.then), _steps(node.otherwise)
        return lambda turn, out: then(turn, out) if condition(turn) else otherwise(turn, out)
    if isinstance(node, Generation):
        body = _steps(node.body)

        def generation(turn: Turn, out: Output) -> None:
            start = out.size
            body(turn, out)
            out.trained.append((start, out.size - start))

        return generation
    raise TemplateError("the loop over turns must not be inside other tags, and there can be only one")


def _steps(nodes: tuple) -> Step:
    """One function for a sequence of nodes; neighbouring constant texts become one."""
    merged: list[Any] = []
    for node in nodes:
        known = isinstance(node, Print) and isinstance(node.value, Constant)
        if known and merged and isinstance(merged[-1], Print) and isinstance(merged[-1].value, Constant):
            node = Print(Constant(_printed(merged.pop().value.value) + _printed(node.value.value)))
        merged.append(node)
    steps = [_step(node) for node in merged]

    def run(turn: Turn, out: Output) -> None:
        for step in steps:
            step(turn, out)

    return run


def _uses_turn(node: Any) -> bool:
    if isinstance(node, Field):
        return True
    parts = getattr(node, "__dict__", {}).values()
    return any(_uses_turn(p) for part in parts for p in (part if isinstance(part, tuple) else (part,)))


class ChatTemplate:
    """A compiled template. `opening` comes before the first turn, `closing` after the last."""

    def __init__(self, source: str) -> None:
        nodes, _ = _Parser(source).body()
        loops = [i for i, node in enumerate(nodes) if isinstance(node, Loop)]
        if len(loops) != 1:
            raise TemplateError("a template needs exactly one loop over turns")
        before, after = nodes[: loops[0]], nodes[loops[0] + 1 :]
        if any(_uses_turn(node) for node in before + after):
            raise TemplateError("turn and loop are known inside the loop only")
        self._opening, self._turn, self._closing = _steps(before), _steps(nodes[loops[0]].body), _steps(after)

    def render(self, turn: Turn, out: Output) -> None:
        """Write a turn, with what precedes the first and follows the last."""
        if turn.index == 1:
            self._opening(turn, out)
        self._turn(turn, out)
        if turn.index == turn.length:
            self._closing(turn, out)
