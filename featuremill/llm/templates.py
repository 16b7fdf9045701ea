"""A sandboxed language for chat templates, compiled to Python closures.

Supports the subset of Jinja that chat templates use: ``{{ value | filter }}``, ``{% if %}`` with ``elif`` and ``else``,
``{% for %}`` with ``loop``, ``{% set %}``, ``{# comments #}``, and ``-`` to trim whitespace. Text between
``{% generation %}`` and ``{% endgeneration %}`` is included in the loss mask. A template can access only the keys and
items of plain values and the filters listed here: no attributes and no calls. Evaluation steps and value sizes count
against a budget proportional to the conversation size, which bounds both memory use and run time.
"""

from __future__ import annotations

import json
import operator
import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

# The render budget, in characters and items: a fixed base plus a multiple of the input size.
BASE_RENDER_BUDGET = 1 << 20
RENDER_BUDGET_FACTOR = 256


class TemplateError(ValueError):
    """Raised when a template is malformed or rejects a conversation."""


class ListSlice(list):
    """A contiguous slice, at offset ``start``, of a list of ``total`` items. ``pinned`` maps fixed indexes to items."""

    def __init__(
        self, items: Sequence, start: int, total: int, pinned: Mapping[int, Any]
    ):
        super().__init__(items)
        self.start = start
        self.total = total
        self.pinned = pinned


def _value_size(value: Any) -> int:
    if isinstance(value, str):
        return 1 + len(value)
    if isinstance(value, dict):
        return sum(map(_value_size, [*value, *value.values()]), 1)
    return sum(map(_value_size, value), 1) if isinstance(value, list) else 1


@dataclass
class RenderState:
    """The remaining budget (``allowance``), the rendered text, and its loss mask spans as code point offsets."""

    allowance: int = BASE_RENDER_BUDGET
    parts: list[str] = field(default_factory=list)
    size: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def charge(self, cost: int) -> None:
        """Deduct ``cost`` from the budget, raising ``TemplateError`` if the budget is exceeded."""
        self.allowance -= cost
        if self.allowance < 0:
            raise TemplateError(
                "the template does far more work than its conversation can need"
            )

    def call(self, function: Callable, arguments: list) -> Any:
        """Apply an operator or filter, first charging the budget for the potential size of its result."""
        is_lookup = function is FILTERS["length"] or (
            function is _get_item and not isinstance(arguments[1], slice)
        )
        self.charge(1 if is_lookup else _value_size(arguments))
        if function is FILTERS["join"]:
            self.charge(len(arguments[0]) * _value_size(arguments[1:]))
        return function(*arguments)


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, ListSlice) and len(container) < container.total:
        return container.pinned.get(key)
    if isinstance(container, dict):
        return container.get(key)
    if isinstance(container, list | str) and isinstance(key, int | slice):
        return (
            container[key]
            if isinstance(key, slice) or -len(container) <= key < len(container)
            else None
        )
    return None


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _raise_template_error(message: str) -> None:
    raise TemplateError(message)


FILTERS: dict[str, Callable] = {
    "capitalize": lambda value: _text(value).capitalize(),
    "default": lambda value, fallback: fallback if value is None else value,
    "join": lambda values, separator="": _text(separator).join(map(_text, values)),
    "length": lambda values: (
        values.total if isinstance(values, ListSlice) else len(values)
    ),
    "lower": lambda value: _text(value).lower(),
    "string": _text,
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "trim": lambda value: _text(value).strip(),
    "upper": lambda value: _text(value).upper(),
}

# Binary operators, from lowest to highest precedence.
OPERATORS: list[dict[str, Callable]] = [
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda item, values: item in values,
        "not in": lambda item, values: item not in values,
    },
    {"+": operator.add, "-": operator.sub},
    {"~": lambda left, right: _text(left) + _text(right)},
    {"%": lambda left, right: operator.index(left) % operator.index(right)},
]
KEYWORD_VALUES = {
    "true": True,
    "false": False,
    "none": None,
    "True": True,
    "False": False,
    "None": None,
}
ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}

STRING_PATTERN = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
TAG_PATTERN = re.compile(
    rf"(\{{#.*?#\}}|\{{\{{(?:{STRING_PATTERN}|[^'\"])*?\}}\}}|\{{%(?:{STRING_PATTERN}|[^'\"])*?%\}})",
    re.DOTALL,
)
TOKEN_PATTERN = re.compile(rf"{STRING_PATTERN}|not in\b|\w+|[=!<>]=|\S", re.DOTALL)


@dataclass(frozen=True)
class Node:
    """A node of the syntax tree.

    Expression kinds are ``constant`` and ``name`` (stored in ``value``), ``apply`` (the function is in ``value``), and
    ``choice`` (children are test, then and else). Statement kinds are ``output``, ``sequence``, ``generation``,
    ``choice`` between statements, and ``set`` and ``for`` (the variable name is in ``value``).
    """

    kind: str
    value: Any = None
    children: tuple[Node, ...] = ()

    def walk(self) -> Iterator[Node]:
        """Yield this node and all its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()


def _apply(function: Callable, *arguments: Node) -> Node:
    return Node("apply", function, arguments)


def _conditional_node(test: Node, then: Node, otherwise: Node) -> Node:
    return Node("choice", None, (test, then, otherwise))


class TagParser:
    """Recursive descent parser for the contents of a single tag."""

    def __init__(self, source: str):
        self.source = source
        self.tokens = deque([*TOKEN_PATTERN.findall(source), ""])

    def accept(self, token: str) -> bool:
        """Consume the next token if it equals ``token``, and return whether it did."""
        return self.tokens[0] == token and bool(self.tokens.popleft())

    def expect(self, token: str) -> None:
        """Consume ``token`` or raise ``TemplateError``. The empty token marks the end of the tag."""
        if self.tokens.popleft() != token:
            raise TemplateError(
                f"expected {token or 'nothing more'} in {self.source!r}"
            )

    def name(self) -> str:
        """Consume and return an identifier."""
        if not self.tokens[0].isidentifier():
            raise TemplateError(f"expected a name in {self.source!r}")
        return self.tokens.popleft()

    def whole(self) -> Node:
        """Parse the rest of the tag as a single expression."""
        node = self.expression()
        self.expect("")
        return node

    def expression(self) -> Node:
        """Parse an expression, including an optional inline conditional."""
        node = self._either()
        if self.accept("if"):
            return _conditional_node(
                self._either(),
                node,
                self.expression() if self.accept("else") else Node("constant"),
            )
        return node

    def _either(self) -> Node:
        node = self._both()
        return (
            _conditional_node(node, node, self._either()) if self.accept("or") else node
        )

    def _both(self) -> Node:
        node = self._negation()
        return (
            _conditional_node(node, self._both(), node) if self.accept("and") else node
        )

    def _negation(self) -> Node:
        return (
            _apply(operator.not_, self._negation())
            if self.accept("not")
            else self._binary(0)
        )

    def _binary(self, level: int) -> Node:
        if level == len(OPERATORS):
            return self._suffixed()
        node = self._binary(level + 1)
        while self.tokens[0] in OPERATORS[level]:
            node = _apply(
                OPERATORS[level][self.tokens.popleft()], node, self._binary(level + 1)
            )
        return node

    def _suffixed(self) -> Node:
        node = self._atom()
        while True:
            if self.accept("."):
                node = _apply(_get_item, node, Node("constant", self.name()))
            elif self.accept("["):
                node = _apply(_get_item, node, self._subscript())
            elif self.accept("|"):
                if (name := self.name()) not in FILTERS:
                    raise TemplateError(f"there is no filter {name}")
                node = _apply(
                    FILTERS[name],
                    node,
                    *(self._listed(")") if self.accept("(") else ()),
                )
            else:
                return node

    def _subscript(self) -> Node:
        key = Node("constant") if self.tokens[0] == ":" else self.expression()
        if self.accept(":"):
            key = _apply(
                slice,
                key,
                Node("constant") if self.tokens[0] == "]" else self.expression(),
            )
        self.expect("]")
        return key

    def _listed(self, end_token: str) -> list[Node]:
        items = []
        while not self.accept(end_token):
            if items:
                self.expect(",")
            items.append(self.expression())
        return items

    def _atom(self) -> Node:
        if self.accept("("):
            node = self.expression()
            self.expect(")")
            return node
        if self.accept("["):
            return _apply(lambda *items: list(items), *self._listed("]"))
        if self.accept("-"):
            return _apply(operator.neg, self._suffixed())
        if self.accept("raise_exception"):
            return _apply(_raise_template_error, self._atom())
        if self.tokens[0].isdecimal():
            return Node("constant", int(self.tokens.popleft()))
        if re.fullmatch(STRING_PATTERN, self.tokens[0], re.DOTALL):
            quoted = self.tokens.popleft()
            return Node(
                "constant",
                re.sub(
                    r"\\(.)",
                    lambda match: ESCAPES.get(match[1], match[1]),
                    quoted[1:-1],
                ),
            )
        name = self.name()
        return (
            Node("constant", KEYWORD_VALUES[name])
            if name in KEYWORD_VALUES
            else Node("name", name)
        )


def _tokenize_template(source: str) -> Iterator[Node | TagParser]:
    """Yield ``output`` nodes for literal text and expression tags, and a parser for each statement tag."""
    parts = ["", *TAG_PATTERN.split(source), ""]
    for previous_tag, text, tag in zip(parts[0::2], parts[1::2], parts[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield Node(
            "output",
            None,
            (Node("constant", text.rstrip() if tag[2:3] == "-" else text),),
        )
        if tag.startswith(("{{", "{%")):
            parser = TagParser(tag[2:-2].removeprefix("-").removesuffix("-"))
            yield (
                parser
                if tag.startswith("{%")
                else Node("output", None, (parser.whole(),))
            )


def _parse_sequence(
    segments: Iterator[Node | TagParser], *end_keywords: str
) -> tuple[Node, TagParser | None]:
    """Parse statements up to a tag starting with one of ``end_keywords``, and return the sequence and that tag."""
    body = []
    for segment in segments:
        if isinstance(segment, TagParser) and segment.tokens[0] in end_keywords:
            return Node("sequence", None, tuple(body)), segment
        body.append(
            _parse_statement(segment, segments)
            if isinstance(segment, TagParser)
            else segment
        )
    if end_keywords:
        raise TemplateError(f"{end_keywords[-1]} is missing")
    return Node("sequence", None, tuple(body)), None


def _parse_conditional(tag: TagParser, segments: Iterator[Node | TagParser]) -> Node:
    test = tag.whole()
    then, end_tag = _parse_sequence(segments, "elif", "else", "endif")
    if end_tag.accept("elif"):
        return _conditional_node(test, then, _parse_conditional(end_tag, segments))
    return _conditional_node(
        test,
        then,
        (
            _parse_sequence(segments, "endif")[0]
            if end_tag.accept("else")
            else Node("sequence")
        ),
    )


def _parse_statement(tag: TagParser, segments: Iterator[Node | TagParser]) -> Node:
    match tag.name():
        case "if":
            return _parse_conditional(tag, segments)
        case "for":
            variable = tag.name()
            tag.expect("in")
            return Node(
                "for", variable, (tag.whole(), _parse_sequence(segments, "endfor")[0])
            )
        case "set":
            variable = tag.name()
            tag.expect("=")
            return Node("set", variable, (tag.whole(),))
        case "generation":
            return Node(
                "generation", None, (_parse_sequence(segments, "endgeneration")[0],)
            )
    raise TemplateError(f"unexpected tag {tag.source!r}")


def parse(source: str) -> Node:
    """Parse a template into a syntax tree."""
    return _parse_sequence(_tokenize_template(source))[0]


def _get_constant_text(node: Node) -> str | None:
    return (
        _text(node.children[0].value)
        if node.kind == "output" and node.children[0].kind == "constant"
        else None
    )


def _flatten_statements(statements: Sequence[Node]) -> Node:
    """Flatten nested sequences into one and merge adjacent constant text."""
    body: list[Node] = []
    for node in (
        inner
        for outer in statements
        for inner in (outer.children if outer.kind == "sequence" else [outer])
    ):
        if body and None not in (
            texts := (_get_constant_text(body[-1]), _get_constant_text(node))
        ):
            body[-1] = Node("output", None, (Node("constant", "".join(texts)),))
        elif _get_constant_text(node) != "":
            body.append(node)
    return Node("sequence", None, tuple(body))


def fold(node: Node, constants: Mapping[str, Any]) -> Node:
    """Constant-fold expressions that depend only on ``constants`` and literals, and remove unreachable branches."""
    if node.kind == "name" and node.value in constants:
        return Node("constant", constants[node.value])
    if (
        node.kind == "choice"
        and (test := fold(node.children[0], constants)).kind == "constant"
    ):
        return fold(node.children[1 if test.value else 2], constants)
    children = tuple(fold(child, constants) for child in node.children)
    if (
        node.kind == "apply"
        and node.value is not _raise_template_error
        and all(child.kind == "constant" for child in children)
    ):
        return Node(
            "constant",
            RenderState().call(node.value, [child.value for child in children]),
        )
    return (
        _flatten_statements(children)
        if node.kind == "sequence"
        else Node(node.kind, node.value, children)
    )


Closure = Callable[[dict[str, Any], RenderState], Any]


def compile_node(node: Node) -> Closure:
    """Compile an expression or statement into a closure, so rendering does not traverse the syntax tree."""
    value = node.value
    children = [compile_node(child) for child in node.children]

    def render_output(scope: dict[str, Any], state: RenderState) -> None:
        state.parts.append(_text(children[0](scope, state)))
        state.size += len(state.parts[-1])
        state.charge(1 + len(state.parts[-1]))

    def render_sequence(scope: dict[str, Any], state: RenderState) -> None:
        for child in children:
            child(scope, state)

    def render_generation(scope: dict[str, Any], state: RenderState) -> None:
        start = state.size
        n_prior_spans = len(state.spans)
        children[0](scope, state)
        state.spans[n_prior_spans:] = [(start, state.size)]

    def render_loop(scope: dict[str, Any], state: RenderState) -> None:
        items = children[0](scope, state) or []
        start, total = (
            (items.start, items.total)
            if isinstance(items, ListSlice)
            else (0, len(items))
        )
        state.charge(len(items))
        for i, item in enumerate(items, start):
            loop_vars = {
                "index0": i,
                "index": i + 1,
                "first": i == 0,
                "last": i == total - 1,
                "length": total,
            }
            children[1]({**scope, value: item, "loop": loop_vars}, state)

    return {
        "constant": lambda scope, state: value,
        "name": lambda scope, state: scope.get(value),
        "apply": lambda scope, state: state.call(
            value, [child(scope, state) for child in children]
        ),
        "choice": lambda scope, state: children[1 if children[0](scope, state) else 2](
            scope, state
        ),
        "set": lambda scope, state: scope.update({value: children[0](scope, state)}),
        "output": render_output,
        "sequence": render_sequence,
        "generation": render_generation,
        "for": render_loop,
    }[node.kind]


class Template:
    """A compiled template. ``constants`` are folded at compile time, and ``messages`` is supplied at render time.

    ``is_divisible`` is true if ``messages`` is used in one top-level loop, and otherwise only for its length and at the
    fixed indexes in ``pinned``. A conversation can then be rendered in chunks that concatenate to the full text.
    """

    def __init__(self, source: str, **constants: Any):
        parsed = parse(source)
        variables = {
            "messages",
            "loop",
            *(node.value for node in parsed.walk() if node.kind in ("set", "for")),
        }
        self.tree = fold(
            parsed,
            {name: value for name, value in constants.items() if name not in variables},
        )
        self.constants = constants
        self.steps = [compile_node(node) for node in self.tree.children]
        messages = Node("name", "messages")
        nodes = list(self.tree.walk())
        loops = [
            i
            for i, node in enumerate(self.tree.children)
            if node.kind == "for" and messages in node.children
        ]
        uses = [
            node
            for node in nodes
            if node.kind == "apply" and node.children[:1] == (messages,)
        ]
        keys = [node.children[1] for node in uses if node.value is _get_item]
        indexes = [
            key.value
            for key in keys
            if key.kind == "constant" and isinstance(key.value, int)
        ]
        n_safe_uses = len(indexes) + sum(
            node.value is FILTERS["length"] for node in uses
        )
        is_rebound = any(
            node.kind in ("set", "for") and node.value == "messages" for node in nodes
        )
        self.is_divisible = (
            len(loops) == nodes.count(messages) - n_safe_uses == 1 and not is_rebound
        )
        self.loop_at = loops[0] if loops else 0
        self.pinned = sorted(set(indexes))

    def render(
        self,
        messages: Sequence[dict],
        start: int = 0,
        total: int | None = None,
        pinned: dict[int, dict] | None = None,
    ) -> tuple[str, list[tuple]]:
        """Return the text and loss spans of ``messages``, the chunk at offset ``start`` of ``total`` messages.

        For a partial conversation, ``pinned`` holds the messages at the template's fixed indexes.
        """
        total = len(messages) if total is None else total
        if len(messages) < total and (
            not self.is_divisible or (self.pinned and pinned is None)
        ):
            raise TemplateError(
                f"this template needs all {total} turns of a conversation at once"
            )
        scope = {
            **self.constants,
            "messages": ListSlice(messages, start, total, pinned),
        }
        state = RenderState(
            BASE_RENDER_BUDGET + RENDER_BUDGET_FACTOR * _value_size([scope, pinned])
        )
        for i, step in enumerate(self.steps):
            if i <= self.loop_at or start + len(messages) == total:
                # Later chunks need the variables set before the loop, but discard the text rendered there.
                step(
                    scope,
                    (
                        RenderState(state.allowance)
                        if start and i < self.loop_at
                        else state
                    ),
                )
        return "".join(state.parts), state.spans
