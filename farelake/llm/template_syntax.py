"""Parse the chat template language into a syntax tree.

A template is text with the following tags. A ``-`` just inside a delimiter strips adjacent whitespace.

=============================================== ==============================================
``{{ expression }}``                            output a value; None outputs nothing
``{% if %} {% elif %} {% else %} {% endif %}``  render conditionally
``{% for message in messages %} {% endfor %}``  loop over turns; exactly once, at top level
``{% generation %} {% endgeneration %}``        include the enclosed output in the loss mask
``{# comment #}``                               ignored
=============================================== ==============================================

Expressions are a subset of Python's: literals, names, dotted names, ``+``, ``-``, numeric ``%``,
unchained comparisons, ``in``, ``and``, ``or``, ``not``, ``x if test else y`` and calls to ``FUNCTIONS``.
These restrictions sandbox the template: dotted names are plain scope keys, so object attributes are
inaccessible, and expressions cannot loop, recurse or multiply strings.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Call:
    function: Callable
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional expression or statement. A branch that is None evaluates to the value of ``test``."""

    test: "Expression"
    then: "Node | None"
    otherwise: "Node | None"


@dataclass(frozen=True)
class Output:
    value: "Expression"


@dataclass(frozen=True)
class Block:
    statements: tuple["Node", ...]


@dataclass(frozen=True)
class Generation:
    body: "Node"


@dataclass(frozen=True)
class Template:
    """A parsed template: the blocks before, inside and after the message loop, and the loop variable name."""

    opening: Block
    variable: str
    turn: Block
    closing: Block


Expression = Constant | Name | Call | Conditional
Node = Expression | Output | Block | Generation

FUNCTIONS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "startswith": str.startswith,
    "endswith": str.endswith,
    "length": len,
}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
}
_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_EOF = "the end"

# A (keyword, content) pair: ("{text}", ...), ("{write}", ...) or a statement such as ("if", ...).
_Token = tuple[str, str]


def parse(source: str) -> Template:
    """Parse ``source`` into a syntax tree."""
    tokens = _tokenize(source)
    opening, (_, header) = _parse_block(tokens, "for")
    if not (loop_match := re.fullmatch(r"(\w+)\s+in\s+messages", header)):
        raise TemplateError(
            f"the loop must read 'for <name> in messages', not 'for {header}'"
        )
    loop_body, _ = _parse_block(tokens, "endfor")
    closing, _ = _parse_block(tokens, _EOF)
    return Template(opening, loop_match[1], loop_body, closing)


def _tokenize(source: str) -> Iterator[_Token]:
    parts = ["", *_TAG.split(source), ""]
    for prev_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2], strict=False):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield "{text}", text.rstrip() if tag[2:3] == "-" else text
        content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "{write}", content
        elif tag.startswith("{%"):
            yield re.fullmatch(r"(\w*)\s*(.*)", content, re.DOTALL).groups()
    yield _EOF, ""


def _parse_block(tokens: Iterator[_Token], *end_keywords: str) -> tuple[Block, _Token]:
    """Parse statements up to one of ``end_keywords`` and return the block and its terminating token."""
    statements = []
    while (token := next(tokens))[0] not in end_keywords:
        match token:
            case "{text}", text:
                statements.append(Output(Constant(text)))
            case "{write}", source:
                statements.append(Output(_parse_expression(source)))
            case "if", test:
                statements.append(_parse_conditional(tokens, test))
            case "generation", "":
                statements.append(Generation(_parse_block(tokens, "endgeneration")[0]))
            case keyword, _:
                raise TemplateError(
                    f"expected {' or '.join(end_keywords)} but found {keyword or 'an empty tag'}"
                )
    return Block(tuple(statements)), token


def _parse_conditional(tokens: Iterator[_Token], test: str) -> Conditional:
    then, (keyword, next_test) = _parse_block(tokens, "elif", "else", "endif")
    if keyword == "elif":
        return Conditional(
            _parse_expression(test), then, _parse_conditional(tokens, next_test)
        )
    return Conditional(
        _parse_expression(test),
        then,
        _parse_block(tokens, "endif")[0] if keyword == "else" else Block(()),
    )


def _parse_expression(source: str) -> Expression:
    try:
        return _convert_ast_node(ast.parse(source, mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"{source!r} is no expression") from error


def _convert_ast_node(node: ast.expr) -> Expression:
    match node:
        case ast.Constant(str() | int() | None as value):
            return Constant(value)
        case ast.Name(name):
            return Name(name)
        case ast.Attribute(ast.Name(base_name), attr):
            return Name(f"{base_name}.{attr}")
        case ast.Tuple(items) | ast.List(items):
            return Call(lambda *values: values, tuple(map(_convert_ast_node, items)))
        case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
            return Call(_OPERATORS[type(op)], (_convert_ast_node(operand),))
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in _OPERATORS
        ):
            return Call(
                _OPERATORS[type(op)],
                (_convert_ast_node(left), _convert_ast_node(right)),
            )
        case ast.Call(ast.Name(function), arguments, []) if function in FUNCTIONS:
            return Call(FUNCTIONS[function], tuple(map(_convert_ast_node, arguments)))
        case ast.IfExp(test, then, otherwise):
            return Conditional(
                _convert_ast_node(test),
                _convert_ast_node(then),
                _convert_ast_node(otherwise),
            )
        case ast.BoolOp(op, [first, *others]):
            rest = _convert_ast_node(
                ast.BoolOp(op, others) if others[1:] else others[0]
            )
            return Conditional(
                _convert_ast_node(first),
                *((rest, None) if isinstance(op, ast.And) else (None, rest)),
            )
    raise TemplateError(f"{ast.unparse(node)!r} is not allowed in a template")
