"""Compiling a chat template: constants are folded in its syntax tree, and each node becomes a closure."""

from collections.abc import Callable, Collection, Iterable, Mapping

from farelake.llm.template_syntax import (
    Call,
    Block,
    Conditional,
    Constant,
    Generation,
    Name,
    Node,
    TemplateError,
    Output,
    parse,
)


class RenderBuffer:
    """The text written so far, and the spans of it, in code points, that lie under generation markers."""

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.generated: list[tuple[int, int]] = []

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def write(self, value: object) -> None:
        self.pieces.append(_as_text(value))
        self.length += len(self.pieces[-1])


Closure = Callable[[Mapping[str, object], RenderBuffer], object]


class CompiledTemplate:
    """A template whose ``constants`` are folded in. An unknown name is an error now, not in a task.

    Inside the loop a template may read ``<turn>.role``, ``<turn>.text``, ``loop.index`` (from 1),
    ``loop.index0``, ``loop.first`` and ``loop.last``. ``loop.length`` is known everywhere.
    """

    def __init__(self, source: str, **constants: object):
        tree = parse(source)
        self._role = f"{tree.variable}.role"
        self._text = f"{tree.variable}.text"
        self._opening = generate(
            fold_constants(tree.opening, constants, ["loop.length"])
        )
        self._turn = generate(
            fold_constants(tree.turn, constants, self._scope("", "", 0, 0))
        )
        self._closing = generate(
            fold_constants(tree.closing, constants, ["loop.length"])
        )

    def render(
        self, turns: Iterable[tuple[str, str]], first: int, total: int
    ) -> RenderBuffer:
        """Render pairs of role and text that stand from index ``first`` on in a conversation of ``total`` turns.

        The renderings of consecutive parts of a conversation add up to that of the whole.
        """
        output = RenderBuffer()
        for index, (role, text) in enumerate(turns, first):
            scope = self._scope(role, text, index, total)
            if index == 0:
                self._opening(scope, output)
            self._turn(scope, output)
            if index == total - 1:
                self._closing(scope, output)
        return output

    def _scope(self, role: str, text: str, index: int, total: int) -> dict[str, object]:
        return {
            self._role: role,
            self._text: text,
            "loop.index": index + 1,
            "loop.index0": index,
            "loop.first": index == 0,
            "loop.last": index == total - 1,
            "loop.length": total,
        }


def fold_constants(
    node: Node, constants: Mapping[str, object], variables: Collection[str]
) -> Node:
    """Evaluate all that needs no variable: drop the branches that are never taken and join adjacent texts."""

    def folded(child: Node | None) -> Node | None:
        return child and fold_constants(child, constants, variables)

    match node:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Name(name) if name not in variables:
            raise TemplateError(f"{name} is not defined here")
        case Call(function, arguments):
            return _fold_call(function, tuple(map(folded, arguments)))
        case Conditional(test, then, otherwise):
            if isinstance(test := folded(test), Constant):
                return folded(then if test.value else otherwise) or test
            return Conditional(test, folded(then), folded(otherwise))
        case Output(value):
            return Output(folded(value))
        case Generation(body):
            return Generation(folded(body))
        case Block(statements):
            return _merge_adjacent_text(map(folded, statements))
    return node


def generate(node: Node) -> Closure:
    """The closure that evaluates an expression or runs a statement."""
    match node:
        case Constant(value):
            return lambda scope, output: value
        case Name(name):
            return lambda scope, output: scope[name]
        case Call(function, arguments):
            operands = list(map(generate, arguments))
            return lambda scope, output: function(
                *[operand(scope, output) for operand in operands]
            )
        case Conditional(test, then, otherwise):
            return _compile_conditional(
                generate(test),
                then and generate(then),
                otherwise and generate(otherwise),
            )
        case Output(expression):
            evaluate = generate(expression)
            return lambda scope, output: output.write(evaluate(scope, output))
        case Generation(body):
            return _compile_generation(generate(body))
        case Block(statements):
            return _compile_block(list(map(generate, statements)))


def _as_text(value: object) -> str:
    return "" if value is None else str(value)


def _fold_call(function: Callable, arguments: tuple[Node, ...]) -> Node:
    if not all(isinstance(argument, Constant) for argument in arguments):
        return Call(function, arguments)
    try:
        return Constant(function(*(argument.value for argument in arguments)))
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"a constant expression fails: {error}") from error


def _merge_adjacent_text(statements: Iterable[Node]) -> Block:
    joined: list[Node] = []
    for statement in statements:
        for part in (
            statement.statements if isinstance(statement, Block) else [statement]
        ):
            match joined[-1:], part:
                case _, Output(Constant("" | None)):
                    pass
                case [Output(Constant(earlier))], Output(Constant(later)):
                    joined[-1] = Output(Constant(_as_text(earlier) + _as_text(later)))
                case _:
                    joined.append(part)
    return Block(tuple(joined))


def _compile_conditional(
    test: Closure, then: Closure | None, otherwise: Closure | None
) -> Closure:
    def choose(scope: Mapping[str, object], output: RenderBuffer) -> object:
        value = test(scope, output)
        branch = then if value else otherwise
        return branch(scope, output) if branch else value

    return choose


def _compile_generation(body: Closure) -> Closure:
    def mark(scope: Mapping[str, object], output: RenderBuffer) -> None:
        start = output.length
        outer_spans = len(output.generated)
        body(scope, output)
        # This span takes in those of any markers nested in it.
        output.generated[outer_spans:] = (
            [(start, output.length)] if output.length > start else []
        )

    return mark


def _compile_block(statements: list[Closure]) -> Closure:
    def run(scope: Mapping[str, object], output: RenderBuffer) -> None:
        for statement in statements:
            statement(scope, output)

    return run
