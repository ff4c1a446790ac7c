"""What whole syntax trees of Python sources say: their shape, their constants, and calls made on import.

Sources are parsed on the executors and never run. Trees are walked with a list of what is left to do
rather than by recursion, so deeply nested code is no problem. Nothing is said of a source that does not
parse: its results are null.
"""

from __future__ import annotations

import ast
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stagecraft.functions.python_source import parsed_module

SHAPE_TYPE = "struct<shape: string, constants: array<struct<value: string, line: int, place: int>>>"
CALLS_TYPE = "array<struct<line: int, callee: string>>"
SHAPE_ARROW = pa.struct({
    "shape": pa.string(), "constants": pa.list_(pa.struct({"value": pa.string(), "line": pa.int32(), "place": pa.int32()}))})
CALLS_ARROW = pa.list_(pa.struct({"line": pa.int32(), "callee": pa.string()}))
PART_CHARS = 1 << 20


def _written(value: object) -> str:
    """A constant as Python shows it in a list; very long whole numbers in base 16."""
    try:
        return repr(value)
    except ValueError:
        return hex(value)


def shape(module: ast.Module) -> tuple[str, list[dict]]:
    """The tree as text with every name and constant blanked, and its constants in the text's order.

    Two texts are equal exactly if the trees are equal but for names and constants: nodes come in order,
    each with all its fields, and lists with their length.
    """
    parts, constants, left = [], [], [module]
    while left:
        item = left.pop()
        if isinstance(item, (ast.Constant, ast.MatchSingleton)):
            parts.append("#")
            if isinstance(item, ast.Constant):
                constants.append({"value": _written(item.value), "line": item.lineno, "place": item.col_offset})
        elif isinstance(item, ast.AST):
            parts.append(type(item).__name__)
            left += [getattr(item, field, None) for field in reversed(item._fields)]
        elif isinstance(item, list):
            parts.append(f"[{len(item)}")
            left += reversed(item)
        else:  # a name, or a number that is part of the syntax, such as the dots of a relative import
            parts.append("@" if isinstance(item, str) else str(item))
    return " ".join(parts), constants


def _is_main_guard(node: ast.AST) -> bool:
    """Whether a statement is ``if __name__ == "__main__":``."""
    test = getattr(node, "test", None)
    return (
        isinstance(node, ast.If) and isinstance(test, ast.Compare) and isinstance(test.left, ast.Name) and test.left.id == "__name__"
        and len(test.ops) == 1 and isinstance(test.ops[0], ast.Eq)
        and isinstance(test.comparators[0], ast.Constant) and test.comparators[0].value == "__main__"
    )


def _callee(node: ast.expr) -> str | None:
    """The name called, dots included; null for anything else, such as the result of another call."""
    names = []
    while isinstance(node, ast.Attribute):
        names.append(node.attr)
        node = node.value
    return ".".join([node.id, *reversed(names)]) if isinstance(node, ast.Name) else None


def import_time_calls(module: ast.Module) -> Iterator[dict]:
    """Every call outside the bodies of functions, lambdas and the module's ``__main__`` block.

    Decorators, default values and annotations lie outside a function's body, and a class's body runs on
    import, so calls there count.
    """
    guards = {id(node) for node in module.body if _is_main_guard(node)}
    left: list[ast.AST] = [module]
    while left:
        node = left.pop()
        if isinstance(node, ast.Call):
            yield {"line": node.lineno, "callee": _callee(node.func)}
        waits = isinstance(node, (ast.FunctionDef, ast.AsyncFunctionDef, ast.Lambda)) or id(node) in guards
        for field, value in ast.iter_fields(node):
            if not (waits and field == "body"):
                left += [x for x in (value if isinstance(value, list) else [value]) if isinstance(x, ast.AST)]


def _of_sources(read: Callable[[ast.Module], object], kind: pa.DataType) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """A function that gives what ``read`` says of each source, as values of an Arrow type.

    A tree's constants or calls take far more memory as Python objects than in Arrow. So they are passed on
    after every ``PART_CHARS`` characters of source, however many sources a batch has.
    """

    def values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sources in batches:
            part, chars = [], 0
            for source in sources:
                text = source.as_py()
                module = parsed_module(text)
                part.append(None if module is None else read(module))
                chars += len(text or "")
                if chars >= PART_CHARS:
                    yield pa.array(part, kind)
                    part, chars = [], 0
            if part:
                yield pa.array(part, kind)

    return values


def source_shape(source: Column) -> Column:
    """``shape`` and ``constants`` (value as written in a list, line, place in it); null without a statement."""
    read = lambda module: dict(zip(("shape", "constants"), shape(module))) if module.body else None
    return F.arrow_udf(_of_sources(read, SHAPE_ARROW), SHAPE_TYPE).asNondeterministic()(source)


def source_calls(source: Column) -> Column:
    """The calls that importing the source makes, with line and callee."""
    read = lambda module: list(import_time_calls(module))
    return F.arrow_udf(_of_sources(read, CALLS_ARROW), CALLS_TYPE).asNondeterministic()(source)
