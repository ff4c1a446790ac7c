"""Copied sources, their settings, and import-time calls, on sources made up for the test and on the listing."""

import ast
from collections import Counter, defaultdict

import pandas as pd
import pyarrow as pa
import pytest

from stagecraft import jobs
from stagecraft.functions import python_tree
from stagecraft.operators import copies

BASE = "import os\n\ndef f(a, b=1):\n    return os.getenv('x') + a\n"


class Blank(ast.NodeTransformer):
    """Replaces names and constants, so that ast.dump can compare what is left."""

    def generic_visit(self, node):
        super().generic_visit(node)
        for field, value in ast.iter_fields(node):
            if isinstance(node, (ast.Constant, ast.MatchSingleton)):
                setattr(node, field, None)
            elif isinstance(value, str):
                setattr(node, field, "_")
            elif isinstance(value, list):
                setattr(node, field, ["_" if isinstance(x, str) else x for x in value])
        return node


def blanked(source):
    try:
        tree = ast.parse(source)
    except SyntaxError:
        return None
    return ast.dump(Blank().visit(tree)) if tree.body else None


def expected_copies(rows):
    groups = defaultdict(list)
    for position, path, source in rows:
        groups[blanked(source)].append((position, path))
    return {(p, path, min(g)[0], len({x for _, x in g})) for shape, g in groups.items() if shape and len({x for _, x in g}) > 1 for p, path in g}


def shaped(spark, rows, path):
    copies.shapes(spark.createDataFrame(rows, "position bigint, path string, source string")).write.parquet(path)
    return copies.copied_sources(spark.read.schema(copies.SHAPES_SCHEMA).parquet(path))


def test_copies_of_the_listing(spark, tables_dir):
    listing = pd.read_parquet(f"{tables_dir}/source_files.parquet")
    rows = list(zip(listing.position, listing.path, listing.source))
    assert {tuple(r) for r in jobs.copied_workflows(spark, tables_dir).collect()} == expected_copies(rows)


def test_only_names_and_constants_may_differ(spark, scratch_dir):
    sources = [
        BASE, "# copy\nimport sys\ndef g(x, y='z'):\n  return (sys.argv(None)\n    + x)\n", BASE.replace("+", "-"), BASE.replace("b=1", "b"), BASE.replace("b=1", "*, b=1"), "x = 1", "y = 'a'",
        "x = -1", "x = 1\ny = 2", "", "", "# nothing", "x =", "x =", "from . import a", "from .. import b", "from .a.b import c", "from .d import e", "import a.b as c", "import d as e", "import d",
        "f(a=1)", "f(**a)", "f'{x}'", "f'{y!r}'", "f'a{x}'", "global a, b", "global c, d", "global e", "x = u'a'", "match x:\n case None: pass", "match y:\n case True: pass", "[x for x in y]",
        "async def f():\n [x async for x in y]", "async def f():\n [x for x in y]", "(" * 60 + "1" + ")" * 60, "x = b'1'", "x: int = 1", "x: int", "(x): int", "x = 0x" + "f" * 5000,
    ]
    rows = [(i, f"p{i}", s) for i, s in enumerate(sources)] + [(100 + i, "again", "only, here") for i in range(3)] + [(200, "p0", BASE), (300, None, "x = 5"), (301, "null", None)]
    got = {tuple(r)[:4] for r in shaped(spark, [r for r in rows if r[1]], f"{scratch_dir}/s").collect()}
    assert got == expected_copies([r for r in rows if r[1] and r[2] is not None])
    assert (0, "p0", 0, 2) in got and (200, "p0", 0, 2) in got and not any(p == "again" for _, p, _, _ in got)


def test_settings_are_the_constants_that_differ(spark, scratch_dir):
    rows = [(4, "a", "x = f(1, b=True)\ny = 'same'\n'''doc'''\nf'k{x}'"), (5, "b", "x = g(1, c=1)\nz = 'same'\n'doc2'\nf'm{x}'"), (6, "c", "x = g(1.0, c=1)\nz = 'same'\n'doc'\nf'k{x}'"),
            (7, "d", "p(1)"), (8, "e", "q(1)")]
    got = sorted(tuple(r) for r in copies.differing_settings(shaped(spark, rows, f"{scratch_dir}/s")).collect())
    values = [["1", "1", "1.0"], ["True", "1", "1"], ["'doc'", "'doc2'", "'doc'"], ["'k'", "'m'", "'k'"]]
    assert got == sorted((4, n + 1, 4 + i, "abc"[i], v) for n, row in enumerate(values) for i, v in enumerate(row))


@pytest.mark.parametrize("source, calls", [
    ("f()\n\nos . environ.get(  # why\n  'x')", [(1, "f"), (3, "os.environ.get")]),
    ("@deco(1)\n@plain\ndef f(a=now(), *, b: kind() = other()) -> back():\n    inner()\n    def g(x=deep()): pass", [(1, "deco"), (3, "now"), (3, "kind"), (3, "other"), (3, "back")]),
    ("async def f(a=now()):\n    await inner()", [(1, "now")]), ("g = lambda a=now(): inner()", [(1, "now")]),
    ("class A(base(), meta=m()):\n    x = make()\n    def f(self): inner()", [(1, "base"), (1, "m"), (2, "make")]),
    ("if __name__ == '__main__':\n    main()\nelse:\n    other()", [(4, "other")]), ('if __name__ == "__main__": main()', []), ("if __name__ != '__main__': main()", [(1, "main")]),
    ("if True:\n    if __name__ == '__main__':\n        main()", [(3, "main")]), ("f()()\na[0]()\n(b.c)()\nd().e()", [(1, None), (1, "f"), (2, None), (3, "b.c"), (4, None), (4, "d")]),
    ("try:\n    a()\nexcept b():\n    c()\nfinally:\n    [d(x) for x in e()]", [(2, "a"), (3, "b"), (4, "c"), (6, "d"), (6, "e")]), ("f'{g()}'\nﬁ()", [(1, "g"), (2, "fi")]), ("f(", []), ("", []), (None, []),
])
def test_import_time_calls(spark, source, calls):
    df = spark.createDataFrame([(1, "a", source), (2, "a", source)], "position bigint, path string, source string")
    got = Counter(tuple(r) for r in copies.import_time_calls(df).collect())
    assert got == Counter((p, "a", *c) for p in (1, 2) for c in calls)


def test_a_large_batch_of_sources_is_passed_on_in_parts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(python_tree, "PART_CHARS", 100)
    read = []
    values = python_tree._of_sources(lambda module: read.append(1) or len(module.body), pa.int32())
    parts = values(iter([pa.array(["x = 1\n" * 10, None, "x ="] * 50), pa.array([], pa.string()), pa.array(["y"])]))
    assert next(parts).to_pylist() == [10, None, None, 10] and len(read) == 2
    assert [x for part in parts for x in part.to_pylist()] == [None, None] + [10, None, None] * 48 + [1]

    rows = [(i, f"p{i}", f"x = {i}" + "\n# same" * 40_000) for i in range(30)]  # more text than a part takes
    df = spark.createDataFrame(rows, "position bigint, path string, source string").coalesce(1)
    copies.shapes(df).write.parquet(f"{scratch_dir}/s")
    got = spark.read.parquet(f"{scratch_dir}/s").select("position", "constants.value").collect()
    assert sorted((r.position, r.value) for r in got) == [(i, [str(i)]) for i in range(30)]
