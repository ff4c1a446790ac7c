"""Hash trees and proofs against a plain reading of their rules."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from stagecraft.llm import manifest

SCHEMA = "doc_id long, lang string, text string, rank string, extra int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The top, and each leaf's siblings level by level."""
    proofs, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, at in zip(proofs, spots):
            run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
            proof.append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        spots = [at // 8 for at in spots]
    return nodes[0], proofs


def expected(rows):
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    held = {v: sorted((r for r in rows if r[1] == v), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3]))) for v in langs}
    tops = {v: tree([leaf(*r[:3]) for r in held[v]]) for v in langs}
    root, above = tree([tops[v][0] for v in langs])
    return sorted(
        (leaf(*r[:3]), tops[v][0], root, "".join(a + b for a, b in proof + up))
        for v, up in zip(langs, above)
        for r, proof in zip(held[v], tops[v][1])
    )


def written(spark, rows, path):
    df = spark.createDataFrame(rows, SCHEMA)
    leaves = df.select("doc_id", F.col("lang").alias("tree"), manifest.digest(F.col("doc_id"), F.col("lang"), F.col("text")).alias("leaf"), "extra")
    return manifest.write_manifest(leaves, path, ["doc_id"])


@pytest.mark.parametrize("sizes", [{"en": 600, "de": 65, None: 9, "": 8, "é": 1, "z": 64}, {"en": 1}, {"en": 8, "de": 1}, {f"l{i}": 1 for i in range(70)}])
def test_proofs(spark, scratch_dir, sizes):
    rng = random.Random(1)
    rows = [(rng.choice([None, i, i, i, 1]), lang, rng.choice([None, "", "é-Text", f"Text {i}"]), "r", i) for lang, n in sizes.items() for i in range(n)]
    made = written(spark, rows, f"{scratch_dir}/m")
    proofs = made.proofs().select("leaf", "subroot", "root", manifest.siblings(F.col("path")).alias("all"), manifest.folded(F.col("leaf"), F.col("path")).alias("folded"),
                                  manifest.folded(F.sha2("leaf", 256), F.col("path")).alias("other")).collect()
    assert sorted(tuple(r)[:4] for r in proofs) == expected(rows)
    assert all(r.folded == r.root != r.other for r in proofs)


def test_some_leaves_and_none(spark, scratch_dir):
    rows = [(i, "en" if i % 3 else "de", f"Text {i}", "r", i) for i in range(300)]
    made = written(spark, rows, f"{scratch_dir}/m")
    some = made.proofs(made.leaves().where("extra % 50 = 7"))
    assert {r.extra for r in some.collect()} == {7, 57, 107, 157, 207, 257}
    whole = {(r.leaf, str(r.path)) for r in made.proofs().collect()}
    assert {(r.leaf, str(r.path)) for r in some.collect()} < whole
    empty = written(spark, [], f"{scratch_dir}/e")
    assert empty.proofs().count() == 0 and empty.root().count() == 0
