"""Leaked benchmark items against every window compared directly, on made-up texts."""

import random
import re

from stagecraft.llm.decontaminate import leaked_items

DOCS, ITEMS = "doc_id long, text string, item_id int, n_words string", "item_id long, text string, doc_id int"


def shingles(words):
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))]


def alike(a, b):
    a, b = shingles(a), shingles(b)
    common = sum(min(a.count(s), b.count(s)) for s in set(a))
    return common / (len(a) + len(b) - common)


def brute_force(docs, items):
    split = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    out = set()
    for d, text in docs:
        words = split(text)
        for i, item in items:
            want = split(item)
            n = min(len(want), len(words))
            if n and max(alike(words[k : k + n], want) for k in range(len(words) - n + 1)) >= 0.8:
                out.add((d, str(i)))
    return out


def test_leaks_equal_every_window(spark):
    rng = random.Random(2)
    some = lambda n: [f"w{rng.randrange(60)}" for _ in range(n)]
    items = [(i, " ".join(some(rng.randrange(8, 60)))) for i in range(25)] + [(90, None), (91, "..."), (92, "only three words")]
    docs = [(0, None), (1, ""), (2, "Only THREE, words!"), (3, "x only three words y"), (4, "only three")]
    for d in range(5, 90):
        words = items[rng.randrange(25)][1].split(" ")
        for _ in range(rng.choice([0, 0, 1, 1, 2, 5])):
            words[rng.choice([0, len(words) - 1, rng.randrange(len(words))])] = f"e{rng.randrange(9)}"
        if rng.random() < 0.3:
            words.insert(rng.randrange(len(words)), "new")
        docs.append((d, " ".join(some(rng.randrange(80))) + ("\n" if d % 2 else ", ") + " ".join(words).upper() + ". " + " ".join(some(rng.randrange(80)))))
    df = spark.createDataFrame([(*d, 1, "") for d in docs], DOCS)
    bench = spark.createDataFrame([(*i, 1) for i in items], ITEMS)
    want = brute_force(docs, items)
    assert len(want) > 30
    got = leaked_items(df, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    blocks = leaked_items(df, bench, block_bytes=1000).collect()
    assert {(r.doc_id, r.item_id) for r in blocks} == want
    assert leaked_items(df, bench.limit(0)).count() == 0 and leaked_items(df.limit(0), bench).count() == 0
