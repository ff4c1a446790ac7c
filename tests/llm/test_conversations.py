"""Conversation repair against a search of all edits, on turns made up for the test."""

import hashlib
import itertools
import random
from functools import lru_cache

from stagecraft.llm import conversations

SPACE = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """``(cost, audit, letters)`` of the best edits for ``(letter, must go, truncated)`` turns, by trying all."""

    @lru_cache(None)
    def rest(i, before, room):
        # before: the last role letter left, "" for none, "s" for a system turn
        found = [(0, "", "")] if i == len(turns) and before in ("", "a") else []
        for letter in "a" if before == "u" else "u":
            if room:
                c, a, l = rest(i, letter, room - 1)
                found.append((2 + c, "I" + a, letter + l))
            if i < len(turns) and not turns[i][1]:
                c, a, l = rest(i + 1, letter, room)
                same = turns[i][0] == letter
                found.append((2 * (not same) + turns[i][2] + c, "RK"[same] + a, letter + l))
        if i < len(turns):
            c, a, l = rest(i + 1, before, room)
            found.append((3 + c, "D" + a, "-" + l))
            if before == "" and turns[i][0] == "s" and not turns[i][1]:
                c, a, l = rest(i + 1, "s", room)
                found.append((turns[i][2] + c, "K" + a, "s" + l))
        return min(found, default=(10**6, "", ""))

    return rest(0, "", len(turns) + 2)


def coded(turns):
    return bytes("-sua".index(letter) + 4 * gone + 8 * cut for letter, gone, cut in turns)


def test_alignment_is_the_first_of_the_cheapest():
    kinds = [("s", 0, 0), ("u", 0, 0), ("a", 0, 0), ("a", 0, 1), ("u", 1, 0), ("-", 0, 0)]
    for n in range(1, 5):
        for turns in itertools.product(kinds, repeat=n):
            assert conversations.alignment(coded(turns)) == cheapest(turns)[1:], turns


def test_blocks_give_the_same_alignment():
    rng = random.Random(5)
    for _ in range(400):
        turns = tuple((rng.choice("ssuuuaaa-"), int(rng.random() < 0.2), 0) for _ in range(rng.randint(1, 14)))
        turns = tuple((letter, gone, int(not gone and rng.random() < 0.3)) for letter, gone, _ in turns)
        expected = cheapest(turns)[1:]
        for block in (1, 2, 3, 5, 100):
            assert conversations.alignment(coded(turns), block) == expected, (turns, block)


def expected_row(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    counts, seen, turns = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append((role[:1] if role[:1] in tuple("sua") else "-", int(fault in ("blank", "duplicate")), int(fault == "truncated")))
    cost, audit, letters = cheapest(tuple(turns))
    lines, at = [], iter(rows)
    for edit, letter in zip(audit, letters):
        _, role, text = next(at) if edit != "I" else (None, None, "")
        if edit != "D":
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[letter]}:{text}")
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_of_odd_conversations(spark):
    rng = random.Random(3)
    texts = ["Yes.", "Why?\n", "cut off", "", " \t\n", None, "Ça va!", "éé", "a" * 50_000 + "."]
    talks = {i: [(rng.choice([None, 0, 1, 2, 3, 4, 9]), rng.choice(["system", "user", "assistant", "assistant", "user", None, "tool", ""]), rng.choice(texts)) for _ in range(rng.randint(1, 7))] for i in range(80)}
    talks[None] = [(0, "user", "Hello?"), (1, "assistant", "Hi."), (2, "user", "Bye.")]
    rows = [(i, t, r, x, "other", 1) for i, talk in talks.items() for t, r, x in talk]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string, place int")
    got = {r[0]: tuple(r)[1:] for r in conversations.summaries(conversations.repairs(df)).collect()}
    assert got == {i: expected_row(talk) for i, talk in talks.items()}
    assert conversations.summaries(conversations.repairs(df.limit(0))).count() == 0


def test_a_long_conversation(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(30_000) if i % 1000 != 500]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    [row] = conversations.summaries(conversations.repairs(df)).collect()
    assert row.gaps == 30 and row.illegal == 30 and row.cost == 60 and row.audit.count("I") == 30
