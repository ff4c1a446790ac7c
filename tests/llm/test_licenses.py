"""License notices against a word-by-word search, on texts made up for the test."""

import random
import re

import pytest

from stagecraft.llm import jobs, licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def standing(words, phrase):
    phrase = phrase.split()
    return [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]


TEXTS = [
    None, "", " \n", "Released under the MIT License.", "mit-license MIT\nLICENSE, mit license", "MIT", "License", "the license mit licensed",
    "Licensed under the Apache License, Version 2.0.", "This work is licensed under the GNU General Public License, version 3.",
    "general public", "Éapache license", "apache license2", "Licensed under CC BY-NC 4.0.", "a \x00mit\x7flicense b", "mit " * 20_000 + "license",
    "MIT License.\n" * 3000,
]


def documents(spark):
    rng = random.Random(2)
    drawn = [" ".join(rng.choice("mit license apache general public version 3 2 0 the gnu".split()) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts = TEXTS + drawn
    return texts, spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, places int")


def test_every_name_is_found(spark):
    texts, df = documents(spark)
    got = {r.doc_id: r for r in jobs.named_licenses(df).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        found = split(text)
        places = {label: standing(found, phrase) for phrase, label in licenses.NAMES.items()}
        starts = sorted(p for ps in places.values() for p in ps)
        labels = sorted(label for label, ps in places.items() if ps)
        row = got[i]
        assert (row.n_words, row.n_base, row.base_labels) == (len(found), len(starts), ",".join(labels)), text
        assert (row.first_word, row.last_word) == ((starts[0], starts[-1]) if starts else (None, None))
        assert set(labels) <= set(row.labels.split(",")) | {""} and 0 <= row.score <= 1
        assert (row.score > 0) == bool(row.labels)
    assert got[8].labels == "apache,apache-2.0" and got[9].labels == "gpl,gpl-3.0" and got[13].labels == "cc-by-nc-4.0"
    assert jobs.named_licenses(df.limit(0)).count() == 0


def test_key_phrases_must_stand_and_other_words_count(spark):
    df = spark.createDataFrame([("a", "x one two of three four y"), ("b", "one two in three four"), ("c", "one two of three five"), ("d", "two of three four")], "id string, body string")
    got = {r.doc_id: r.places for r in licenses.found_notices(df, {"[one two] of [three four] now": "n"}, "id", "body").collect()}
    assert [p.start for p in got["a"]] == [1] and [p.start for p in got["b"]] == [0]
    assert got["a"][0].score > got["b"][0].score > 0
    assert not got["c"] and not got["d"]
    with pytest.raises(ValueError):
        licenses.found_notices(df, {"": "empty"}, "id", "body").collect()
