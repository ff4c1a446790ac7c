"""License notices in texts, found by their rarest words.

A notice is a template: words, some of them in key phrases that must stand there. How rare each word is
gets counted over all documents. An index lists every notice under the rarest words of its key phrases,
with their positions. Where a document has such a word, that word's position gives the place at which
the notice would begin; the notice's other rare words must agree on that place, then all key phrases
must stand where they belong. Common words are never looked up.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.llm import words

RARE = 3  # words of each notice in the index
# A word is a run of digits, letters a-z and characters beyond ASCII; all else separates words.
_AS_WORDS = bytes(c if chr(c).isdigit() or chr(c).islower() or c > 127 else 32 for c in bytes(range(256)).lower())

# Which phrase names which license, whatever stands around it.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices by which authors put work under a license. Key phrases are in brackets.
NOTICES = {
    "licensed under the [apache license version 2 0]": "apache-2.0",
    "under the terms of the gnu [general public license version 2]": "gpl-2.0",
    "under the terms of the gnu [general public license version 3]": "gpl-3.0",
    "[gnu lesser general public license]": "lgpl",
    "[gnu affero general public license]": "agpl",
    "[permission is hereby granted free of charge] to any person obtaining a copy of this software": "mit",
    "[redistribution and use in source and binary forms] with or without modification are permitted": "bsd",
    "[permission to use copy modify and or distribute this software] for any purpose": "isc",
    "is subject to the terms of the [mozilla public license v 2 0]": "mpl-2.0",
    "licensed under [cc by 4 0]": "cc-by-4.0",
    "licensed under [cc by sa 4 0]": "cc-by-sa-4.0",
    "licensed under [cc by nc 4 0]": "cc-by-nc-4.0",
    "[creative commons attribution noncommercial]": "cc-by-nc",
}


@dataclass(frozen=True)
class _Notice:
    template: str
    label: str
    hashes: np.ndarray
    required: np.ndarray  # positions of the key phrases' words

    @staticmethod
    def of(template: str, label: str) -> _Notice:
        """A template without brackets is one key phrase."""
        whole = template if "[" in template else f"[{template}]"
        parts = re.findall(r"(\[?)([^\[\]]+)", whole)
        key = np.array([bool(mark) for mark, part in parts for _ in part.split()])
        hashes, _ = _hashes([whole.encode()])
        if len(key) != len(hashes) or not key.any():
            raise ValueError(f"not a notice: {template!r}")
        return _Notice(template, label, hashes, np.flatnonzero(key))


def _hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return words.word_hashes([t.translate(_AS_WORDS) for t in texts])


def word_weights(docs: DataFrame, templates: list[str], text_col: str = "text") -> dict[int, float]:
    """Inverse document frequency, by word hash, of the templates' words over all documents.

    Each batch of documents sends one count for each word of the templates.
    """
    known = np.unique(np.concatenate([_hashes([t.encode()])[0] for t in templates]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(len(known), np.int64), 0
        for batch in batches:
            for _, texts in words.pieces(batch, "text"):
                found, begins = _hashes(texts)
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                hits = np.flatnonzero(known[at] == found)
                owner = np.searchsorted(begins, hits, side="right") - 1
                each = np.unique(owner * len(known) + at[hits])
                counts += np.bincount(each % len(known), minlength=len(known))
                total += len(texts)
        yield pa.record_batch({"word": np.arange(-1, len(known)), "n": np.concatenate(([total], counts))})

    sums = docs.select(F.col(text_col).alias("text")).mapInArrow(work, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {r.word: r.n for r in sums.collect()}
    return {int(h): math.log((1 + counts.get(-1, 0)) / (1 + counts.get(i, 0))) + 1 for i, h in enumerate(known)}


class _Index:
    """Notices under the rarest words of their key phrases."""

    def __init__(self, notices: list[_Notice], weights: dict[int, float]):
        self.notices = notices
        self.weights = [np.array([weights[int(h)] for h in n.hashes]) for n in self.notices]
        self.rare = [n.required[np.argsort(-w[n.required], kind="stable")][:RARE] for n, w in zip(self.notices, self.weights)]
        self.words = np.unique([n.hashes[r[0]] for n, r in zip(self.notices, self.rare)])

    def places(self, text: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Text, place in it, notice and score for each place where a notice stands."""
        at = np.minimum(np.searchsorted(self.words, text), len(self.words) - 1)
        hits = np.flatnonzero(self.words[at] == text)
        for i, (notice, rare) in enumerate(zip(self.notices, self.rare)):
            found = hits[text[hits] == notice.hashes[rare[0]]]
            first, last = notice.required[0], notice.required[-1]
            owner = np.searchsorted(begins, found, side="right") - 1
            start = found - rare[0]
            inside = (start + first >= begins[owner]) & (start + last < begins[owner + 1])
            start, owner = start[inside], owner[inside]
            for places in (rare[1:], notice.required):  # first where the rare words agree, then the key phrases
                for q in places:
                    fits = text[start + q] == notice.hashes[q]
                    start, owner = start[fits], owner[fits]
            if len(start):
                weight, there = self.weights[i], np.zeros(len(start))
                for q, w in enumerate(weight):
                    p = start + q
                    within = (p >= begins[owner]) & (p < begins[owner + 1])
                    there += w * (within & (text[np.clip(p, 0, len(text) - 1)] == notice.hashes[q]))
                yield from zip(owner.tolist(), (start + first - begins[owner]).tolist(), [i] * len(start), (there / weight.sum()).tolist())


def found_notices(docs: DataFrame, templates: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, places`` for every row; ``places`` lists where notices stand, in order.

    ``templates`` maps a notice's words, key phrases in brackets, to its label; without brackets the
    whole is a key phrase. A place has ``start`` (the first key phrase's first word, counted from 0),
    ``template``, ``label`` and ``score``: the share of the notice's words that stand in their places,
    rare ones counting more; 1 for a notice found whole. A null text counts as empty.
    """
    notices = [_Notice.of(t, label) for t, label in templates.items()]
    weights = word_weights(docs, list(templates), text_col)
    schema = "places array<struct<start: long, template: string, label: string, score: double>>"
    kind = docs.schema[id_col].dataType.simpleString()
    place = pa.struct([("start", pa.int64()), ("template", pa.string()), ("label", pa.string()), ("score", pa.float64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(notices, weights)
        for batch in batches:
            for part, texts in words.pieces(batch, "text"):
                found, begins = _hashes(texts)
                places: list[list[dict]] = [[] for _ in texts]
                for owner, start, i, score in sorted(index.places(found, begins)):
                    notice = index.notices[i]
                    places[owner].append({"start": start, "template": notice.template, "label": notice.label, "score": score})
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n_words": pa.array(np.diff(begins)), "places": pa.array(places, pa.list_(place))})

    columns = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(work, f"doc_id {kind}, n_words long, {schema}")
