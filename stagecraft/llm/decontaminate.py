"""Passages of benchmark items inside documents.

A document leaks an item when one of its windows, as long as the item, has nearly the same word
shingles. Words are runs of letters, digits and non-ASCII bytes, so case and punctuation don't
matter.

The windows are found by fingerprint. A SimHash of a window's words differs in few bits from that
of a similar item. Fingerprints are cut into one block more than the bits that may differ, so one
block at least is equal, and a table for each block finds every item within the radius. Those are
compared by exact weighted shingle similarity. A window without any of the items' shingles has a
similarity of zero, so only windows around a shared shingle are fingerprinted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.llm import words

BITS = 64
_PUNCTUATION = bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256))
_SCHEMA = "doc_id long, item_id string, first_word long, n_words long, similarity double"


def simhash(hashes: np.ndarray) -> np.uint64:
    """Each bit as most of the words have it."""
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return np.packbits(bits * 2 > len(hashes)).view(np.uint64)[0]


def weights(hashes: np.ndarray, ngram: int) -> dict[int, int]:
    """How often each shingle occurs."""
    out: dict[int, int] = {}
    for s in words.ngram_hashes(hashes, min(ngram, len(hashes))).tolist():
        out[s] = out.get(s, 0) + 1
    return out


def similarity(a: dict[int, int], b: dict[int, int]) -> float:
    """Weighted Jaccard similarity."""
    common = sum(min(n, b[s]) for s, n in a.items() if s in b)
    return common / (sum(a.values()) + sum(b.values()) - common)


@dataclass
class Items:
    """A bounded block of benchmark items, by fingerprint block and by shingle."""

    ids: list[str]
    lengths: list[int]
    weights: list[dict[int, int]]
    prints: np.ndarray
    tables: list[dict[int, list[int]]]                  # per fingerprint block: value -> items
    places: dict[int, dict[int, list[tuple[int, int]]]]  # shingle length -> shingle -> (words before it, item length)
    radius: int
    ngram: int

    @staticmethod
    def of(rows: list[tuple[str, str]], ngram: int, radius: int) -> Items:
        got = [(i, words.word_hashes([(t or "").encode().translate(_PUNCTUATION)])[0]) for i, t in rows]
        got = [(i, h) for i, h in got if len(h)]
        prints = np.array([simhash(h) for _, h in got], dtype=np.uint64)
        items = Items([i for i, _ in got], [len(h) for _, h in got], [weights(h, ngram) for _, h in got], prints, [], {}, radius, ngram)
        for block in items.blocks(prints):
            table: dict[int, list[int]] = {}
            for item, value in enumerate(block.tolist()):
                table.setdefault(value, []).append(item)
            items.tables.append(table)
        for _, h in got:
            size = min(ngram, len(h))
            for before, s in enumerate(words.ngram_hashes(h, size).tolist()):
                places = items.places.setdefault(size, {}).setdefault(s, [])
                if (before, len(h)) not in places:
                    places.append((before, len(h)))
        return items

    def blocks(self, prints: np.ndarray) -> Iterator[np.ndarray]:
        cuts = np.linspace(0, BITS, self.radius + 2).astype(int).tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield (prints >> np.uint64(a)) & np.uint64((1 << (b - a)) - 1)

    def within(self, window: np.uint64) -> list[int]:
        """The items whose fingerprints differ from the window's in at most ``radius`` bits."""
        found = {i for table, value in zip(self.tables, self.blocks(window)) for i in table.get(int(value), ())}
        at = np.fromiter(found, dtype=np.int64, count=len(found))
        return at[np.bitwise_count(self.prints[at] ^ window) <= self.radius].tolist()


def leaks(hashes: np.ndarray, near: list[tuple[int, int]], items: Items, threshold: float) -> dict[int, tuple[float, int, int]]:
    """Per leaked item its most similar window: similarity, first word and length.

    ``near`` holds the windows to try, as first word and length; they are moved into the text.
    """
    best: dict[int, tuple[float, int, int]] = {}
    windows = {(max(0, min(first, len(hashes) - n)), min(n, len(hashes))) for first, n in near}
    for first, n in sorted(windows):
        window = hashes[first : first + n]
        own = None
        for item in items.within(simhash(window)):
            own = own or weights(window, items.ngram)
            alike = similarity(own, items.weights[item])
            if alike >= threshold and alike > best.get(item, (0.0,))[0]:
                best[item] = (alike, first, n)
    return best


def _search(docs: DataFrame, items: Items, threshold: float) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(items)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = sent.value
        marks = {}
        for size, places in items.places.items():
            marks[size] = np.zeros(1 << 20, dtype=bool)
            marks[size][np.fromiter(places, np.uint64, len(places)) >> np.uint64(44)] = True
        for batch in batches:
            for part, texts in words.pieces(batch, "text"):
                hashes, at = words.word_hashes([t.translate(_PUNCTUATION) for t in texts])
                near: dict[int, list[tuple[int, int]]] = {}
                for size, places in items.places.items():
                    shingles = words.ngram_hashes(hashes, size)
                    hits = np.flatnonzero(marks[size][shingles >> np.uint64(44)])
                    for hit, shingle in zip(hits.tolist(), shingles[hits].tolist()):
                        for before, n in places.get(shingle, ()):
                            doc = int(np.searchsorted(at, hit, side="right")) - 1
                            near.setdefault(doc, []).append((hit - int(at[doc]) - before, n))
                ids, rows = part.column("doc_id"), []
                for doc, windows in near.items():
                    for item, (alike, first, n) in leaks(hashes[at[doc] : at[doc + 1]], windows, items, threshold).items():
                        rows.append((ids[doc].as_py(), items.ids[item], first, n, alike))
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("doc_id", "item_id", "first_word", "n_words", "similarity"), r)) for r in rows],
                    schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("similarity", pa.float64())]),
                )

    return docs.mapInArrow(work, _SCHEMA)


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    ngram: int = 5,
    threshold: float = 0.8,
    radius: int = 15,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """A row for each document and item it leaks: ``doc_id, item_id, first_word, n_words, similarity``.

    ``item_id`` is returned as text. The items are searched in blocks of about ``block_bytes`` of
    text, each sent to all executors, so a benchmark of any size can be used. Items without words
    match nothing, and items under ``ngram`` words match as a whole. Repeated items and documents
    give repeated rows.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text"))
    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / block_bytes))
    out = docs.sparkSession.createDataFrame([], _SCHEMA)
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()
        if rows:
            out = out.union(_search(columns, Items.of([tuple(r) for r in rows], ngram, radius), threshold))
    return out
