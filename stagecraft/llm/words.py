"""Words of many texts as 64-bit hashes, without a Python object for each word.

A word is a run of bytes other than ASCII white space (space, and tab to carriage return). Only
A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 8 << 20
_MULT = np.uint64(0xD6E8FEB86659FD93)
_LOW = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value with its bits spread over all places."""
    x = (x ^ (x >> np.uint64(32))) * _MULT
    x = (x ^ (x >> np.uint64(32))) * _MULT
    return x ^ (x >> np.uint64(32))


def as_bytes(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def pieces(batch: pa.RecordBatch, column: str, most: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batch in slices of at most ``most`` bytes of text, each with its texts; one longer text is a slice."""
    texts = [t or b"" for t in as_bytes(batch.column(column))]
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most:
            yield batch.slice(start, i - start), texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield batch.slice(start), texts[start:]


def spans(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each word; ``joined`` ends in white space."""
    space = _SPACE[np.frombuffer(joined, dtype=np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate(([0], edges))
    return edges[::2], edges[1::2] - edges[::2]


def _eights(joined: bytes) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray(shape=(len(joined) - 7,), dtype="<u8", buffer=joined, strides=(1,))


def span_hashes(joined: bytes, starts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A hash of each span's bytes; eight more bytes follow the last span."""
    eights = _eights(joined)
    hashes = length.astype(np.uint64)
    live, at, left = np.arange(len(starts)), starts, length
    while len(live):
        h = (hashes[live] ^ (eights[at] & _LOW[np.minimum(left, 8)])) * _MULT
        hashes[live] = h ^ (h >> np.uint64(32))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return mixed(hashes)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and where each text's words start (one more at the end)."""
    joined = b" ".join(texts).lower() + b" " * 8
    starts, length = spans(joined)
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    return span_hashes(joined, starts, length), np.searchsorted(starts, begins)


def with_text_value(docs: DataFrame, text_col: str, out_col: str, value: Callable[[bytes], float]) -> DataFrame:
    """``docs`` with ``value`` of each whole text in a new column; a null text counts as empty."""

    @F.arrow_udf("double")
    def values(texts: pa.Array) -> pa.Array:
        return pa.array([value(t or b"") for t in as_bytes(texts)], pa.float64())

    return docs.withColumn(out_col, values(docs[text_col]))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words; empty when there are fewer."""
    if len(words) < n:
        return words[:0]
    last = len(words) - n + 1
    out = words[:last]
    for k in range(1, n):
        out = mixed(out * np.uint64(3) + words[k : k + last])
    return out


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """The distinct ``n``-word shingles, sorted; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    found = np.sort(ngram_hashes(words, min(n, len(words))))
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def stem_hashes(text: bytes, size: int) -> np.ndarray:
    """A hash of the first ``size`` bytes, 8 at most, of each word that is longer than that."""
    joined = text.lower() + b" " * 8
    starts, length = spans(joined)
    return mixed((_eights(joined)[starts[length > size]] & _LOW[size]) + np.uint64(size))
