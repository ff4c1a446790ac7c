"""SentencePiece ids of whole texts, and texts of ids, for byte-pair vocabularies.

A byte-pair encoding is the one way to cut a text so that every two neighbouring pieces, encoded
together, stay those two pieces. So it can be found from any place in the text, given the piece that
ends there. That makes a scan in the max-plus semiring, where a step between fitting pieces costs
nothing and any other is impossible:

- A giant text is split into chunks. For each piece that may cross a chunk's start, its transfer
  matrix holds the pieces that may cross its end.
- The matrices are combined in order, which gives the pieces that do cross each cut.
- Each chunk is then traced back by itself.

Where no piece can cross, before a space and around line ends, all paths meet. Other texts are cut
there, and each word is encoded once per worker.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.llm import words
from stagecraft.llm.tables import written

SPACE = "▁"
_UNIT = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n+")
_CACHED = 400_000  # words, and pairs of pieces, that a worker remembers
_TOGETHER = 2 << 20  # bytes of text whose new words are encoded together
State = tuple[int, str]  # how far past a cut a piece ends, and the piece


class Vocabulary:
    """The pieces of a byte-pair model, and which may stand next to each other."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize("ﬁ  a ") != f"{SPACE}ﬁ{SPACE}{SPACE}a{SPACE}":
            raise ValueError(f"{path}: the model rewrites texts before it encodes them")
        size = range(model.vocab_size())
        special = {i for i in size if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.ids = {model.id_to_piece(i): i for i in size if i not in special}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            raise ValueError(f"{path}: pieces cross words")
        self.rank = {p: -model.get_score(i) for p, i in self.ids.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        self.reach: dict[str, int] = {}  # the length of the longest piece with these three last characters
        for p in self.ids:
            self.reach[p[-3:]] = max(len(p), self.reach.get(p[-3:], 0))
        text = {i: p.replace(SPACE, " ").encode() for p, i in self.ids.items()}
        text |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.text = [text.get(i, b"") for i in size]
        self._grown: dict[str, tuple[list, list]] = {}
        self._fit: dict[str, dict[str, bool]] = {}
        self._fits = 0

    def _sides(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """What stands at the piece's left and right end while it is merged, and the rank of each."""
        if piece not in self._grown:
            parts, left, right = list(piece), [(piece[0], 0.0)], [(piece[-1], 0.0)]
            while len(parts) > 1:
                found = min((self.rank.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if found[0] == float("inf"):
                    left = right = []  # merging never makes this piece
                    break
                i = found[1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                if i == 0:
                    left.append((parts[0], found[0]))
                if i == len(parts) - 1:
                    right.append((parts[-1], found[0]))
            self._grown[piece] = left, right
        return self._grown[piece]

    def fits(self, before: str, piece: str) -> bool:
        """Whether the two stay apart when they are encoded together; anything may follow nothing."""
        b = self._sides(piece)[0]
        if not before:
            return bool(b)
        a, i, j, never = self._sides(before)[1], 0, 0, float("inf")
        while a and b:
            across = self.rank.get(a[i][0] + b[j][0], never)
            grow_a = a[i + 1][1] if i + 1 < len(a) else never
            grow_b = b[j + 1][1] if j + 1 < len(b) else never
            if across < grow_a and across <= grow_b:
                return False
            if grow_a == grow_b == never:
                return True
            i, j = (i + 1, j) if grow_a <= grow_b else (i, j + 1)
        return False

    def paths(
        self, text: str, before: str = "", like: list[str | None] | None = None, begun: list[str | None] | None = None
    ) -> list[str | None]:
        """For each place, the last piece of the path that ends there after ``before``, if there is one.

        Paths that have met stay together, so from there on the places of ``like`` are taken. ``begun``
        has the first places, if they are known from another text that begins alike.
        """
        last = begun or [before]
        same, ids, known, reach = 0, self.ids, self._fit, self.reach
        if self._fits > _CACHED:
            known.clear()
            self._grown.clear()
            self._fits = 0
        for end in range(len(last), len(text) + 1):
            found = None
            most = reach.get(text[end - 3 if end > 3 else 0 : end], 2)
            for start in range(end - most if end > most else 0, end):
                piece = text[start:end]
                if (piece in ids or end - start == 1) and (left := last[start]) is not None:
                    fit = known.get(left)
                    if fit is None:
                        fit = known[left] = {}
                    if (ok := fit.get(piece)) is None:
                        ok = fit[piece] = self.fits(left, piece)
                        self._fits += 1
                    if ok:
                        found = piece
                        break
            last.append(found)
            if like is not None:
                same = same + 1 if found is not None and found == like[end] and len(found) <= same + 1 else 0
                if same > 2 * self.longest:
                    return last + like[end + 1 :]
        return last

    def traced(self, last: list[str | None], end: int) -> list[int]:
        """The ids of the path that ends at ``end``; characters without a piece become bytes."""
        out = []
        while end > 0:
            piece = last[end]
            out += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return out[::-1]

    def crossing(self, text: str, cut: int) -> list[State]:
        """The pieces that may cross or end at ``cut``."""
        found = [
            (end - cut, text[start:end])
            for start in range(max(0, cut - self.longest), cut)
            for end in range(cut, min(len(text), start + self.longest) + 1)
            if end - start == 1 or text[start:end] in self.ids
        ]
        return found if cut else [(0, "")]

    def transfer(self, text: str, cut: int, stop: int) -> dict[State, list[State]]:
        """For each piece that may cross ``cut``, those that may then cross ``stop``."""
        out, like = {}, {}
        for past, piece in self.crossing(text, cut):
            last = self.paths(text[cut + past :], piece, like.get(past))
            like.setdefault(past, last)
            ends = range(stop, min(len(text), stop + self.longest) + 1) if stop < len(text) else [stop]
            ways = []
            for end in ends:
                at = end - cut - past
                if at == 0:
                    ways.append((end - stop, piece))
                elif at > 0 and last[at] is not None and end - len(last[at]) < stop:
                    ways.append((end - stop, last[at]))
            if ways:
                out[past, piece] = ways
        return out

    def encoded(self, text: str) -> list[int]:
        return self.traced(self.paths(text), len(text))


def combined(a: dict[State, list[State]], b: dict[State, list[State]]) -> dict[State, list[State]]:
    """The transfer over two chunks; a sum of zeros is zero, so only possible steps are held."""
    return {s: ways for s, mids in a.items() if (ways := sorted({e for m in mids for e in b.get(m, ())}))}


def crossings(matrices: list[dict[State, list[State]]]) -> list[State]:
    """The piece that crosses each cut, from the text's start to its end."""
    ahead = [{(0, ""): [(0, "")]}]
    for m in matrices:
        ahead.append(combined(ahead[-1], m))
    path = [ahead[-1][0, ""][0]]
    for before, m in zip(reversed(ahead[:-1]), reversed(matrices)):
        path.append(next(s for s in before[0, ""] if path[-1] in m.get(s, ())))
    return path[::-1]


class Encoder:
    """A vocabulary with the words that were encoded so far.

    A word is remembered for long once it comes again soon. So words that are met once, which are most
    of the different ones, don't push out the frequent ones.
    """

    def __init__(self, vocabulary: Vocabulary, most: int = _CACHED):
        self.vocabulary, self.most = vocabulary, most
        self.known: dict[str, bytes] = {}
        self.new: dict[str, bytes] = {}

    def words(self, units: set[str]) -> dict[str, bytes]:
        """The ids of parts from :func:`_units` that aren't in ``known``, as 32-bit integers.

        They are taken in order, so that each goes on from the beginning that it shares with the last one.
        """
        again = {u: self.new.pop(u) for u in units if u in self.new}
        fresh, before, last = {}, "", [""]
        for unit in sorted(units - again.keys()):
            text, same = _unit_text(unit), 0
            for a, b in zip(before, text):
                if a != b:
                    break
                same += 1
            before, last = text, self.vocabulary.paths(text, begun=last[: same + 1])
            fresh[unit] = np.array(self.vocabulary.traced(last, len(text)), dtype="<i4").tobytes()
        if len(self.known) + len(again) > self.most * 3 // 4:
            self.known.clear()
        self.known |= again
        if len(self.new) + len(fresh) > self.most // 4:
            self.new.clear()
        self.new |= fresh
        return again | fresh

    def texts(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, word by word."""
        units = [_units(t) for t in texts]
        out = [list(map(self.known.get, u)) for u in units]
        found = self.words({u for held, ids in zip(units, out) for u, i in zip(held, ids) if i is None})
        return [b"".join([found[u] if i is None else i for u, i in zip(held, ids)]) for held, ids in zip(units, out)]


_held: dict[str, Encoder] = {}


def _encoder(key: str, sent) -> Encoder:
    """The worker's encoder, kept from task to task."""
    if key not in _held:
        _held[key] = Encoder(sent.value)
    return _held[key]


def _units(text: str) -> list[str]:
    """The text in parts that no piece crosses: words, each without the space before it, and line ends.

    A part that follows a line end keeps it. Texts with runs of spaces are cut more slowly; there a
    word that no space precedes is marked by a zero character.
    """
    if not text:
        return []
    parts = text.replace("\n", " \n")
    if "  " in parts or text[0] == " " or SPACE in parts or "\0" in parts:
        units = _UNIT.findall(SPACE + text.replace(" ", SPACE))
        return [u[1:] if u[0] == SPACE and u[:2] != f"{SPACE}\0" else f"\0{u}" for u in units]
    return parts.split(" ")


def _unit_text(unit: str) -> str:
    return unit[1:] if unit[:1] == "\0" else unit if unit[:1] == "\n" else SPACE + unit


def encoded(
    docs: DataFrame,
    model_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = 1 << 20,
) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, token_ids``, as the model's own library encodes.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR. Texts of more
    than ``chunk`` characters are encoded in chunks on many tasks. Null and empty texts have no ids.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = Vocabulary(path)
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path, sent)
        for batch in batches:
            for part, texts in words.pieces(batch, "text", _TOGETHER):
                ids = encoder.texts([t.decode() for t in texts])
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.record_batch(
                    {"doc_id": part.column("doc_id"), "n_tokens": pa.array(np.diff(ends)), "token_ids": pa.ListArray.from_arrays(pa.array(ends), values)}
                )

    small = columns.where(f"text is null or length(text) <= {chunk}").mapInArrow(encode, "doc_id long, n_tokens int, token_ids array<int>")
    giant = columns.where(f"length(text) > {chunk}")
    return small.union(_scanned(giant, sent, vocabulary.longest, chunk))


def _scanned(giant: DataFrame, sent, longest: int, chunk: int) -> DataFrame:
    """The ids of giant texts, each chunk encoded by itself."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "text"))):
                text = SPACE + text.replace(" ", SPACE)
                for k, at in enumerate(range(0, len(text), chunk)):
                    # With what may cross its ends.
                    low, high = max(0, at - longest), min(len(text), at + chunk + longest)
                    yield pa.RecordBatch.from_pylist(
                        [{"key": key, "doc_id": doc_id, "k": k, "cut": at - low, "stop": min(at + chunk, len(text)) - low, "text": text[low:high]}]
                    )

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                matrix = json.dumps(list(sent.value.transfer(r["text"], r["cut"], r["stop"]).items()))
                yield pa.record_batch({"key": pa.array([r["key"]], pa.int64()), "k": pa.array([r["k"]], pa.int64()), "matrix": pa.array([matrix])})

    def meet(table: pa.Table) -> pa.Table:
        rows = sorted(table.select(["key", "k", "matrix"]).to_pylist(), key=lambda r: r["k"])
        matrices = [{tuple(s): [tuple(e) for e in ways] for s, ways in json.loads(r["matrix"])} for r in rows]
        path = crossings(matrices)
        return pa.Table.from_pylist(
            [{"key": r["key"], "k": r["k"], "past": a[0], "piece": a[1], "end": b[0]} for r, a, b in zip(rows, path, path[1:])]
        )

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                first = r["cut"] + r["past"]
                text = r["text"][first : r["stop"] + r["end"]]
                ids = sent.value.traced(sent.value.paths(text, r["piece"]), len(text))
                yield pa.record_batch(
                    {"key": pa.array([r["key"]], pa.int64()), "doc_id": pa.array([r["doc_id"]], pa.int64()), "k": pa.array([r["k"]], pa.int64()), "ids": pa.array([ids], pa.list_(pa.int32()))}
                )

    keyed = giant.withColumn("key", F.monotonically_increasing_id())
    chunks = written(keyed.mapInArrow(cut, "key long, doc_id long, k long, cut long, stop long, text string"), "chunks").repartition("key", "k")
    matrices = chunks.mapInArrow(transfers, "key long, k long, matrix string")
    known = matrices.groupBy("key").applyInArrow(meet, "key long, k long, past long, piece string, end long")
    ids = chunks.join(known, ["key", "k"]).mapInArrow(trace, "key long, doc_id long, k long, ids array<int>")
    whole = ids.groupBy("key").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("k", "ids"))).alias("parts"))
    return whole.select("doc_id", F.flatten("parts.ids").alias("token_ids")).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids")


def decoded(tokens: DataFrame, model_path: str | None = None, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``tokens`` with the text of each row's ids in a new column; null ids give a null text."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    sent = tokens.sparkSession.sparkContext.broadcast(Vocabulary(path).text)

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        table, texts = pa.array(sent.value, pa.binary()), []
        for at in range(0, len(ids), 64):  # a few texts at a time, as the pieces of a whole batch take much memory
            ends = ids.slice(at, 64).offsets.to_numpy()
            found = table.take(ids.values.slice(ends[0], ends[-1] - ends[0]))
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends - ends[0]), found), b"")
            texts += [t.decode(errors="replace").removeprefix(" ") for t in joined.to_pylist()]
        return pa.array([t if ok else None for t, ok in zip(texts, ids.is_valid().to_pylist())], pa.string())

    return tokens.withColumn(text_col, text(tokens[ids_col]))
