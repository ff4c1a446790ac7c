"""Repeated and nearly repeated lines across documents, found with DataFrame functions alone.

Cut a line into ``edits`` + 1 segments, and each of ``edits`` edits can touch only one of them. So two
lines within ``edits`` edits of each other share a segment, which has moved by a few characters at
most. Every distinct line is indexed under a few keys made from its segments. Pairs that share a key,
and have nearly the same letters, are checked by edit distance. That keeps only the few diagonals of
the distance matrix that can matter, as bits of a number, and moves them on by one character at a time.

Lines are told apart by two 64-bit hashes, and only these and the keys of all lines are shuffled. The
texts of lines that share a key are read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.llm.tables import written


def _bind(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def edit_distance(a: Column, b: Column, edits: int) -> Column:
    """The edit distance of two strings, or more than ``edits`` if it is more.

    Both have more than ``edits`` characters, and their lengths differ by no more than that. Bit t
    stands for the row t - ``edits`` below the main diagonal. ``up`` and ``down`` mark the rows where
    the distance rises or falls from the row above.
    """
    width = 2 * edits + 1
    full, top = (1 << width) - 1, 1 << (width - 1)

    def step(rows: Column, letter: Column, j: Column) -> Column:
        last = F.size(rows) - edits
        same = sum((F.when(F.get(rows, j + (t - edits)) == letter, 1 << t).otherwise(0) for t in range(width)), F.lit(0))
        # Past the last row of the lowest diagonal, the distance is followed along that row.
        along = F.when(j < last, 0).otherwise(F.call_function("shiftright", F.lit(top), j - last + 1))
        return F.struct(same.alias("same"), along.cast("int").alias("along"))

    def moved(s: Column, x: Column) -> Column:
        same, up, down = x["same"], s["up"], s["down"]
        free = (same.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(same).bitwiseOR(down).bitwiseAND(F.lit(full))

        def after(d: Column) -> Column:
            rise = down.bitwiseOR(F.bitwise_not(d.bitwiseOR(up))).bitwiseAND(F.lit(full))
            fall = d.bitwiseAND(up)
            shifted = F.shiftright(d, 1)
            far = F.when(x["along"] == 0, F.when(d.bitwiseAND(F.lit(top)) == 0, 1).otherwise(0)).otherwise(
                F.when(rise.bitwiseAND(x["along"]) != 0, 1).otherwise(0) - F.when(fall.bitwiseAND(x["along"]) != 0, 1).otherwise(0)
            )
            return F.struct(
                fall.bitwiseOR(F.bitwise_not(shifted.bitwiseOR(rise)).bitwiseAND(F.lit(full))).alias("up"),
                shifted.bitwiseAND(rise).alias("down"),
                (s["far"] + far).alias("far"),
            )

        return _bind(free, after)

    start = F.struct(
        F.lit(((1 << (edits + 1)) - 1) << edits).alias("up"), F.lit(0).alias("down"), F.lit(edits).alias("far")
    )

    def compared(rows: Column) -> Column:
        steps = F.transform(F.split(b, ""), lambda letter, j: step(rows, letter, j))
        return F.aggregate(steps, start, moved, lambda s: s["far"])

    return _bind(F.split(a, ""), compared)


def letter_counts(line: Column) -> Column:
    """How often each of 27 characters occurs, in two bits each.

    The bits are such that one more or one less changes one bit. So an edit changes two at most.
    """
    out = F.lit(0).cast("long")
    for i, letter in enumerate("abcdefghijklmnopqrstuvwxyz "):
        n = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))
        out = out.bitwiseOR(F.shiftleft(n.bitwiseXOR(F.shiftright(n, 1)).bitwiseAND(F.lit(3)).cast("long"), 2 * i))
    return out


def may_be_near(a: Column, b: Column, edits: int, segments: int = 8) -> Column:
    """Whether two strings can be within ``edits`` edits, told without going through their characters.

    An edit touches one segment of ``a`` at most. All others lie in ``b``, moved by ``edits`` at most.
    """
    size = F.floor(F.length(a) / segments).cast("int")
    kept = F.lit(0)
    for i in range(segments):
        around = F.substring(b, F.greatest(i * size + 1 - edits, F.lit(1)), size + 2 * edits)
        kept += F.contains(around, F.substring(a, i * size + 1, size)).cast("int")
    return kept >= segments - edits


def _equal_run(most: Column, equal) -> Column:
    """The largest n up to ``most`` for which the first n places are equal, found by halving.

    ``equal(n, more)`` tells it for the ``more`` places after the first n.
    """
    halves = F.array(*(F.lit(1 << bit) for bit in range(16, -1, -1)))
    return F.aggregate(halves, F.lit(0), lambda n, more: n + F.when((n + more <= most) & equal(n, more), more).otherwise(0))


def between_equal_ends(a: Column, b: Column, edits: int) -> Column:
    """Both strings, as ``a`` and ``b``, without their equal ends, which don't change the edit distance.

    More than ``edits`` characters of each stay.
    """
    room = F.least(F.length(a), F.length(b)) - edits - 1

    def end(text: Column, n: Column, more: Column) -> Column:
        return F.substring(text, F.length(text) - n - more + 1, more)

    def without(start: Column) -> Column:
        stop = _equal_run(room - start, lambda n, more: end(a, n, more) == end(b, n, more))
        return _bind(stop, lambda n: F.struct(*(F.substring(t, start + 1, F.length(t) - start - n).alias(c) for t, c in ((a, "a"), (b, "b")))))

    return _bind(_equal_run(room, lambda n, more: F.substring(a, n + 1, more) == F.substring(b, n + 1, more)), without)


def segment_keys(line: Column, edits: int) -> Column:
    """Keys of which any two lines within ``edits`` edits of each other share one.

    Both lines are cut at the same places, which depend on their length without its lowest bits. A line
    that may belong with lines of the next such length has the keys of both. Of the segments, one is
    whole with i edits before it and ``edits`` - i after it at most, if it is the i-th. So it has moved
    by the smaller of these numbers at most, counted from the nearer end of the line. Parts of it that
    start at each of the first places of the segment then meet at one place or another.
    """

    def rounded(length: Column) -> Column:
        low = F.greatest(F.length(F.bin(length)) - 4, F.lit(max(edits - 1, 0).bit_length()))
        return F.call_function("shiftleft", F.call_function("shiftright", length, low), low)

    def cut(length: Column) -> list[Column]:
        out = []
        for i in range(edits + 1):
            start, stop = (F.floor(length * n / (edits + 1)).cast("int") for n in (i, i + 1))
            moves = min(i, edits - i)
            first = start + 1 if i <= edits - i else F.length(line) - length + start + 1
            parts = (F.substring(line, first + move, stop - start - moves) for move in range(moves + 1))
            out += [F.xxhash64(F.lit(i), length, part) for part in parts]
        return out

    own, longer = rounded(F.length(line)), rounded(F.length(line) + edits)
    return F.when(own == longer, F.array(*cut(own))).otherwise(F.array(*cut(own), *cut(longer)))


def _among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``id`` is not in ``wanted``, so that a join shuffles fewer.

    The first 26 bits of each wanted id are marked in a table of at most 2**20 numbers of 64 bits.
    """
    group = F.shiftright("id", 44).alias("group")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("id", 38).bitwiseAND(F.lit(63)).cast("int"))
    marks = wanted.groupBy(group).agg(F.bit_or(mark).alias("marks"))
    return rows.withColumn("group", group).join(F.broadcast(marks), "group").where(F.col("marks").bitwiseAND(mark) != 0).drop("group", "marks")


def lines(docs: DataFrame, id_col: str, text_col: str, least_chars: int) -> DataFrame:
    """``(doc_id, doc_key, line_no, line)`` for the lines that are long enough; numbers start at 0."""
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("doc_key"),
        F.posexplode(F.split(F.col(text_col), "\n")).alias("line_no", "line"),
    )
    return rows.where(F.length("line") >= least_chars)


def repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    edits: int = 2,
    least_chars: int = 20,
) -> DataFrame:
    """A row for each line that has an equal or similar one before it.

    Returns ``doc_id, doc_key, line_no, first_doc_id, first_line_no, edits``; the last three tell
    the first such line and how far it is. Lines are ordered by ``doc_id`` and place, null ids first.
    Lines of fewer than ``least_chars`` characters never count. A repeated row is the same document.
    """
    if least_chars <= 2 * edits:
        raise ValueError("lines must be longer than twice the edits")
    ids = ["id", "twin"]
    rows = lines(docs, id_col, text_col, least_chars)
    rows = rows.withColumns({"id": F.xxhash64("line"), "twin": F.xxhash64(F.lit(1), "line")})
    at = F.struct("doc_id", "line_no", "doc_key")
    keyed = rows.withColumn("keys", segment_keys(F.col("line"), edits))
    distinct = keyed.groupBy(*ids).agg(F.min(at).alias("at"), F.count("*").alias("n"), F.first("keys").alias("keys"))
    distinct = written(distinct, "distinct")
    copied = distinct.where("n > 1").select(*ids, "at")

    held = distinct.select("id", F.explode("keys").alias("key")).withColumn("n", F.count("*").over(Window.partitionBy("key")))
    shared = written(held.where("n > 1").select("key", "id"), "shared")
    met = shared.select("id").distinct()
    texts = _among(rows, met).join(met, "id").groupBy(*ids, "line").agg(F.min(at).alias("at"))
    texts = written(texts.withColumns({"counts": letter_counts(F.col("line")), "chars": F.length("line")}), "lines")

    known = shared.join(texts.select("id", "counts", "chars"), "id")
    own, other = (known.select("key", *(F.col(x).alias(y) for x, y in (("id", c), ("counts", f"counts_{c}"), ("chars", f"chars_{c}")))) for c in "ab")
    alike = F.bit_count(F.col("counts_a").bitwiseXOR(F.col("counts_b"))) <= 2 * edits
    as_long = F.abs(F.col("chars_a") - F.col("chars_b")) <= edits
    pairs = own.join(other, (own["key"] == other["key"]) & (F.col("a") < F.col("b")) & as_long & alike)
    pairs = written(pairs.select("a", "b").distinct(), "pairs")

    a, b = (texts.select(F.col("id").alias(c), *(F.col(x).alias(f"{x}_{c}") for x in ("twin", "line", "at"))) for c in "ab")
    near = pairs.join(a, "a").join(b, "b").where(may_be_near(F.col("line_a"), F.col("line_b"), edits))
    near = near.withColumn("rest", between_equal_ends(F.col("line_a"), F.col("line_b"), edits))
    near = near.withColumn("edits", edit_distance(F.col("rest.a"), F.col("rest.b"), edits))
    later = lambda a, b: F.when(F.col("at_a") < F.col("at_b"), F.col(b)).otherwise(F.col(a))
    near = near.where(F.col("edits") <= edits).select(
        later("a", "b").alias("id"), later("twin_a", "twin_b").alias("twin"), F.struct(F.least("at_a", "at_b").alias("at"), "edits").alias("before")
    )
    near = near.groupBy(*ids).agg(F.min("before").alias("before"))

    found = written(near.join(copied, ids, "full"), "found")
    marked = _among(rows.drop("line"), found).join(found, ids)
    first = F.coalesce("before", F.struct(F.col("at"), F.lit(0).alias("edits")))
    return marked.where(F.col("before").isNotNull() | ~at.eqNullSafe(F.col("at"))).select(
        "doc_id", "doc_key", "line_no", first["at"]["doc_id"].alias("first_doc_id"), first["at"]["line_no"].alias("first_line_no"), first["edits"].alias("edits")
    )


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 2, least_chars: int = 20
) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, and without documents that had no others.

    Other columns stay as they are.
    """
    found = repeated_lines(docs, id_col, text_col, edits, least_chars)
    cuts = found.select("doc_key", "line_no").distinct().groupBy("doc_key").agg(F.array_sort(F.collect_list("line_no")).alias("cut"))
    cuts = cuts.select("doc_key", F.concat(F.array(F.lit(-1)), "cut").alias("cut"))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64(id_col, text_col).alias("doc_key"))
    held = F.split(F.col("doc")[text_col], "\n")
    after = F.transform("cut", lambda c, i: F.slice(held, c + 2, F.coalesce(F.get("cut", i + 1), F.size(held)) - c - 1))
    rest = F.when(F.col("cut").isNotNull(), F.array_join(F.flatten(after), "\n"))
    kept = whole.join(cuts, "doc_key", "left").withColumn("rest", rest).where("cut is null or trim(rest) <> ''")
    text = F.coalesce("rest", F.col("doc")[text_col])
    return kept.select(*((text if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns))
