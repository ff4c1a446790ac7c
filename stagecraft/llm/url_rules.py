"""Block and allow rules for URLs, looked up in a sorted array of digests.

A rule is a host and the start of a path, such as ``example.net/en/``. It fits the host and all its
subdomains where the URL's path starts with the rule's. The longest rule that fits decides; URLs
that none fits are allowed.

The rules' 64-bit digests lie in one sorted array in a file that every executor maps into memory,
so its Python workers share one copy. Digests may collide, so a hit is confirmed on the rule's text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.llm import words
from stagecraft.llm.tables import new_path

ALLOW, BLOCK = "allow", "block"
_END = re.compile(rb"[/?#]")
_PATH_END = re.compile(rb"[?#]")


def parts(url: bytes | None) -> tuple[bytes, bytes]:
    """Host, with A-Z lower-cased, and path; both empty without ``://``."""
    _, mark, rest = (url or b"").partition(b"://")
    if not mark:
        return b"", b""
    end = _END.search(rest)
    host = rest[: end.start()] if end else rest
    return host.lower(), _PATH_END.split(rest[len(host) :], maxsplit=1)[0]


class RuleFile:
    """Sorted digests, and for each the rule's text and verdict, mapped from one file."""

    def __init__(self, path: str):
        n = int(np.fromfile(path, "<i8", 1)[0])
        at = np.memmap(path, "<i8", mode="r", offset=8 + 8 * n, shape=(n + 1,)) if n else np.zeros(1, "<i8")
        self.keys = np.memmap(path, "<u8", mode="r", offset=8, shape=(n,)) if n else np.zeros(0, "<u8")
        self.ends, self.texts = at, np.memmap(path, "u1", mode="r", offset=16 + 16 * n) if n else b""
        self.path_sizes = sorted({len(self.rule(i)[0]) - self.rule(i)[0].index(b"/") for i in range(n)})

    @staticmethod
    def packed(rules: dict[str, str]) -> bytes:
        """The file's bytes: count, digests, where each text ends, and the texts, verdict first."""
        rows = sorted((xxhash.xxh3_64_intdigest(r.encode()), f"{v[0]}{r}".encode()) for r, v in rules.items())
        ends = np.cumsum([0, *(len(t) for _, t in rows)]).astype("<i8")
        keys = np.array([k for k, _ in rows], dtype="<u8")
        return np.array([len(rows)], "<i8").tobytes() + keys.tobytes() + ends.tobytes() + b"".join(t for _, t in rows)

    def rule(self, i: int) -> tuple[bytes, str]:
        text = bytes(self.texts[self.ends[i] : self.ends[i + 1]])
        return text[1:], BLOCK if text[:1] == b"b" else ALLOW

    def judge(self, urls: list[tuple[bytes, bytes]]) -> list[tuple[str | None, str]]:
        """Rule and verdict for each host and path."""
        tried, owner = [], []
        for i, (host, path) in enumerate(urls):
            labels = host.split(b".")
            for k in range(len(labels)):
                domain = b".".join(labels[k:])
                tried += [domain + path[:n] for n in self.path_sizes if n <= len(path)]
            owner += [i] * (len(tried) - len(owner))
        keys = np.fromiter(map(xxhash.xxh3_64_intdigest, tried), np.uint64, len(tried))
        first, last = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        out: list[tuple[str | None, str]] = [(None, ALLOW)] * len(urls)
        for t in np.flatnonzero(first < last).tolist():
            for at in range(int(first[t]), int(last[t])):
                text, verdict = self.rule(at)
                held = out[owner[t]][0]
                if text == tried[t] and (held is None or len(text) > len(held.encode())):
                    out[owner[t]] = (text.decode(), verdict)
        return out


def _shared(spark: SparkSession, content: bytes) -> str:
    """Put a small file where all executors get it; its name for ``SparkFiles``."""
    name = f"rules-{hashlib.sha1(content).hexdigest()}.bin"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{new_path(spark, 'rules')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    if not any(f.endswith(name) for f in spark.sparkContext.listFiles):
        spark.sparkContext.addFile(path.toString())
    return name


def judged(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row.

    ``rules`` maps ``host/path`` to ``"block"`` or ``"allow"``; each has a slash after its host. Of
    two rules of equal length that fit, that with more of the host decides. A null URL, or one
    without ``://``, has an empty host and path, and is allowed.
    """
    if bad := [r for r, v in rules.items() if "/" not in r or v not in (ALLOW, BLOCK)]:
        raise ValueError(f"not a rule: {bad}")
    name = _shared(pages.sparkSession, RuleFile.packed(rules))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = RuleFile(SparkFiles.get(name))
        for batch in batches:
            urls = [parts(u) for u in words.as_bytes(batch.column("url"))]
            found = held.judge(urls)
            yield pa.record_batch(
                {
                    "page_id": batch.column("page_id"),
                    "host": pa.array([h for h, _ in urls], pa.binary()).cast(pa.string()),
                    "path": pa.array([p for _, p in urls], pa.binary()).cast(pa.string()),
                    "rule": pa.array([r for r, _ in found], pa.string()),
                    "verdict": pa.array([v for _, v in found], pa.string()),
                }
            )

    columns = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"))
    return columns.mapInArrow(work, "page_id long, host string, path string, rule string, verdict string")
