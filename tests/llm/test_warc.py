"""Archives read back as written, and damaged ones refused; the pages are made up."""

import base64
import hashlib

import pytest
import zstandard

from stagecraft.llm import warc

SCHEMA = "page_id long, url string, html string, first long"


def test_round_trip(spark, scratch_dir):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é\r\n\r\nx", "x" * 300_000, "<p>a</p>", "b"]
    rows = [(10 - i, f"http://h/{i}", h, 0) for i, h in enumerate(html)] + [(None, "http://h/ a\r\nB: c", "<p>a</p>", 0), (50, None, "b", 0)]
    path = f"{scratch_dir}/archives"
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(rows)
    first = {}
    for i, _, h, _ in rows:
        if i is not None:
            first[h or ""] = min(i, first.get(h or "", i))
    for i, url, h, _ in rows:
        data, r = (h or "").encode(), got[i]
        assert r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        lead = first[h or ""]
        assert (r.record_type, r.refers_to) == (("response", None) if i == lead else ("revisit", lead))
        assert r.payload == (data if i == lead else None)
    assert got[10].url == "http://h/0" and got[None].url == "http://h/%20a%0D%0AB:%20c"


def test_small_payloads_stay_responses(spark, scratch_dir):
    rows = [(1, "u", "ab", 0), (2, "u", "ab", 0), (3, "u", "abc", 0), (4, "u", "abc", 0)]
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/a", least_bytes=3)
    got = {r.page_id: r.refers_to for r in warc.read_archives(spark, f"{scratch_dir}/a").collect()}
    assert got == {1: None, 2: None, 3: None, 4: 3}


def test_empty_table(spark, scratch_dir):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/a")
    assert warc.read_archives(spark, f"{scratch_dir}/a").count() == 0


def test_records_walk_foreign_frames():
    made = [b"", b"a" * 400_000, bytes(range(256)) * 3]
    for checksum in (True, False):
        for size in (True, False):
            writer = zstandard.ZstdCompressor(write_checksum=checksum, write_content_size=True)
            archive = b"".join(writer.compress(m) + b"\x50\x2a\x4d\x18\x03\x00\x00\x00abc" * size for m in made)
            assert list(warc.records(archive)) == made


def test_damage_is_refused():
    good = warc.record(1, "http://h/", b"hello", None)
    assert warc.parsed(good)["payload"] == b"hello"
    for bad in (good[:-1], good.replace(b"hello", b"hellO"), good.replace(b"WARC-Date", b"Date"), b"x" + good, b"", good.replace(b"hello", b"hello!")):
        with pytest.raises(warc.WarcError):
            warc.parsed(bad)
    frame = zstandard.ZstdCompressor().compress(good)
    for bad in (frame[:-1], frame + b"abc", b"12345678" + frame):
        with pytest.raises(warc.WarcError):
            list(warc.records(bad))
