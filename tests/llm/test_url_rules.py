"""URL verdicts against a direct reading of the rules, on made-up URLs."""

import itertools

import numpy as np
import pytest
import xxhash

from stagecraft.llm import url_rules

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow", "a.b/": "allow", "b/x/": "block"}


def expected(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
    host = "".join(c.lower() if c < "\x7f" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fit = [
        (len(r), len(h), r, v)
        for r, v in RULES.items()
        for h, p in [(r[: r.index("/")], r[r.index("/") :])]
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    _, _, rule, verdict = max(fit, default=(0, 0, None, "allow"))
    return host, path, rule, verdict


def test_verdicts(spark):
    hosts = ["Example.NET", "x.example.net", "notexample.net", "example.com", "net", "a.org", "a.b", "example.net:80", "É.net", "", "u@x.net", ".net", "x..net"]
    tails = ["", "/", "/en", "/en/", "/en/a/b.html?q=/de/", "/de/1#x", "?a=/", "#/en/", "/fr/x?://y", "/x/y"]
    urls = [f"http://{h}{t}" for h, t in itertools.product(hosts, tails)] + [None, "", "example.net/en/", "://", "a://b://c/d", "https://x.net/" + "a" * 70000]
    df = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judged(df, RULES).collect()}
    assert got == {i: expected(u) for i, u in enumerate(urls)}
    assert url_rules.judged(df.limit(0), RULES).count() == 0
    assert {r.verdict for r in url_rules.judged(df, {}).collect()} == {"allow"}


def test_digest_collisions_are_confirmed_on_the_text(tmp_path, monkeypatch):
    monkeypatch.setattr(xxhash, "xxh3_64_intdigest", lambda text: len(text))
    (tmp_path / "rules").write_bytes(url_rules.RuleFile.packed({"aa.net/": "block", "bb.net/": "allow"}))
    held = url_rules.RuleFile(str(tmp_path / "rules"))
    assert held.judge([(b"bb.net", b"/"), (b"cc.net", b"/"), (b"aa.net", b"/x")]) == [("bb.net/", "allow"), (None, "allow"), ("aa.net/", "block")]
    assert isinstance(held.keys, np.memmap)


def test_bad_rules_are_refused(spark):
    with pytest.raises(ValueError):
        url_rules.judged(spark.createDataFrame([], "page_id long, url string"), {"net": "block"})
