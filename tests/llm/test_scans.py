"""Secrets, licences, urls, fingerprints and chat windows. Credentials and chat turns are made up for the tests."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from roadwatch.llm.chat_windows import format_windows, read_back
from roadwatch.llm.fingerprint import compare_stored, compare_versions, differences
from roadwatch.llm.license_scan import scan_licenses
from roadwatch.llm.license_texts import HEADERS, SHORT_TEXTS, long_texts
from roadwatch.llm.secret_scan import MASK, mask_secrets, secret_findings
from roadwatch.llm.url_filter import UrlRule, judge_urls

OPAQUE = "Zx9" * 10


def test_secret_places_and_owners(spark):
    rows = [(1, "é🎉 Password = 'abc123' AKIA" + "B7" * 10, "a"), (2, "password=token: abcdefgh", "b"), (3, None, "b"), (4, "", None),
            (5, f"x {OPAQUE}", "a"), (6, "copied " + OPAQUE[::-1], "a"), (7, OPAQUE[::-1], "b"), (8, "0123456789abcdef" * 2, "c"), (8, "0123456789abcdef" * 2, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [(r.doc_id, [(f.kind, f.start, f.end, f.live) for f in r.findings])
           for r in secret_findings(spark, docs, F.col("source"), F.col("source")).orderBy("doc_id").collect()]
    assert got == [(1, [("assign", 3, 21, True), ("access", 23, 47, True)]), (2, []), (3, []), (4, []), (5, [("opaque", 2, 32, True)]),
                   (6, [("opaque", 7, 37, True)]), (7, [("opaque", 0, 30, True)]), (8, [("hex", 0, 32, True)]), (8, [("hex", 0, 32, True)])]


def test_secrets_are_masked(spark, corpus):
    docs = corpus([(1, "a token=0123456789 b"), (None, "secret: 'qwertyu'"), (3, None), (4, "plain")])
    got = [(r.doc_id, r.text, r.n_chars) for r in mask_secrets(spark, docs).collect()]
    assert sorted(got, key=str) == sorted([(1, f"a {MASK} b", 12), (None, f"{MASK}'", 9), (3, None, 0), (4, "plain", 5)], key=str)
    assert mask_secrets(spark, docs).columns == docs.columns


def test_opaque_tokens_are_masked_unless_many_owners_have_them(spark):
    rows = [(i, OPAQUE, f"site{i}") for i in range(2)] + [(i, OPAQUE[::-1], f"site{i}") for i in range(2, 14)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lang", F.lit("en")).withColumn("n_chars", F.lit(30).cast("long"))
    found = {r.doc_id: [(f.owners, f.live) for f in r.findings] for r in secret_findings(spark, docs, F.col("source"), F.col("source")).collect()}
    assert found == {i: [(2, True)] if i < 2 else [(12, False)] for i in range(14)}
    assert {r.doc_id: r.text for r in mask_secrets(spark, docs).collect()} == {i: MASK if i < 2 else OPAQUE[::-1] for i in range(14)}


def plain_findings(text):
    """(start, end, kind) of all secrets, from Python's own patterns."""
    assign = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    found = [(m.start(), m.end(), "assign") for m in re.finditer(f"(?i:{assign})([A-Za-z0-9+/_.=-]+)", text) if len(m[1]) >= 6]
    found += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]{24,}", text)]
    opaque = [(m.start(), m.end(), "opaque") for m in re.finditer("[A-Za-z0-9_+/-]+", text)
              if len(m[0]) >= 24 and all(re.search(part, m[0]) for part in ("[A-Z]", "[a-z]", "[0-9]"))]
    return sorted(found + [o for o in opaque if not any(a < o[1] and o[0] < b for a, b, _ in found)],
                  key=lambda f: (f[0], ["assign", "access", "hex", "opaque"].index(f[2])))


def test_many_secrets_equal_plain_python(spark, corpus):
    # Made-up credentials among other words, some of them overlapping.
    rng = random.Random(2)
    parts = [lambda: "key" + "".join(rng.choices("abcXYZ019_", k=30)), lambda: "".join(rng.choices("0123456789abcdef", k=rng.choice([20, 24, 40]))),
             lambda: "AKIA" + "".join(rng.choices("ABC123", k=rng.choice([9, 16, 30]))), lambda: "Token = '" + "".join(rng.choices("abc/.12", k=rng.choice([4, 9]))),
             lambda: "api_key:AKIA" + "Q7" * 9 + "abcdef0123456789" * 2, lambda: "é🎉 word", lambda: "secret: password=", lambda: ""]
    rows = [(i, rng.choice([" ", "", "\n", "🎉"]).join(rng.choice(parts)() for _ in range(n))) for i, n in enumerate([0, 1, 2, 5, 9, 30, 30, 100, 100, 4000])]
    docs = corpus(rows)
    got = {r.doc_id: [(f.start, f.end, f.kind) for f in r.findings] for r in secret_findings(spark, docs, F.col("source"), F.col("source")).collect()}
    expected = {i: plain_findings(text) for i, text in rows}
    assert got == expected and len(expected[9]) > 1000
    for r in mask_secrets(spark, docs).collect():
        at, out = 0, ""
        for start, end, _ in expected[r.doc_id]:
            if start >= at:
                out += rows[r.doc_id][1][at:start] + MASK
            at = max(at, end)
        assert (r.text, r.n_chars) == ((out + rows[r.doc_id][1][at:]), len(out + rows[r.doc_id][1][at:]))


def test_secrets_of_an_empty_table(spark, corpus):
    assert secret_findings(spark, corpus([]), F.col("source"), F.col("source")).count() == mask_secrets(spark, corpus([])).count() == 0


def test_licenses(spark, corpus):
    filler = "word " * 37
    rows = [(1, filler + "LICENSED under the Apache-License; version 2.0 " + filler), (2, "licensed under the sun"), (3, None), (4, ""),
            (5, filler + "This work is licensed under the GNU General Public License, version 3. All rights reserved"), (5, "All rights reserved.")]
    got = sorted((r.doc_id, ",".join(x.name for x in r.licenses)) for r in scan_licenses(spark, corpus(rows)).collect())
    assert got == [(1, "apache-2.0"), (2, ""), (3, ""), (4, ""), (5, "gpl-3.0,proprietary"), (5, "proprietary")]


def test_full_licence_texts_headers_and_tags(spark, corpus):
    texts = [*SHORT_TEXTS, *long_texts(), *HEADERS, ("mit", "# SPDX-License-Identifier: MIT"), ("gpl-2.0", "// SPDX-License-Identifier: GPL-2.0-or-later")]
    rows = [(i, "some words before it " * 9 + text + " and some after" * 9) for i, (_, text) in enumerate(texts)]
    rows.append((-1, "All rights reserved. This program is licensed under the GNU General Public License, version 3."))
    got = {r.doc_id: [x.name for x in r.licenses] for r in scan_licenses(spark, corpus(rows)).collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(texts)} | {-1: ["gpl-3.0", "proprietary"]}


def test_long_licences_are_known_from_any_long_passage(spark, corpus):
    passages = [(name, " ".join(text.split()[at:at + 250])) for name, text in long_texts() for at in (0, len(text.split()) // 2, len(text.split()) - 250)]
    got = {r.doc_id: [x.name for x in r.licenses] for r in scan_licenses(spark, corpus([(i, text) for i, (_, text) in enumerate(passages)])).collect()}
    assert all(name in got[i] for i, (name, _) in enumerate(passages))
    # Only licences that share the passage's wording may be listed beside it.
    family = {"gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0"}
    assert all(got[i] == [name] or {name, *got[i]} <= family for i, (name, _) in enumerate(passages))
    assert scan_licenses(spark, corpus([])).count() == 0


def test_url_rules(spark):
    rows = [(1, "http://a.EXAMPLE.net/en/x?q"), (2, "https://example.net/english"), (3, "http://example.com/de/"), (4, "x://org/fr/#a"), (5, None), (6, "no-scheme.net/"),
            (7, "http://net"), (8, "http://b.free-bets.example.com/"), (9, "http://notexample.com/de/"), (9, "http://notexample.com/de/"), (10, "http://q.com/track/pixel.gif")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    extra = [UrlRule("block", "*free-bets*"), UrlRule("block", "*/track/*.gif")]
    got = [(r.page_id, r.host, r.rule, r.verdict) for r in judge_urls(pages, pattern_rules=extra).orderBy("page_id").collect()]
    assert got == [(1, "a.example.net", "example.net/en/", "allow"), (2, "example.net", "net/", "block"), (3, "example.com", "example.com/de/", "block"),
                   (4, "org", "org/fr/", "allow"), (5, "", None, "allow"), (6, "", None, "allow"), (7, "net", None, "allow"), (8, "b.free-bets.example.com", None, "block"),
                   (9, "notexample.com", None, "allow"), (9, "notexample.com", None, "allow"), (10, "q.com", None, "block")]


def test_site_rules_equal_plain_python(spark):
    site = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    rng = random.Random(7)
    urls = [None, "", "://", "http://", "net/", "a://b://net/"] + ["".join(rng.choices(
        ["http://", "://", "example.", "Example.", "x.", "net", "NET", "com", "org", "/", "/en/", "/de/", "/fr/", "?", "#", "é", "."], k=rng.randint(1, 7))) for _ in range(3000)]
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(urls)], "page_id long, url string")
    for r in judge_urls(pages, pattern_rules=[]).collect():
        host = path = ""
        if "://" in (urls[r.page_id] or ""):
            rest = urls[r.page_id].split("://", 1)[1]
            host = re.match("[^/?#]*", rest)[0]
            path = re.match("[^?#]*", rest[len(host):])[0]
            host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fitting = [rule for rule in site for name, start in [rule.split("/", 1)]
                   if (host == name or host.endswith("." + name)) and path.startswith("/" + start)]
        rule = max(fitting, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.page_id]
        assert r.verdict == site.get(rule, "allow")
    assert judge_urls(pages.limit(0)).count() == 0


def test_unwanted_sites_are_known_by_their_words(spark):
    blocked = ["http://royal-casino.io", "https://www.BestBets.bets.uk/a", "http://mycasino777.com/", "http://cheap-pills.example.com/x", "https://free.porn/", "http://ads.site.com/",
               "http://site.com/img/Pixel.gif?u=1", "http://site.com/AdServer/1", "http://stats.doubleclick.net", "http://m.adult-x.example.com/", "http://spam-farm.example.com/"]
    allowed = ["http://adult-education.org.uk/", "http://alphabet.com/bet", "http://roads.com/loads", "http://www.essex.uk/", "http://anti-spam.io/", "http://socialism.org/",
               "http://pixel.com/gif", "http://site.com/casinos-history", "http://govern.ad/", "http://oilspills.org/", "http://tracker.debian.org/"]
    pages = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id long, url string")
    got = {(blocked + allowed)[r.page_id]: r.verdict for r in judge_urls(pages, site_rules=[]).collect()}
    assert got == dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")


def test_differences_are_recovered():
    rng = np.random.default_rng(1)
    pool = np.unique(rng.integers(0, 1 << 63, 5000, dtype=np.uint64))
    cases = [(0, 0, 0), (0, 1, 0), (40, 0, 0), (300, 5, 7), (2000, 900, 1200), (0, 700, 700)]
    a = [np.concatenate((pool[:c], pool[2000:2000 + x])) for c, x, _ in cases]
    b = [np.concatenate((pool[:c], pool[3500:3500 + y])) for c, _, y in cases]
    for x, y, (only_x, only_y) in zip(a, b, differences(a, b), strict=True):
        assert sorted(only_x) == sorted(set(x.tolist()) - set(y.tolist())) and sorted(only_y) == sorted(set(y.tolist()) - set(x.tolist()))


def plain_likeness(a, b):
    """Share of common passages, cut byte by byte."""
    sets = []
    for text in (a, b):
        passages = set()
        for line in (text or "").encode().splitlines(keepends=True):
            start = 0
            for at in range(8, len(line)):
                if int.from_bytes(line[at - 8:at], "little") * 0x9E3779B97F4A7C15 % 2**64 < 2**59:
                    passages.add(line[start:at])
                    start = at
            passages.add(line[start:])
        sets.append(passages)
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1]) if sets[0] | sets[1] else 1.0


def test_likeness_equals_plain_python_and_survives_insertions(spark):
    rng = random.Random(9)
    line = " ".join("".join(rng.choices("abcdeéö", k=rng.randint(1, 9))) for _ in range(550))
    pairs = [(line, "x" + line), (line, line[:1500] + line[1600:]), ("a\nb\n" + line, line), (line, None), ("", ""), ("a" * 999, "a" * 998 + "b"),
             ("short", "short\n"), (line[:40], line[:41])]
    docs = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "doc_id long, text string, other string")
    got = compare_versions(docs, "text", {"other": True})
    likeness = {r.doc_id: r.other_likeness for r in got.collect()}
    assert all(abs(likeness[i] - plain_likeness(*pair)) < 1e-9 for i, pair in enumerate(pairs))
    assert likeness[0] > 0.9 and likeness[1] > 0.85
    # Stored fingerprints tell the same as the texts, unless they differ too much.
    stored = {r.doc_id: r for r in compare_stored(got, "text_fingerprint", "other_fingerprint").collect()}
    assert (stored[0].n_only_first, stored[0].n_only_second) in {(1, 1), (1, 2), (2, 1), (2, 2)}
    assert (stored[4].n_only_first, stored[4].n_only_second) == (0, 0) and stored[3].n_only_first is None
    assert compare_versions(docs.limit(0), "text", {"other": True}).count() == 0


def test_fingerprint_likeness(spark):
    text = "\n".join(f"line number {i} of this text" for i in range(50))
    rows = [(1, text, text), (2, text, text[:700] + "other"), (3, text, None), (4, None, ""), (5, "a", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string")
    got = {r.doc_id: r for r in compare_versions(docs, "text", {"other": True}).collect()}
    assert [got[i].other_likeness for i in (1, 3, 4, 5)] == [1, 0, 1, 0] and 0.3 < got[2].other_likeness < 0.7
    assert got[1].text_fingerprint == got[2].text_fingerprint == got[1].other_fingerprint != got[2].other_fingerprint


def test_chat_windows_are_full_and_never_too_long(spark):
    # Made-up turns in scripts where a character may take several tokens.
    rng = random.Random(5)
    rows = [(c, i, ("user", "assistant")[i % 2], rng.choice(["日", "é", "a", "<"]) * rng.randint(0, 60)) for c in range(4) for i in range(60)]
    rows.append((9, 0, "user", "日" * 500))
    windows = format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 400, 100)
    sizes = {}
    for r in windows.collect():
        turns = [len(part.encode()) + len("<|end|>\n") for part in r.text.split("<|end|>\n")[:-1]]
        sizes[r.conv_id, r.window] = turns[r.n_repeated:]
        assert sum(turns[:r.n_repeated]) <= 100 and (sum(turns[r.n_repeated:]) <= 400 or len(turns) == r.n_repeated + 1)
    for (conv, window), turns in sizes.items():
        if (conv, window + 1) in sizes:  # the next turn would not have fitted
            assert sum(turns) + sizes[conv, window + 1][0] > 400
    assert sum(map(len, sizes.values())) == len(rows)
    assert format_windows(windows.sparkSession.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_chat_windows_read_back(spark):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()
    turns = [("system", "be &amp; brief")] + [(("user", "assistant")[i % 2], f"<|end|>\n{i} [INST] " + "é" * (i * 13 % 90)) for i in range(40)]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)] + [(2, 0, None, None), (2, 0, "assistant", ""), (3, None, "a\nb", "x"), (3, 5, "assistant", "y" * 900)]
    windows = format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 400, 320)
    assert windows.where("conv_id = 1 AND window > 0 AND NOT startswith(text, '<|system|>')").count() == 0
    assert windows.where("conv_id = 1 AND n_repeated > 1").count() > 5
    got = {r.conv_id: r for r in read_back(windows).collect()}
    targets = "".join(text for role, text in turns if role == "assistant")
    assert (got[1].n_turns, got[1].turns_sha256) == (41, sha("".join(f"{r}\n{t}\n" for r, t in turns)))
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(targets), sha(targets))
    assert got[2].turns_sha256 == sha("\n\nassistant\n\n") and got[3].turns_sha256 == sha("a\nb\nx\nassistant\n" + "y" * 900 + "\n")
