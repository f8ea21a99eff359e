"""URL rules against one regular expression per rule."""

import random
import re

from detframe.llm.url_filter import GlobAutomaton, judge_urls

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "org/**.exe"), ("allow", "com/*/keep/")]


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url is not None and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = []
    for verdict, rule in RULES:
        parts = re.split(r"(\*\*|\*)", rule)
        pattern = "".join({"**": r"[\s\S]*", "*": "[^/]*"}.get(part, re.escape(part)) for part in parts)
        if re.match(rf"([^/]*\.)?{pattern}", f"{host}{path}"):
            fitting.append((len(rule), rule, verdict))
    return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


def test_verdicts_equal_plain_rules(spark):
    draw = random.Random(5)
    parts = ["example.org", "org", "com", "a.com", "EXAMPLE.org", "/", "/es/", "/en/1", "/x/keep/", ".exe", "?q=/es/", "#", ".", "é", "\n"]
    urls = ["http" * draw.randrange(2) + "://" + "".join(draw.choices(parts, k=draw.randrange(6))) for _ in range(2000)]
    urls += [None, "", "example.org/es/", "http://example.org/es/", "http://example.org/es/", "http://a.org/" + "x/" * 100_000 + "y.exe"]
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate(urls)], "page_id long, url string, rule string")
    found = judge_urls(pages, RULES).collect()
    assert len(found) == len(urls)
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in sorted(found, key=lambda r: r["page_id"])] == [
        plain_verdict(url) for url in urls]
    assert judge_urls(pages.limit(0), RULES).collect() == []
    assert {r["verdict"] for r in judge_urls(pages, [], default="block").collect()} == {"block"}


def test_rules_longer_than_a_word_of_bits():
    globs = ["a" * 200 + "*", "*" + "b" * 70, "**c"] + [f"{n}-*x" for n in range(100)]
    texts = ["a" * 200 + "z", "a" * 199, "q" + "b" * 70, "b" * 69, "a/c", "57-yyx", "57-y/x", ""]
    assert GlobAutomaton(globs).first_matches([text.encode() for text in texts]).tolist() == [0, -1, 1, -1, 2, 60, -1, -1]
