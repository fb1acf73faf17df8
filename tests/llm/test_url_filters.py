from __future__ import annotations

import re

from playtrail.llm.url_filters import DEFAULT_RULES, RULES_SCHEMA, url_verdicts

URLS = [None, "", "no scheme.org/", "https://example.org", "https://EXAMPLE.org/", "http://a.example.org/es/x?y#z", "x://example.org/en/17",
        "https://example.org/en/2", "https://badexample.org/es/1", "ftp://com/fr/", "https://a.b.c.com/de/#x", "https://com.net/de/",
        "https://é.org/\n/x", "https://u@h.org:80/a", "https:///org/", "a://b.org?c://d.com/de/", "https://" + "a." * 3000 + "com/fr/" + "x" * 9000]


def judged(url: str | None, rules: list) -> tuple:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if c < "\x80" else c for c in found[1]), found[2]) if found else ("", "")
    fit = [(len(h + p), v == "block", h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fit)[2:] if fit else (None, "allow"))


def test_verdicts_match_a_loop_over_the_rules(spark):
    rules = DEFAULT_RULES + [("h.org", "", "block"), ("b.org", "", "allow"), ("c.com", "/de", "allow")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    got = {r[0]: tuple(r)[1:] for r in url_verdicts(pages, spark.createDataFrame(rules, RULES_SCHEMA)).collect()}
    assert got == {i: judged(u, rules) for i, u in enumerate(URLS * 2)}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "https://a.org/")], "page_id long, url string")
    none = spark.createDataFrame([], RULES_SCHEMA)
    assert [tuple(r) for r in url_verdicts(pages, none, "block").collect()] == [(1, "a.org", "/", None, "block")]
    assert url_verdicts(pages.limit(0), spark.createDataFrame(DEFAULT_RULES, RULES_SCHEMA)).count() == 0
