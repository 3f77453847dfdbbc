"""Address rules against regular expressions, one rule and one address at a time."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm.text import text_bytes
from shelfrank.llm.url_filter import automaton, filter_rules, judge, matches

SITES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def plain(glob: str, any_case: bool) -> re.Pattern:
    parts = re.findall(r"\*+|\?|\[.+?\]|.", glob, re.S)
    known = {"*": "[^/?]*", "?": "[^/?]"}
    text = "".join(known.get(p) or (".*" if p[0] == "*" else p.replace("[!", "[^") if len(p) > 1 else re.escape(p)) for p in parts)
    return re.compile(text, re.S | (re.I | re.A if any_case else 0))


def test_automaton_equals_regular_expressions():
    chance = random.Random(7)
    pieces = ["a", "b", "/", "?", "é", ".", "B"]
    globs = {"".join(chance.choices(["a", "b", "/", "?", "*", "**", "é", ".", "[ab]", "[!a/]"], k=chance.randint(1, 40))) for _ in range(150)}
    rules = tuple((g, n % 2 == 0) for n, g in enumerate(sorted(globs - {g for g in globs if "***" in g})))
    texts = ["".join(chance.choices(pieces, k=chance.randint(0, 12))) for _ in range(3000)]
    texts += [g.replace("**", "ab/").replace("*", "b").replace("[ab]", "a").replace("[!a/]", "b").replace("?", "é") for g, _ in rules]
    data, edges = text_bytes(pa.array(texts))
    found = matches(automaton(rules), data, edges[:-1], np.diff(edges))
    expected = [[bool(plain(*r).fullmatch(t)) for r in rules] for t in texts]
    assert found.tolist() == expected and found.sum() > 300


def test_judge(spark):
    rows = [
        (1, "http://WWW.Example.com/en/a?x#y"), (2, "https://example.com/en/"), (3, "https://a.example.com/fr"), (4, "http://badexample.net/es/1"),
        (5, "http://com"), (6, None), (7, ""), (8, "no address"), (9, "http://a.org/?x.example.com/en/"), (10, "http://spam.org/a"),
        (11, "http://anti-spam.org/a"), (11, "http://anti-spam.org/a"), (12, "http://a.org/" + "x" * 99999 + ".PNG"), (13, "http://a.org/x/example.com/en/"),
        (14, "x://É.net/es/"), (15, "http://spam.net/es?/es/"),
    ]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, host string, rule int")
    found = {r["page_id"]: tuple(r)[1:5] for r in judge(pages, SITES).collect()}
    assert found.pop(12)[2:] == (None, "block")
    assert found == {
        1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"), 2: ("example.com", "/en/", "example.com/en/", "block"),
        3: ("a.example.com", "/fr", "com/", "allow"), 4: ("badexample.net", "/es/1", "net/es/", "block"), 5: ("com", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("a.org", "/", None, "allow"),
        10: ("spam.org", "/a", None, "block"), 11: ("anti-spam.org", "/a", None, "allow"), 13: ("a.org", "/x/example.com/en/", None, "allow"),
        14: ("É.net", "/es/", "net/es/", "block"), 15: ("spam.net", "/es", None, "block"),
    }
    assert judge(pages, SITES).count() == len(rows) and judge(pages.limit(0), SITES).count() == 0
    assert judge(pages, {}, []).where("verdict = 'allow' and rule is null").count() == len(rows)


@pytest.mark.parametrize("address, fits", [(".a.org/my/login", True), (".a.org/?PHPSESSID=1", True), (".a.org/en/5.html?page=2", False), (".10.2.30.4/", True)])
def test_listed_rules(address, fits):
    blocks = tuple((glob, True) for verdict, glob in filter_rules() if verdict == "block")
    data, edges = text_bytes(pa.array([address]))
    assert matches(automaton(blocks), data, edges[:-1], np.diff(edges)).any() == fits
