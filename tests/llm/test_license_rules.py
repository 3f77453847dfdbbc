"""Every wording that a rule was written for gets past the rule's keyword and the triggers."""

import random
import re

import pytest

from shelfrank.llm.license_rules import RULES
from shelfrank.llm.license_scan import PHRASES, scan


#: Other licences use this sentence too, so it counts only in a text that names Apache.
SHARED = "you may not use this file except in compliance with the license"


def wordings(pattern):
    """All texts that a pattern of plain letters, groups, choices, sets and question marks matches."""

    def choices(at):
        found, now = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                found, now, at = found + now, [""], at + 1
                continue
            if pattern.startswith("(?:", at):
                part, at = choices(at + 3)
            elif pattern[at] == "[":
                part, at = list(pattern[at + 1 : pattern.index("]", at)]), pattern.index("]", at)
            else:
                part = [pattern[at]]
            at += 1
            if pattern[at : at + 1] == "?":
                part, at = [*part, ""], at + 1
            now = [a + b for a in now for b in part]
        return found + now, at

    return choices(0)[0]


def test_every_wording_is_found():
    missed = []
    for number, line in enumerate(RULES.strip().splitlines()):
        label, _, pattern = line.split(" | ", 2)
        for text in wordings(pattern):
            assert re.fullmatch(pattern, text)
            if label not in {d["label"] for d in scan((text + " apache" * (text == SHARED)).encode())}:
                missed.append((number, text))
    assert not missed


@pytest.mark.parametrize("text, label", [("FreeBSD License", "bsd-2-clause"), ("0BSD License", "0bsd")])
def test_names_in_one_word(text, label):
    assert [d["label"] for d in scan(text.encode()) if not d["suppressed"]] == [label]


def test_intervals_equal_a_plain_comparison():
    """Places and suppression agree with counting words and comparing all intervals."""
    rng = random.Random(6)
    parts = ["mit license", "licensed under the mit license", "apache license version 2 0", "gnu general public license", "the", "see", "licensed under the"]
    for _ in range(50):
        text = " ".join(rng.choice(parts) for _ in range(30))
        kept, words = [], text.split()
        for hit in scan(text.encode()):
            place = hit["first_word"], hit["end_word"]
            assert hit["suppressed"] == any(a <= place[0] and place[1] <= b for a, b in kept)
            if hit["phrase"]:
                assert " ".join(words[slice(*place)]) in PHRASES
            if not hit["suppressed"]:
                kept.append(place)
