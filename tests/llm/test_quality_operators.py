"""Distribution rules, the filter audit and hard negatives against brute force. All rows are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np

from starloom.llm import hard_negatives
from starloom.llm.distribution_rules import jensen_shannon

COMMON = {"north": "the of and to in is was with for that".split(), "south": "el la de que y en los por con una".split()}
WORD = r"[^\x20\x09-\x0D]+"


def sentence(rng, lang, n):
    """Words of which half are common ones of the language and half are invented."""
    return " ".join(rng.choice(COMMON[lang]) if rng.random() < 0.5 else "".join(rng.choices("abdeilnorstu", k=6)) for _ in range(n))


def base_counts(text):
    found = re.findall(WORD, text)
    runs = Counter(zip(found, found[1:], found[2:]))
    covered = {k + j for k in range(len(found) - 2) if runs[tuple(found[k:k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_jensen_shannon_distance():
    share = np.array([0.5, 0.5, 0.0])
    same, other = jensen_shannon(np.array([[500, 500, 0], [0, 0, 1000]]), share)
    assert same == 0 and other > 0.999
    assert jensen_shannon(np.zeros((1, 3)), share)[0] == 1
