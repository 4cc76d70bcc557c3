"""Personal data: the patterns against plain regular expressions, and the model on forms it hasn't seen. All data are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from firstlight.llm.personal_data import KINDS, all_spans, default_model, luhn, pattern_spans
from firstlight.llm.text import Texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _holds(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


@pytest.mark.parametrize("letters", ["ab@.-", "0123456789.", "0145 -", "+012345 ().-", "a1@. +-()"])
def test_patterns_match_regular_expressions(letters):
    draw = random.Random(letters)
    for _ in range(3000):
        text = "".join(draw.choices(letters, k=draw.randint(0, 40)))
        expected = [(m.start(), k, m.end()) for k, name in enumerate(KINDS) for m in re.finditer(PATTERNS[name], text) if _holds(name, m[0])]
        assert pattern_spans(text) == sorted(expected), text


def _found(text):
    raw = np.frombuffer(text.encode(), np.uint8)
    return [KINDS[k] for _, k, _ in next(all_spans(Texts(raw, np.array([0, len(raw)])), default_model()))[2]]


@pytest.mark.parametrize("text", [
    "From 2019 2020 2021 2022 the sales grew", "1200 1300 1400 1500 1600 units", "pi is 3.14159265358979 or so", "at 12:30:45:123 it broke",
    "call std::vector::begin1 here", "ISBN 978-3-16-148410-0 is a book", "version 10.2.33 of 2024-05-06", "map 47.3769 8.5417 shows it",
    "scores 1 2 3 4 5 6 7 8 9 10 11", "on 2024-01-01 2024-02-01 it ran", "it cost 1 250 000 000 euros", "user @ home", "0.123456789012 is small",
])
def test_ordinary_text_stays(text):
    assert _found(text) == []


def test_most_unseen_forms_are_found():
    lines = [
        ("card", "pay 4111.1111.1111.1112 now"), ("card", "card no. 5500 0000 0000 0005 please"), ("card", "3782 822463 10006 expired"),
        ("phone", "ring (0)171 555 0199 today"), ("phone", "tel 0171/5550199"), ("phone", "fax: 001-212-555-0147."), ("phone", "my cell 415 555 0132 thanks"),
        ("phone", "0049 171 5550199 is me"), ("phone", "06-12345678 is it"), ("email", "write to jo.doe @ example.org soon"), ("email", "jürgen@exämple.de is mine"),
        ("ip", "host fe80::1ff:fe23:4567:890a up"), ("ip", "from 2001:db8::8a2e:370:7334 it came"),
    ]
    assert sum(kind in _found(text) for kind, text in lines) >= 11
