"""The automaton for secrets against regular-expression searches.  All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from martkit.llm.secret_scan import RULES, Rule, Scanner, compile_rules, find_secrets

PIECES = ["token", "Secret", "PASSWORD", "passwd", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", "a", "abc", "0123456789", "AKIA", "ABCDEFGH", "f0",
          "deadbeef", ",", "\n", "é", "ſ", "x", ".", "-", "ghp_", "xoxb-", "AIza", "eyJ", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "0" * 24]


def _searched(rule, text):
    """Spans by the standard library, in characters."""
    pattern = re.compile(f"({rule.head})({rule.secret})", re.ASCII | (re.IGNORECASE if rule.any_case else 0))
    return [(m.start(), rule.kind, m.end()) for m in pattern.finditer(text) if len(m[pattern.groups]) >= rule.least]


def test_spans_equal_regular_expression_searches(spark):
    rnd = random.Random(5)
    texts = ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 40))) for _ in range(5000)]
    texts += [None, "", "é" * 50_000 + " token=abcdef " + "x" * 100_000, "secret=" * 20_000, "f" * 200_000, "token=" + "a" * 5, "AKIA" + "A" * 15, "eyJab.eyJcd.ef-g eyJab.eyJ.c"]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"]).collect()
    kinds = [rule.kind for rule in RULES]
    assert len(found) == len(texts)
    assert {s["kind"] for row in found for s in row.secrets} == set(kinds)
    for row in found:
        want = sorted((span for rule in RULES for span in _searched(rule, texts[row.doc_id] or "")), key=lambda s: (s[0], kinds.index(s[1])))
        assert [(s["start"], s["kind"], s["end"]) for s in row.secrets] == want, texts[row.doc_id]


def test_short_value_is_passed_over_whole():
    """A value that is too short still belongs to its match, so no secret begins inside it."""
    assert Scanner().search(b"token: token:abcdefg") == []
    assert Scanner().search(b"token: x, token:abcdefg") == [(10, 0, 23)]


def test_own_rules_and_columns(spark):
    rules = (Rule("card", r"[0-9]{4}(-[0-9]{4}){3}"), Rule("pin", r"[0-9]{4,6}", "pin ?", 4, True))
    rows = spark.createDataFrame([("PIN 12345", 1, "a"), ("1234-5678-9012-3456 pin0000000", None, None), ("pin 12", 3, "c")], "text string, secrets int, kind string")
    found = {row.kind: [tuple(s) for s in row[2]] for row in find_secrets(rows, ["secrets", "kind"], rules).collect()}
    assert found == {"a": [("pin", 0, 9)], None: [("card", 0, 19), ("pin", 20, 29)], "c": []}
    assert find_secrets(rows.where("false"), ["kind"]).collect() == []


def test_minimal_automaton_has_no_spare_states():
    assert len(compile_rules([("(ab|cb)*", False)]).moves) == 256 * 3
    assert len(compile_rules([("abc", False), ("abd", True)]).rules) == 2
    with pytest.raises(ValueError):
        compile_rules([("[^a]", False)])
