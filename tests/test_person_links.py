"""Records of the same person: a comparison of all pairs, namesakes and misspelt names made up here, and chains of links."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import pytest

from martkit.config import checkpoint_root
from martkit.functions import match_text
from martkit.operators.groups import linked_groups
from martkit.plans.person_links import link_people, person_record_links
from tests.conftest import data_dir

RECORD = "id STRING, name STRING, year BIGINT, titles ARRAY<STRING>"


def _one_character_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _agree(a, b):
    a, b = Counter(a), Counter(b)
    left, right = list((a - b).elements()), list((b - a).elements())
    return not left and not right or len(left) == len(right) == 1 and _one_character_apart(left[0], right[0])


def _compared(records):
    """Groups by comparing every two records of each title."""
    root, by_title = {r[0]: r[0] for r in records}, {}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for r in records:
        for title in set(r[3] or []) - {None}:
            by_title.setdefault(title, []).append(r)
    for group in by_title.values():
        for a, b in combinations(group, 2):
            if a[1] and b[1] and (a[2] == b[2] or a[2] is None or b[2] is None) and _agree(a[1].split(), b[1].split()):
                low, high = sorted((find(a[0]), find(b[0])))
                root[high] = low
    found = {r[0]: find(r[0]) for r in records}
    sizes = Counter(found.values())
    return {(k, v, sizes[v]) for k, v in found.items()}


def test_equals_comparing_all_pairs(spark):
    rnd = random.Random(3)
    names = ["ana bo", "bo ana", "anna bo", "an bo", "ana b", "bo bo", "ana ana", "ana", "anab", "ab ba", "ba ba", "ana bo c", "Ána-BÓ", "ana  d", "?", "", None]
    records = [(f"r{i:03}", rnd.choice(names), rnd.choice([None, 1950, 1950, 1951]), rnd.choice([None, [], [None]] + [[f"t{rnd.randrange(60)}", f"t{rnd.randrange(60)}"]] * 20)) for i in range(220)]
    frame = spark.createDataFrame(records, RECORD)
    plain = frame.select("id", match_text("name"), "year", "titles").collect()
    want = _compared(plain)
    assert {tuple(r) for r in link_people(frame).collect()} == want and 10 < len({r[1] for r in want if r[2] > 1})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, folder):
    root = data_dir(folder)
    got = {tuple(r) for r in person_record_links(spark, root).collect()}
    titles = {}
    for r in spark.read.parquet(f"{root}/title_principals.parquet").select("nconst", "tconst").collect():
        titles.setdefault(r[0], []).append(r[1])
    people = spark.read.parquet(f"{root}/name_basics.parquet").select("nconst", match_text("primaryName"), "birthYear").collect()
    archives = spark.read.parquet(f"{root}/person_records.parquet").select("record_id", match_text("name"), "birth_year", "titles").collect()
    known = [(r[0], r[1], int(r[2]) if r[2] and r[2].isdigit() else None, titles.get(r[0])) for r in people]
    assert got == _compared(known + archives)
    assert any(r[2] > 2 for r in got)


def test_namesakes_stay_apart(spark):
    records = [("b", "Jo Ærø", 1900, ["t1"]), ("a", "AERO? jo", 1900, ["t1"]), ("c", "ærø jø", None, ["t1", "t2"]), ("d", "Jo Ærø", 1901, ["t1"]),
               ("e", "Jo Ærø", 1900, ["t3"]), ("f", "Jo", 1900, ["t1"]), ("g", "Jo Ærøs", 1850, ["t2"])]
    got = {r[0]: (r[1], r[2]) for r in link_people(spark.createDataFrame(records, RECORD)).collect()}
    # c has no year, so it joins both years; "aero" is two characters from "ærø"
    assert got == {"a": ("a", 1), "b": ("b", 4), "c": ("b", 4), "d": ("b", 4), "g": ("b", 4), "e": ("e", 1), "f": ("f", 1)}
    assert link_people(spark.createDataFrame([], RECORD)).count() == 0


def test_long_chains_are_one_group(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    links = [(f"k{a:02}", f"k{b:02}") for a, b in zip(order, order[1:])] + [("x", "y"), ("y", "x"), ("z", "z"), (None, "x")]
    found = {tuple(r) for r in linked_groups(spark.createDataFrame(links, "a STRING, b STRING")).collect()}
    assert found == {(f"k{i:02}", "k00") for i in order} | {("x", "x"), ("y", "x")}


def test_linking_keeps_only_the_tables_that_are_still_read(spark):
    def tables():
        root = checkpoint_root(spark).removeprefix("file:") + "/work"
        return {name.rsplit("-", 1)[0] + name[-32:] for name in os.listdir(root)} if os.path.isdir(root) else set()
    before = tables()
    rows = [("a", "Ann Lee", 1950, ["t"]), ("b", "Anne Lee", None, ["t"]), ("c", "Bo Ray", 1950, ["t"])]
    found = link_people(spark.createDataFrame(rows, RECORD))
    assert {name[:-32] for name in tables() - before} == {"groups", "people"}
    assert {tuple(r) for r in found.collect()} == {("a", "a", 2), ("b", "a", 2), ("c", "c", 1)}
