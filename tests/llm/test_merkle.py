"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest

from martkit.llm import merkle

ROWS = "team string, key long, leaf string, replaced string"


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _levels(nodes, width):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([_hash("".join(found[-1][i:i + width])) for i in range(0, len(found[-1]), width)])
    return found


def _climb(levels, place, node, width):
    proof = ""
    for nodes in levels[:-1]:
        first = place - place % width
        left, right = "".join(nodes[first:place]), "".join(nodes[place + 1:first + width])
        node, proof, place = _hash(left + node + right), proof + left + right, place // width
    return proof, node


def _expected(rows, width):
    teams = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        teams.setdefault(row[0], []).append(row)
    order = sorted(teams, key=lambda t: (t is not None, (t or "").encode()))
    trees = {t: _levels([r[2] for r in teams[t]], width) for t in teams}
    top = _levels([trees[t][-1][0] for t in order], width)
    for at, team in enumerate(order):
        for place, (_, key, leaf, replaced) in enumerate(teams[team]):
            proof, node = _climb(trees[team], place, replaced or leaf, width)
            more, folded = _climb(top, at, node, width)
            yield team, key, leaf, trees[team][-1][0], top[-1][0], proof + more, folded


@pytest.mark.parametrize("width, stretch", [(2, 4096), (2, 4), (3, 9)])
def test_manifest_equals_plain_tree(spark, monkeypatch, width, stretch):
    """Short stretches force trees of several passes, as very many rows would."""
    monkeypatch.setattr(merkle, "STRETCH", stretch)
    rows = [(team, 7 * i % 41, _hash(f"{team}{i}"), _hash("other") if i % 5 == 0 else None)
            for team, count in ((None, 1), ("", 2), ("a", 41), ("é", 5), ("b", 16), ("z", 1)) for i in range(count)]
    rows += [("a", None, _hash("no key"), None), ("a", 3, _hash("same key"), None), ("b", 3, _hash("copy"), None), ("b", 3, _hash("copy"), None)]
    found = merkle.manifest(spark.createDataFrame(rows, ROWS), width).collect()
    assert sorted(map(tuple, found), key=str) == sorted(_expected(rows, width), key=str)
    assert {row.folded == row.root for row in found if row.leaf != _hash("other")} == {True, False}


def test_manifest_of_no_rows_and_of_one(spark):
    assert merkle.manifest(spark.createDataFrame([], ROWS)).collect() == []
    only = _hash("only")
    assert [tuple(r) for r in merkle.manifest(spark.createDataFrame([(None, None, only, None)], ROWS)).collect()] == [(None, None, only, only, only, "", only)]


def test_digest_tells_fields_apart(spark):
    rows = spark.createDataFrame([("ab", "é", None), ("a", "bé", None), ("ab", "é", 0), (None, "-", 12)], "a string, b string, c long")
    found = [r[0] for r in rows.select(merkle.digest_of("a", "b", "c")).collect()]
    assert found == [_hash("2:ab2:é-"), _hash("1:a3:bé-"), _hash("2:ab2:é1:0"), _hash("-1:-2:12")]
