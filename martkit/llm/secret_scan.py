"""Finding credentials in texts with one automaton for all rules.

The regular expressions of all rules are compiled together: subset construction turns
them into one deterministic automaton, minimisation merges the states that behave alike,
and the result is a flat array of transitions.  It reads a text once, byte by byte, from
its end to its start, and so knows at each byte which rules have a match that begins
there.  Only from those bytes on does a small automaton of the rule look for the match's
end.

Matches of a rule are those that a regular-expression search would give: the leftmost
first, each as long as it can be, none overlapping the one before.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from re import _constants as op, _parser as parser

import pyarrow as pa
from pyspark.sql import DataFrame

from martkit.llm.scratch import small


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like: a head, which may be empty, and the secret itself.

    ``least`` is the secret's smallest length in characters; shorter matches are passed
    over.  With ``any_case`` ASCII letters stand for both cases.  Expressions may use
    literals, classes, groups, alternatives and greedy repetition.
    """

    kind: str
    secret: str
    head: str = ""
    least: int = 0
    any_case: bool = False


#: Kinds of credentials, in the order in which spans with the same start are listed.
RULES = (
    Rule("assign", r"[A-Za-z0-9+/_.=-]+", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", least=15),
    Rule("google", r"AIza[A-Za-z0-9_-]+", least=39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


@dataclass
class _Steps:
    """Steps of a nondeterministic automaton: bytes to read (None: nothing) and where each leads."""

    reads: list[frozenset | None] = field(default_factory=list)
    leads: list[list[int]] = field(default_factory=list)

    def add(self, reads: frozenset | None, *leads: int) -> int:
        self.reads.append(reads)
        self.leads.append(list(leads))
        return len(self.reads) - 1

    def sequence(self, items, then: int, backwards: bool, any_case: bool) -> int:
        """Add the steps of parsed expressions that lead to step ``then``; return the first."""
        for kind, what in items if backwards else reversed(list(items)):
            if kind is op.SUBPATTERN:
                then = self.sequence(what[3], then, backwards, any_case)
            elif kind is op.BRANCH:
                then = self.add(None, *[self.sequence(choice, then, backwards, any_case) for choice in what[1]])
            elif kind is op.MAX_REPEAT:
                least, most, inner = what
                if most is op.MAXREPEAT:
                    end, then = then, self.add(None)
                    self.leads[then] = [self.sequence(inner, then, backwards, any_case), end]
                else:
                    end = then
                    for _ in range(most - least):
                        then = self.add(None, self.sequence(inner, then, backwards, any_case), end)
                for _ in range(least):
                    then = self.sequence(inner, then, backwards, any_case)
            else:
                then = self.add(_bytes(kind, what, any_case), then)
        return then

    def reach(self, steps) -> frozenset:
        """The reading steps that can be reached from ``steps`` without reading."""
        seen, todo = set(), list(steps)
        while todo:
            if (step := todo.pop()) not in seen:
                seen.add(step)
                todo += self.leads[step] if self.reads[step] is None else []
        return frozenset(step for step in seen if self.reads[step] is not None or not self.leads[step])


def _bytes(kind, what, any_case: bool) -> frozenset:
    if kind is op.LITERAL:
        found = {what}
    elif kind is op.IN and what[0][0] is not op.NEGATE:
        found = set().union(*({low} if part is op.LITERAL else range(low[0], low[1] + 1) for part, low in what))
    else:
        raise ValueError(f"rules cannot use {kind}")
    if max(found) > 127:
        raise ValueError("rules hold ASCII characters only")
    if any_case:
        found |= {ord(c) for b in found for c in chr(b).lower() + chr(b).upper()}
    return frozenset(found)


@dataclass
class Automaton:
    """``moves[state + byte]`` is the next state, a multiple of 256; states from ``last`` on end a match of ``rules[state]``."""

    moves: array
    start: int
    last: int
    rules: dict[int, tuple[int, ...]]


def compile_rules(patterns: list[tuple[str, bool]], backwards: bool = False, anywhere: bool = False) -> Automaton:
    """One minimal automaton for (expression, any case) pairs.

    With ``backwards`` it reads texts from the end; with ``anywhere`` a match may begin
    at any byte, not just the first.
    """
    steps = _Steps()
    ends = [steps.add(None) for _ in patterns]
    begin = steps.reach(steps.sequence(parser.parse(text), end, backwards, any_case) for (text, any_case), end in zip(patterns, ends))

    # bytes that no expression tells apart share a column
    known = sorted({r for r in steps.reads if r}, key=sorted)
    columns: dict[tuple, list[int]] = {}
    for byte in range(256):
        columns.setdefault(tuple(byte in reads for reads in known), []).append(byte)
    columns = list(columns.values())

    number, order, table = {begin: 0}, [begin], []
    for state in order:  # grows while new sets of steps turn up
        row = []
        for column in columns:
            after = steps.reach(s for step in state if steps.reads[step] and column[0] in steps.reads[step] for s in steps.leads[step])
            after |= begin if anywhere else frozenset()
            if after not in number:
                number[after] = len(order)
                order.append(after)
            row.append(number[after])
        table.append(row)

    # states are alike if they end the same rules and every byte takes them to states that are alike
    found = [tuple(i for i, end in enumerate(ends) if end in state) for state in order]
    group, groups = found, 0
    while len(set(group)) > groups:
        groups = len(set(group))
        names: dict[tuple, int] = {}
        group = [names.setdefault((found[i], group[i], *(group[s] for s in row)), len(names)) for i, row in enumerate(table)]

    one_of = sorted({g: i for i, g in enumerate(group)}.items(), key=lambda pair: bool(found[pair[1]]))
    place = {g: 256 * i for i, (g, _) in enumerate(one_of)}
    moves = array("q", bytes(8 * 256 * len(one_of)))
    for g, i in one_of:
        for column, after in zip(columns, table[i]):
            for byte in column:
                moves[place[g] + byte] = place[group[after]]
    rules = {place[g]: found[i] for g, i in one_of if found[i]}
    return Automaton(moves, place[group[0]], min(rules), rules)


class Scanner:
    """All rules ready to search texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES) -> None:
        self.rules = rules
        self.begins = compile_rules([(rule.head + rule.secret, rule.any_case) for rule in rules], backwards=True, anywhere=True)
        self.whole = [compile_rules([(rule.head + rule.secret, rule.any_case)]) for rule in rules]
        self.heads = [compile_rules([(rule.head, rule.any_case)]) for rule in rules]

    @cached_property
    def _moves(self) -> list[int]:
        """The transitions as a list, which Python reads faster than the array that travels to the tasks."""
        return self.begins.moves.tolist()

    def starts(self, data: bytes) -> list[tuple[int, tuple[int, ...]]]:
        """Every byte at which matches begin, with their rules, from the last to the first."""
        moves, state, last, found = self._moves, self.begins.start, self.begins.last, []
        at = len(data)
        for byte in reversed(data):
            at -= 1
            state = moves[state + byte]
            if state >= last:
                found.append((at, self.begins.rules[state]))
        return found

    def search(self, data: bytes) -> list[tuple[int, int, int]]:
        """Start, rule and end of every secret in UTF-8 text, in bytes, ordered."""
        found, free = [], [0] * len(self.rules)
        for at, rules in reversed(self.starts(data)):
            for rule in rules:
                if at >= free[rule]:
                    free[rule] = end = _longest(self.whole[rule], data, at)
                    if end - _longest(self.heads[rule], data, at) >= self.rules[rule].least:
                        found.append((at, rule, end))
        return found


def _longest(automaton: Automaton, data: bytes, at: int) -> int:
    """End of the longest match that begins at ``at``."""
    state, end = automaton.start, at
    nothing = automaton.moves[automaton.start]  # no rule reads a zero byte
    for place in range(at, len(data)):
        state = automaton.moves[state + data[place]]
        if state >= automaton.last:
            end = place + 1
        elif state == nothing:
            break
    return end


def _in_characters(data: bytes, places: set[int]) -> dict[int, int]:
    """Number of characters before each of some bytes."""
    found, before, count = {}, 0, 0
    for place in sorted(places):
        count += len(data[before:place].decode())
        found[place], before = count, place
    return found


def find_secrets(docs: DataFrame, keep: list[str], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The columns ``keep`` of every document, and ``secrets``: kind, start and end of each secret in its text.

    Places count characters from 0, the end excluded.  They are ordered by start, then by
    the order of the rules.  A NULL or empty text has no secrets, an empty table no rows.
    """
    scanner = Scanner(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                spans = scanner.search(text) if text else []
                place = _in_characters(text, {edge for start, _, end in spans for edge in (start, end)}) if spans else {}
                found.append([{"kind": rules[rule].kind, "start": place[start], "end": place[end]} for start, rule, end in spans])
            secrets = pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([*(batch[f"key{i}"] for i in range(len(keep))), secrets], names=[*names, "secrets"])

    names = [f"key{i}" for i in range(len(keep))]
    types = ", ".join(f"{name} {docs.schema[column].dataType.simpleString()}" for name, column in zip(names, keep))
    found = docs.select(*[docs[column].alias(name) for name, column in zip(names, keep)], "text").mapInArrow(scan, f"{types}, secrets array<struct<kind:string,start:long,end:long>>")
    return found.toDF(*keep, "secrets")
