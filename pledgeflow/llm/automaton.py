"""One minimal deterministic automaton for many regular expressions.

The expressions are turned into one nondeterministic automaton, made deterministic by
subset construction and minimized. Its transitions are plain arrays, so a scan costs
one table lookup for each byte however many expressions there are. Supported are
literals, ASCII character sets, groups, alternatives and repeats.
"""

from __future__ import annotations

from collections.abc import Sequence
from re import IGNORECASE, _constants, _parser

import numpy as np

#: With fewer lines left than this, stepping through them together no longer pays.
_FEW_LINES = 24


class _Fragments:
    """Nondeterministic transitions under construction."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, tree, start: int, flags: int) -> int:
        """Append the parsed expression after ``start``; returns the state it ends in."""
        for kind, value in tree:
            name = str(kind)
            if name in ("LITERAL", "IN"):
                end = self.state()
                self.moves[start].append((_byte_set([(kind, value)] if name == "LITERAL" else value, flags), end))
            elif name == "SUBPATTERN":
                _, added, removed, inner = value
                end = self.add(inner, start, (flags | added) & ~removed)
            elif name == "BRANCH":
                end = self.state()
                for option in value[1]:
                    self.free[self.add(option, start, flags)].append(end)
            elif name == "MAX_REPEAT":
                least, most, inner = value
                end = start
                for _ in range(least):
                    end = self.add(inner, end, flags)
                if most is _constants.MAXREPEAT:
                    loop = self.state()
                    self.free[end].append(loop)
                    self.free[self.add(inner, loop, flags)].append(loop)
                    end = loop
                else:
                    last = self.state()
                    for _ in range(most - least):
                        self.free[end].append(last)
                        end = self.add(inner, end, flags)
                    self.free[end].append(last)
                    end = last
            else:
                raise ValueError(f"unsupported in a scan rule: {name}")
            start = end
        return start

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for other in self.free[todo.pop()]:
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return frozenset(seen)


def _byte_set(items, flags: int) -> frozenset[int]:
    out: set[int] = set()
    for kind, value in items:
        if str(kind) == "LITERAL":
            out.add(value)
        elif str(kind) == "RANGE":
            out.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"unsupported in a character set: {kind}")
    if flags & IGNORECASE:
        out |= {ord(c) for b in out if b < 128 for c in (chr(b).lower(), chr(b).upper())}
    if max(out) > 127:
        raise ValueError("scan rules match ASCII characters only")
    return frozenset(out)


class LineScanner:
    """Tells which of several expressions match anywhere in a text, in one pass over its bytes.

    No expression may match across a line end: lines are independent, and many are
    stepped through side by side.
    """

    def __init__(self, patterns: Sequence[str]):
        parts = _Fragments()
        root = parts.state()
        ends = [parts.add(_parser.parse(pattern), root, 0) for pattern in patterns]
        begin = parts.closure([root])
        groups = sorted({chars for moves in parts.moves for chars, _ in moves}, key=sorted)
        signatures = [tuple(byte in chars for chars in groups) for byte in range(256)]
        kinds = list(dict.fromkeys(signatures))
        self.kind_of_byte = np.array([kinds.index(s) for s in signatures], np.intp)
        sample = [signatures.index(kind) for kind in kinds]

        numbers, order, table = {begin: 0}, [begin], []
        for states in order:
            row = []
            for byte in sample:
                # A match may begin at every byte, so the first states stay in each set.
                after = parts.closure([t for s in states for chars, t in parts.moves[s] if byte in chars]) | begin
                if after not in numbers:
                    numbers[after] = len(order)
                    order.append(after)
                row.append(numbers[after])
            table.append(row)
        accepted = [sum(1 << k for k, end in enumerate(ends) if end in states) for states in order]
        self._minimize(np.array(table), np.array(accepted))
        if (self.table.reshape(-1, len(kinds))[:, self.kind_of_byte[10]] != self.start).any():
            raise ValueError("a scan rule matches across line ends")

    def _minimize(self, table: np.ndarray, accepted: np.ndarray) -> None:
        """Merge states that no continuation tells apart, by refining a partition until it is stable."""
        block = np.unique(accepted, return_inverse=True)[1]
        while True:
            finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == block.max():
                break
            block = finer
        _, first = np.unique(block, return_index=True)
        width = table.shape[1]
        # States are stored as row offsets, so that a step is one addition and one lookup.
        self.table = (block[table[first]] * width).ravel()
        self.accepted = np.repeat(accepted[first], width)
        self.start = int(block[0]) * width

    def scan(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, a bit for every expression that matches somewhere in it."""
        found = np.zeros(len(offsets) - 1, self.accepted.dtype)
        if not len(content):
            return found
        kinds = self.kind_of_byte[content]
        starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(content == 10) + 1]))
        starts = starts[starts < len(content)]
        lengths = np.diff(np.append(starts, len(content)))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        state, hits = np.full(len(starts), self.start), np.zeros(len(starts), self.accepted.dtype)
        step, active = 0, len(starts)
        while active > _FEW_LINES:
            state[:active] = now = self.table[state[:active] + kinds[starts[:active] + step]]
            hits[:active] |= self.accepted[now]
            step += 1
            active = int(np.searchsorted(-lengths, -step, "left"))
        if active:
            table, accepted = self.table.tolist(), self.accepted.tolist()
            for line in range(active):
                now, seen = int(state[line]), 0
                for kind in kinds[starts[line] + step : starts[line] + lengths[line]].tolist():
                    now = table[now + kind]
                    seen |= accepted[now]
                hits[line] |= seen
        np.bitwise_or.at(found, np.searchsorted(offsets, starts, "right") - 1, hits)
        return found
