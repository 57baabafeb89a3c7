"""Fragments of two tokenizations of one text, and how neighbouring ones combine.

Where tokens of both tokenizers end at the same byte, the text falls into groups that have nothing to
do with each other. A fragment covers some tokens of a text: those up to its first common end (whose
group may have begun earlier), closed groups, and those behind its last common end (whose group may
go on). Combining fragments is associative, so a long text can be cut anywhere between tokens and
its fragments combined in any order of neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass
class Tokens:
    """Token ids in order, and the byte of the text at which each one ends."""

    ids: np.ndarray
    ends: np.ndarray

    def __getitem__(self, part: slice) -> Tokens:
        return Tokens(self.ids[part], self.ends[part])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate([self.ids, other.ids]), np.concatenate([self.ends, other.ends]))


NONE = Tokens(np.zeros(0, np.int64), np.zeros(0, np.int64))


@dataclass
class Groups:
    """Closed groups: as text (``a1,a2|b1;a3|b2``), their tokens, and the distinct pairs of overlapping
    tokens with the number of times each occurs. A pair (a, b) is the number a * ``Vocabularies.second`` + b."""

    text: str
    n_a: int
    n_b: int
    n_groups: int
    pairs: np.ndarray
    times: np.ndarray

    @property
    def n_links(self) -> int:
        return int(self.times.sum())


NO_GROUPS = Groups("", 0, 0, 0, np.zeros(0, np.int64), np.zeros(0, np.int64))


@dataclass
class Fragment:
    """Tokens of both kinds up to the first common end, the groups from there to the ``last`` one, and the
    tokens behind it. Without a common end all tokens are in the head. ``intact`` is False if the
    tokens do not give back the text."""

    head: tuple[Tokens, Tokens]
    groups: Groups | None = None
    tail: tuple[Tokens, Tokens] = (NONE, NONE)
    last: int = -1
    intact: bool = True


def _common_ends(a: Tokens, b: Tokens) -> np.ndarray:
    return np.intersect1d(a.ends, b.ends, assume_unique=True)


def _cut(a: Tokens, b: Tokens, end: int) -> tuple[tuple[Tokens, Tokens], tuple[Tokens, Tokens]]:
    """The tokens up to ``end``, and those behind it."""
    i, j = (np.searchsorted(t.ends, end, "right") for t in (a, b))
    return (a[:i], b[:j]), (a[i:], b[j:])


def merged(parts: list[Groups]) -> Groups:
    parts = [p for p in parts if p.n_groups]
    if len(parts) < 2:
        return parts[0] if parts else NO_GROUPS
    pairs, place = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
    times = np.bincount(place, np.concatenate([p.times for p in parts])).astype(np.int64)
    return Groups(";".join(p.text for p in parts), *(sum(getattr(p, n) for p in parts) for n in ("n_a", "n_b", "n_groups")), pairs, times)


@dataclass
class Vocabularies:
    """The sizes of both vocabularies, and the alignment of their tokens."""

    first: int
    second: int

    @cached_property
    def written(self) -> list[str]:
        """Every id followed by each of the three marks that can stand behind it."""
        return [f"{i}{mark}" for i in range(max(self.first, self.second)) for mark in ",|;"]

    def close(self, a: Tokens, b: Tokens, start: int) -> Groups:
        """The groups of tokens that cover the same bytes from ``start`` on, up to a common end."""
        if not len(a.ids):
            return NO_GROUPS
        size = int(a.ends[-1]) - start + 1
        a_ends, b_ends = a.ends - start, b.ends - start
        ends_a, ends_b = np.zeros(size, np.int32), np.zeros(size, np.int32)
        ends_a[a_ends], ends_b[b_ends] = 1, 1
        common = ends_a & ends_b
        # Between two neighbouring ends lies one pair of tokens, and each pair that overlaps is found once.
        at = np.flatnonzero(ends_a | ends_b)
        index_a, index_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        pairs, times = np.unique(a.ids[index_a[at]] * self.second + b.ids[index_b[at]], return_counts=True)
        # A group's first tokens come behind all tokens of earlier groups, its second ones behind its first.
        group = np.cumsum(common) - common
        closed = np.flatnonzero(common)
        through_a, through_b = index_a[closed] + 1, np.concatenate([[0], index_b[closed] + 1])
        codes = np.empty(len(a.ids) + len(b.ids), np.int64)
        codes[np.arange(len(a.ids)) + through_b[group[a_ends]]] = a.ids * 3 + common[a_ends]
        codes[np.arange(len(b.ids)) + through_a[group[b_ends]]] = b.ids * 3 + 2 * common[b_ends]
        text = "".join(map(self.written.__getitem__, codes.tolist()))[:-1]
        return Groups(text, len(a.ids), len(b.ids), len(closed), pairs, times)

    def fragment(self, a: Tokens, b: Tokens) -> Fragment:
        """The fragment of some neighbouring tokens of a text."""
        common = _common_ends(a, b)
        if not len(common):
            return Fragment((a, b))
        first, last = int(common[0]), int(common[-1])
        head, rest = _cut(a, b, first)
        inner, tail = _cut(*rest, last)
        return Fragment(head, self.close(*inner, first), tail, last)

    def combine(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of the tokens of both, ``right`` following on ``left``."""
        if left.groups is None:
            joined = self.fragment(left.head[0] + right.head[0], left.head[1] + right.head[1])
            if right.groups is not None:
                joined = Fragment(joined.head, merged([joined.groups, right.groups]), right.tail, right.last)
        else:
            a, b = left.tail[0] + right.head[0], left.tail[1] + right.head[1]
            common = _common_ends(a, b)
            last = int(common[-1]) if len(common) else left.last
            inner, tail = _cut(a, b, last)
            groups = merged([left.groups, self.close(*inner, left.last), right.groups or NO_GROUPS])
            joined = Fragment(left.head, groups, tail, last) if right.groups is None else Fragment(left.head, groups, right.tail, right.last)
        joined.intact = left.intact and right.intact
        return joined

    def whole(self, fragment: Fragment) -> Groups:
        """All groups of a text, from the fragment of all its tokens; none if these do not give it back."""
        if not fragment.intact or fragment.groups is None:
            return NO_GROUPS
        return merged([self.close(*fragment.head, 0), fragment.groups])
