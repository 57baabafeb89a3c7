"""A cover tree over unit vectors, and a dual traversal that finds all close pairs.

Each level of the tree splits its nodes into nodes of half the radius, down to single vectors.
Two nodes whose centres are further apart than the threshold and both covering radii hold no
close pair and are dropped together; two nodes that can't be further apart than the threshold
are linked as wholes. Only what lies between is opened. Both bounds are exact.
"""

from __future__ import annotations

from itertools import product

import numpy as np

from rxclaims.llm.components import local_roots

SLACK = 1e-7  # keeps rounding from deciding a bound; single vectors are compared exactly
FEW = 16
AT_ONCE = 256
SIDE = 2048  # nodes of each tree compared at once
PAIRS_AT_ONCE = 1 << 14  # node pairs looked at together
LINKS_HELD = 1 << 21  # links gathered before they are folded into components


def spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges, the number of the range and the position of each of their members."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner]


def net(x: np.ndarray, radius: float) -> np.ndarray:
    """For each vector the row of its centre: centres are over ``radius`` apart, and every
    vector is within ``radius`` of its own."""
    near, owner, left = 1 - radius**2 / 2, np.full(len(x), -1), np.arange(len(x))
    while len(left):
        some, left = left[:AT_ONCE], left[AT_ONCE:]
        close = x[some] @ x[some].T >= near
        for k, row in enumerate(some):
            if owner[row] < 0:
                taken = some[close[k] & (owner[some] < 0)]
                owner[taken] = owner[row] = row
        centres = some[owner[some] == some]
        if len(left):
            close = x[left] @ x[centres].T >= near
            found = close.any(axis=1)
            owner[left[found]] = centres[close[found].argmax(axis=1)]
            left = left[~found]
    return owner


class CoverTree:
    """Nodes hold ranges of the reordered vectors; ``top`` lists those of the first level."""

    def __init__(self, x: np.ndarray, finest: float):
        self.order = np.arange(len(x))
        nodes: list[list] = []  # first vector, number of vectors, centre, radius, first child, children

        def split(start: int, size: int, radius: float) -> tuple[int, int]:
            own = self.order[start : start + size].copy()
            owner = np.arange(size)
            while size > FEW and radius > finest:
                owner = net(x[own], radius)
                if (owner != owner[0]).any():
                    break
                radius /= 2
                owner = np.arange(size)
            by = np.argsort(owner, kind="stable")
            self.order[start : start + size] = own[by]
            centres, firsts, sizes = np.unique(owner[by], return_index=True, return_counts=True)
            begin = len(nodes)
            dots = np.einsum("ij,ij->i", x[own[by]], x[own[owner[by]]])
            radii = np.sqrt(np.maximum(0, 2 - 2 * np.minimum.reduceat(dots, firsts)))
            for centre, first, n, r in zip(centres.tolist(), firsts.tolist(), sizes.tolist(), radii.tolist()):
                nodes.append([start + first, n, own[centre], r if n > 1 else 0.0, 0, 0])
            for k, n in enumerate(sizes.tolist()):
                if n > 1:
                    nodes[begin + k][4:] = split(nodes[begin + k][0], n, radius / 2)
            return begin, len(centres)

        begin, count = split(0, len(x), 1.0)
        self.top = np.arange(begin, begin + count)
        self.first, self.size, centre, self.radius, self.child, self.children = map(np.array, zip(*nodes))
        self.x = x[self.order]
        place = np.empty(len(x), np.int64)
        place[self.order] = np.arange(len(x))
        self.centre_row = place[centre]


def _near_tops(a: CoverTree, b: CoverTree, reach: float):
    """Pairs of top nodes that may hold close vectors. Nodes of similar radius are compared
    together, so that one bound on the inner product serves a whole matrix of them."""

    def levels(tree: CoverTree):
        level = np.ceil(np.log2(np.maximum(tree.radius[tree.top], 2.0**-10)))
        for own in (tree.top[level == k] for k in np.unique(level)):
            yield own, tree.radius[own].max(), tree.x[tree.centre_row[own]].astype(np.float32)

    levels_a = list(levels(a))
    levels_b = levels_a if a is b else list(levels(b))
    for i, (own_a, radius_a, centre_a) in enumerate(levels_a):
        for j, (own_b, radius_b, centre_b) in enumerate(levels_b):
            if a is b and j < i:
                continue
            least = np.float32(1 - min(2.0, radius_a + radius_b + reach) ** 2 / 2 - 1e-5)
            for at, bt in product(range(0, len(own_a), SIDE), range(0, len(own_b), SIDE)):
                # Within one tree each pair is looked at from one side only.
                if a is b and i == j and bt < at:
                    continue
                p, q = np.nonzero(centre_a[at : at + SIDE] @ centre_b[bt : bt + SIDE].T >= least)
                if a is b and i == j and at == bt:
                    p, q = p[p <= q], q[p <= q]
                p, q = own_a[at + p], own_b[bt + q]
                yield (np.minimum(p, q), np.maximum(p, q)) if a is b else (p, q)


def close_pairs(a: CoverTree, b: CoverTree, weight_a: np.ndarray, weight_b: np.ndarray, cosine: float):
    """Links between the vectors of two trees (or of one, given twice) with at least ``cosine``.

    Returns for each vector, first a's and then b's in the trees' order, the weight of what it is
    linked with and the first vector that its links connect it to. Node pairs are opened depth
    first and in bounded numbers, and links are folded into components as they come, so that the
    memory needed does not grow with the number of close pairs.
    """
    same = a is b
    reach = np.sqrt(2 - 2 * cosine)
    shift = 0 if same else len(a.x)
    total = shift + len(b.x)
    weights = np.zeros(total)
    weights[: len(a.x)], weights[shift:] = weight_a, weight_b
    upto = np.concatenate([[0], np.cumsum(weights)])
    gained = np.zeros(total + 1)
    root = np.arange(total)
    links: list[tuple[np.ndarray, np.ndarray]] = []

    def folded() -> np.ndarray:
        """The components so far, with the gathered links taken in."""
        found = local_roots(total, *map(np.concatenate, zip(*links, (np.arange(total), root))))
        links.clear()
        return found

    def join(p: np.ndarray, q: np.ndarray) -> None:
        """Links all vectors of the nodes p[k] with all of q[k]."""
        pa, pe = a.first[p], a.first[p] + a.size[p]
        qa, qe = b.first[q] + shift, b.first[q] + b.size[q] + shift
        np.add.at(gained, pa, upto[qe] - upto[qa])
        np.add.at(gained, pe, upto[qa] - upto[qe])
        apart = (pa != qa) | (pe != qe)
        np.add.at(gained, qa[apart], (upto[pe] - upto[pa])[apart])
        np.add.at(gained, qe[apart], (upto[pa] - upto[pe])[apart])
        links.append((pa, qa))
        for starts, ends in ((pa, pe), (qa, qe)):
            ranges = np.unique(np.stack([starts, ends])[:, ends - starts > 1], axis=1)
            starts, ends = ranges
            owner, members = spread(starts, ends - starts)
            links.append((starts[owner], members))
        if same:
            owner, members = spread(pa[~apart], (pe - pa)[~apart])
            np.subtract.at(alone, members, weights[members])

    alone = np.zeros(total)
    for p, q in _near_tops(a, b, reach):
        waiting = [(p, q)]
        while waiting:
            p, q = waiting.pop()
            if len(p) > PAIRS_AT_ONCE:
                waiting.append((p[PAIRS_AT_ONCE:], q[PAIRS_AT_ONCE:]))
                p, q = p[:PAIRS_AT_ONCE], q[:PAIRS_AT_ONCE]
            if sum(len(link[0]) for link in links) >= LINKS_HELD:
                root = folded()
            dots = np.einsum("ij,ij->i", a.x[a.centre_row[p]], b.x[b.centre_row[q]])
            self_pair = (p == q) if same else np.zeros(len(p), bool)
            far = np.where(self_pair, 0, np.sqrt(np.maximum(0, 2 - 2 * dots)))
            both = a.radius[p] + b.radius[q]
            single = (a.size[p] == 1) & (b.size[q] == 1)
            whole = np.where(single, (dots >= cosine) & ~self_pair, far + both <= reach - SLACK)
            if whole.any():
                join(p[whole], q[whole])
            open_ = ~single & ~whole & (far <= both + reach + SLACK)
            p, q, self_pair = p[open_], q[open_], self_pair[open_]
            # The wider node is opened; a node paired with itself is opened on both sides.
            left = (a.size[p] > 1) & ((a.radius[p] >= b.radius[q]) | (b.size[q] == 1)) | self_pair
            owner, child = spread(a.child[p], np.where(left, a.children[p], 0))
            lp, lq, both_sides = child, q[owner], self_pair[owner]
            owner, child = spread(b.child[lq], np.where(both_sides, b.children[lq], 1))
            lp, lq = lp[owner], np.where(both_sides[owner], child, lq[owner])
            ordered = ~both_sides[owner] | (lp <= lq)
            right = ~left
            owner, child = spread(b.child[q[right]], b.children[q[right]])
            p, q = np.concatenate([lp[ordered], p[right][owner]]), np.concatenate([lq[ordered], child])
            if len(p):
                waiting.append((p, q))
    return np.cumsum(gained[:-1]) + alone, folded()
