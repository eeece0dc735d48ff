"""Sums over many overlapping sets of terms, each shared part of them added up once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Terms whose common occurrence is counted at once.
GROUP = 2048


class SumPlan(NamedTuple):
    """How to add: each new part is the sum of two earlier ones, each set the sum of its ``parts``.

    Numbers below ``n_terms`` are the terms themselves. ``ends`` tells where
    the parts of each set end.
    """

    n_terms: int
    left: np.ndarray
    right: np.ndarray
    parts: np.ndarray
    ends: np.ndarray

    def add_up(self, terms: np.ndarray) -> np.ndarray:
        """The sums of all sets (rows), given the values of the terms (rows) in many columns."""
        values = np.concatenate([terms, np.empty((len(self.left), terms.shape[1]), terms.dtype)])
        for k, (a, b) in enumerate(zip(self.left, self.right), self.n_terms):
            np.add(values[a], values[b], out=values[k])
        begins = np.concatenate([[0], self.ends[:-1]])
        return np.stack([values[self.parts[a:b]].sum(axis=0) for a, b in zip(begins, self.ends)])


def plan_sums(sets: list[np.ndarray], n_terms: int) -> SumPlan:
    """Find the pairs that most sets have in common, make each a part of its own, and repeat."""
    holds = np.zeros((len(sets), n_terms), np.float32)
    for row, terms in enumerate(sets):
        holds[row, terms] = 1
    names, made = np.arange(n_terms), []
    usual = np.argsort(-holds.sum(axis=0), kind="stable")
    usual = usual[holds[:, usual].sum(axis=0) > 1]
    done = [np.setdiff1d(names, usual)]
    columns = [holds[:, done[0]]]
    for at in range(0, len(usual), GROUP):
        name, part = usual[at:at + GROUP], holds[:, usual[at:at + GROUP]]
        while True:
            together = part.T @ part
            np.fill_diagonal(together, 0)
            partner = together.argmax(axis=1) if len(name) else name
            a = np.flatnonzero((partner[partner] == np.arange(len(name))) & (np.arange(len(name)) < partner))
            a = a[together[a, partner[a]] > 1]
            if not len(a):
                break
            b = partner[a]
            both = part[:, a] * part[:, b]
            fresh = n_terms + len(made) + np.arange(len(a))
            made += zip(name[a].tolist(), name[b].tolist())
            part[:, a] -= both
            part[:, b] -= both
            part, name = np.concatenate([part, both], axis=1), np.concatenate([name, fresh])
            several = part.sum(axis=0) > 1
            done.append(name[~several])
            columns.append(part[:, ~several])
            part, name = part[:, several], name[several]
        done.append(name)
        columns.append(part)
    held, names = np.concatenate(columns, axis=1) > 0, np.concatenate(done)
    pairs = np.array(made, np.int64).reshape(-1, 2)
    return SumPlan(n_terms, pairs[:, 0], pairs[:, 1], names[np.nonzero(held)[1]], np.cumsum(held.sum(axis=1)))
