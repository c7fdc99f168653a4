"""A semi-Markov conditional random field: weights of whole spans, learnt from labelled stretches of atoms.

A stretch of atoms (words, digit groups) is divided into spans of candidates
and single atoms outside of any.  A division's score is the sum of its spans'
weights, and its probability is in proportion to the exponential of that.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

STEPS = 300
PENALTY = 0.02
"""Cost of squared weights for each stretch learnt from, so that no feature is trusted without evidence."""

BIAS = 1.0
"""What an atom outside of any span counts, so that spans need evidence."""


@dataclass(frozen=True)
class Field:
    """The weight of every feature; others count 0."""

    weights: dict[str, float]

    def best(self, atoms: int, spans: Sequence[tuple[int, int, Sequence[str]]]) -> list[int]:
        """Which of the candidates (first atom, atom after, features) the most probable division takes, in order."""
        starting: dict[int, list[int]] = {}
        for number, (first, _, _) in enumerate(spans):
            starting.setdefault(first, []).append(number)
        value, chosen = [0.0] * (atoms + 1), [-1] * atoms
        for at in range(atoms - 1, -1, -1) if spans else ():
            value[at] = value[at + 1] + BIAS
            for number in starting.get(at, ()):
                _, end, features = spans[number]
                score = value[end] + sum(self.weights.get(f, 0.0) for f in features)
                if score > value[at]:
                    value[at], chosen[at] = score, number
        taken, at = [], 0
        while spans and at < atoms:
            if chosen[at] >= 0:
                taken.append(chosen[at])
            at = spans[chosen[at]][1] if chosen[at] >= 0 else at + 1
        return taken


def learn(stretches: Mapping[tuple[int, tuple[tuple[int, int, tuple[str, ...], bool], ...]], int]) -> Field:
    """The field under which the labelled divisions are most probable, less a penalty for large weights.

    Each stretch is its number of atoms and its candidates (first atom, atom
    after, features, whether it is a true span), and maps to how often it
    occurs.  The sums over all divisions run from left to right and back, over
    all stretches at once.
    """
    often = np.array([n for s, n in stretches.items() if s[1]], float)
    stretches = [s for s in stretches if s[1]]
    names = sorted({f for _, spans in stretches for *_, features, _ in spans for f in features})
    if not names:
        return Field({})
    number = {name: i for i, name in enumerate(names)}
    row, first, end, true, span_of, feature = [], [], [], [], [], []
    for i, (_, spans) in enumerate(stretches):
        for a, b, features, label in spans:
            span_of += [len(row)] * len(features)
            feature += [number[f] for f in features]
            row.append(i), first.append(a), end.append(b), true.append(label)
    row, first, end, true, span_of, feature = map(np.array, (row, first, end, true, span_of, feature))
    sizes = np.array([atoms for atoms, _ in stretches])
    longest = int(sizes.max())
    by_end = [np.flatnonzero(end == t) for t in range(longest + 1)]
    by_first = [np.flatnonzero(first == t) for t in range(longest + 1)]
    weights, momentum, spread = np.zeros(len(names)), np.zeros(len(names)), np.zeros(len(names))
    for step in range(1, STEPS + 1):
        scores = np.bincount(span_of, weights[feature], len(row))
        before = np.zeros((len(sizes), longest + 1))
        for t in range(1, longest + 1):
            before[:, t] = before[:, t - 1] + BIAS
            s = by_end[t]
            np.logaddexp.at(before[:, t], row[s], before[row[s], first[s]] + scores[s])
        after = np.where(np.arange(longest + 1) == sizes[:, None], 0.0, -np.inf)
        for t in range(longest - 1, -1, -1):
            after[:, t] = np.logaddexp(after[:, t], after[:, t + 1] + BIAS)
            s = by_first[t]
            np.logaddexp.at(after[:, t], row[s], after[row[s], end[s]] + scores[s])
        expected = np.exp(before[row, first] + scores + after[row, end] - after[row, 0])
        slope = np.bincount(feature, ((true - expected) * often[row])[span_of], len(names)) / often.sum() - PENALTY * weights / often.sum() ** 0.5
        momentum = 0.9 * momentum + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        weights = weights + 0.1 * (momentum / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return Field({name: float(w) for name, w in zip(names, weights, strict=True)})
