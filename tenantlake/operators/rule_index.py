"""An index that counts the rules whose port range and address block hold a flow.

A port range is cut into aligned stretches of 1, 2, 4, ... ports, so that a port
lies in at most one stretch of each length. Under each stretch lie the first and
last addresses of its rules, sorted. The rules that hold an address are those
that start no later, less those that ended before it: two binary searches,
however many rules there are and however they overlap.
"""

from __future__ import annotations

import numpy as np

ADDRESS_BITS = 32
LEVELS = 33  # lengths of stretches, for ports within 32 bits


class RuleIndex:
    """Built from arrays with one entry per rule: ``keys`` (what must be equal,
    as small numbers from 0), ``low`` and ``high`` port, ``first`` and ``last``
    address."""

    def __init__(self, keys, low, high, first, last):
        keys, low, high, first, last = (np.asarray(x, np.int64) for x in (keys, low, high, first, last))
        rule, left, right = np.arange(len(keys)), low, high + 1
        nodes, rules = [], []
        for level in range(LEVELS):
            going = left < right
            rule, left, right = rule[going], left[going], right[going]
            at_left = left & 1 == 1
            nodes.append(_node(keys[rule[at_left]], level, left[at_left]))
            rules.append(rule[at_left])
            left = left + at_left
            at_right = (right & 1 == 1) & (left < right)
            right = right - at_right
            nodes.append(_node(keys[rule[at_right]], level, right[at_right]))
            rules.append(rule[at_right])
            left, right = left >> 1, right >> 1
        rules = np.concatenate(rules)
        self._levels = [i for i in range(LEVELS) if len(nodes[2 * i]) or len(nodes[2 * i + 1])]
        self._nodes, place = np.unique(np.concatenate(nodes), return_inverse=True)
        self._firsts = np.sort(place << ADDRESS_BITS | first[rules])
        self._lasts = np.sort(place << ADDRESS_BITS | last[rules])

    def count(self, keys: np.ndarray, ports: np.ndarray, addresses: np.ndarray) -> np.ndarray:
        """Rules that hold each flow; none where its key is negative."""
        found = np.zeros(len(keys), np.int64)
        if not len(self._nodes):
            return found
        for level in self._levels:
            node = _node(keys, level, ports >> level)
            place = np.minimum(np.searchsorted(self._nodes, node), len(self._nodes) - 1)
            at = place << ADDRESS_BITS | addresses
            held = np.searchsorted(self._firsts, at, "right") - np.searchsorted(self._lasts, at, "left")
            found += np.where((self._nodes[place] == node) & (keys >= 0), held, 0)
        return found


def _node(keys: np.ndarray, level: int, stretch: np.ndarray) -> np.ndarray:
    """One number for a key (below 2^24) and a stretch of ports."""
    return (keys * 64 + level << 33) + stretch + (1 << 32)
