"""Trees as balanced parentheses, with range minima of the excess for navigation."""

from __future__ import annotations

import numpy as np

_FAN = 16


class Parentheses:
    """A tree in preorder: an opening bit when a node is entered, a closing one when it is left.

    The excess is the number of open nodes at each place.  Blocks of places keep their smallest
    excess, blocks of blocks as well, so the end of a subtree is found in a few steps.
    """

    def __init__(self, opening: np.ndarray):
        self.opens = np.flatnonzero(opening)
        excess = np.cumsum(np.where(opening, 1, -1)).astype(np.int32)
        self._levels = []
        while True:
            padding = np.full(-len(excess) % _FAN, np.iinfo(np.int32).max, np.int32)
            blocks = np.concatenate([excess, padding]).reshape(-1, _FAN)
            self._levels.append(blocks)
            if len(blocks) <= 1:
                break
            excess = blocks.min(axis=1)
        leaf = np.append(opening[:-1] & ~opening[1:], False)
        self._leaves = np.concatenate([[0], np.cumsum(leaf)])
        self.closes = self._find_closes()

    def _find_closes(self) -> np.ndarray:
        """For every opening place the first later one with a smaller excess."""
        out = np.empty(len(self.opens), np.int64)
        todo, at = np.arange(len(self.opens)), self.opens
        limit = self._levels[0].reshape(-1)[self.opens]
        for height, blocks in enumerate(self._levels):
            block = at // _FAN
            lower = (blocks[block] < limit[todo][:, None]) & (np.arange(_FAN) > (at % _FAN)[:, None])
            hit = lower.any(axis=1)
            found = block[hit] * _FAN + lower[hit].argmax(axis=1)
            for below in reversed(self._levels[:height]):
                found = found * _FAN + (below[found] < limit[todo[hit]][:, None]).argmax(axis=1)
            out[todo[hit]] = found
            todo, at = todo[~hit], block[~hit]
        return out

    def sizes(self) -> np.ndarray:
        """Nodes in the subtree of every node, itself included."""
        return (self.closes - self.opens + 1) // 2

    def leaves(self) -> np.ndarray:
        """Childless nodes in the subtree of every node: adjacent pairs of an opening and a closing bit."""
        return self._leaves[self.closes] - self._leaves[self.opens]
