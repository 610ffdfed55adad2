"""A tree as balanced parentheses, with a range min-max tree over blocks of its excess.

Every node is an opening parenthesis, its subtree, and a closing one. The excess at a place
is the number of nodes open there. Minima over blocks, and over pairs of blocks above them,
lead from an opening parenthesis to the closing one without reading what lies between.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64


class Parentheses:
    """Balanced parentheses, given as an array that is true where one opens."""

    def __init__(self, opens: np.ndarray):
        self.excess = np.cumsum(np.where(opens, 1, -1))
        blocks = -(-len(opens) // BLOCK)
        padded = np.full(blocks * BLOCK, np.iinfo(np.int64).max)
        padded[: len(opens)] = self.excess
        self.minima = [padded.reshape(-1, BLOCK).min(axis=1)]
        while len(low := self.minima[-1]) > 1:
            even = np.append(low, np.iinfo(np.int64).max) if len(low) % 2 else low
            self.minima.append(even.reshape(-1, 2).min(axis=1))
        pairs = np.append(opens[:-1] & ~opens[1:], False)
        self.leaf_rank = np.cumsum(pairs)

    def _scan(self, start: np.ndarray, goal: np.ndarray) -> np.ndarray:
        """The first place from `start` to the end of its block with the goal excess, or -1."""
        found = np.full(len(start), -1)
        live, at = np.arange(len(start)), start.copy()
        stop = np.minimum((start // BLOCK + 1) * BLOCK, len(self.excess))
        while len(live := live[at[live] < stop[live]]):
            hit = self.excess[at[live]] == goal[live]
            found[live[hit]] = at[live[hit]]
            live = live[~hit]
            at[live] += 1
        return found

    def find_close(self, opened: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one."""
        goal = self.excess[opened] - 1
        closed = self._scan(opened, goal)
        far = np.flatnonzero(closed < 0)
        node, level = opened[far] // BLOCK, np.zeros(len(far), np.int64)
        climbing = np.arange(len(far))
        for height, low in enumerate(self.minima):
            right = node[climbing] + 1
            hit = (right % 2 == 1) & (right < len(low))
            hit[hit] = low[right[hit]] <= goal[far[climbing[hit]]]
            node[climbing[hit]], level[climbing[hit]] = right[hit], height
            climbing = climbing[~hit]
            node[climbing] //= 2
        for height in range(len(self.minima) - 1, 0, -1):
            falling = np.flatnonzero(level == height)
            left = 2 * node[falling]
            node[falling] = left + (self.minima[height - 1][left] > goal[far[falling]])
            level[falling] = height - 1
        closed[far] = self._scan(node * BLOCK, goal[far])
        return closed

    def leaves(self, opened: np.ndarray, closed: np.ndarray) -> np.ndarray:
        """The number of leaves between matching parentheses, both included."""
        return self.leaf_rank[closed] - self.leaf_rank[opened] + (opened + 1 == closed)
