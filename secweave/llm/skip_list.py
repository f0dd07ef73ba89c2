"""An indexable skip list (Pugh, 1990) over text units, with vectorized construction and search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# On average, one in FAN_OUT nodes is promoted to the next level.
FAN_OUT = 8


class Widths(NamedTuple):
    """Lengths of text spans in units, code points and bytes."""

    units: np.ndarray
    code_points: np.ndarray
    bytes: np.ndarray


class Lane(NamedTuple):
    """One skip list level: each node's link width and its index in the lane below, from left to right."""

    widths: Widths
    down: np.ndarray | None


class SkipList:
    """A sequence of text units that supports lookup by rank in logarithmic time.

    The bottom lane links every unit to the next. Each link in a higher lane spans several links of the lane
    below and stores the sum of their widths. The choice of promoted nodes affects only performance.
    """

    def __init__(self, code_points: np.ndarray, n_bytes: np.ndarray):
        """Build the skip list from each unit's length in code points and bytes."""
        rng = np.random.default_rng(0)
        self.lanes = [
            Lane(Widths(np.ones(len(n_bytes), np.uint8), code_points, n_bytes), None)
        ]
        while (n_nodes := len(self.lanes[-1].widths.units)) > FAN_OUT:
            candidates = np.cumsum(rng.geometric(1 / FAN_OUT, n_nodes // (FAN_OUT - 1)))
            promoted = np.append(0, candidates[: np.searchsorted(candidates, n_nodes)])
            link_widths = (
                np.add.reduceat(width, promoted, dtype=np.int64)
                for width in self.lanes[-1].widths
            )
            self.lanes.append(Lane(Widths(*link_widths), promoted))

    def before(self, ranks: np.ndarray) -> Widths:
        """Return the total widths of the units before each rank. Ranks range from 0 to the number of units.

        Each search sums link widths until the next link would overshoot its rank, then descends one lane.
        """
        offsets = Widths(*np.zeros((3, len(ranks)), np.int64))
        node = np.zeros(len(ranks), np.int64)
        for lane in reversed(self.lanes):
            active = np.flatnonzero(offsets.units < ranks)
            while len(active):
                active = active[
                    offsets.units[active] + lane.widths.units[node[active]]
                    <= ranks[active]
                ]
                for offset, width in zip(offsets, lane.widths):
                    offset[active] += width[node[active]]
                node[active] += 1
                active = active[offsets.units[active] < ranks[active]]
            if lane.down is not None:
                # Clipping is safe because only a finished search can be past the end of the lane.
                node = lane.down.take(node, mode="clip")
        return offsets
