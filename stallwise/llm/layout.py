"""Convert a packing plan into a sequence layout, splitting pieces to fill unused space.

Some inputs cannot be packed tightly, for example when every piece is just over half the capacity.
The least-filled sequences are then removed, and their pieces are split across the largest gaps.

Whole and split pieces use the same offset arithmetic. The pieces of an allocation (a *lot*) are
logically concatenated, and a :class:`CellRange` divides a range of those offsets into equal-width
cells, each mapped to a slot in one sequence. If cell width equals piece size, no piece is split.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Allocation(NamedTuple):
    """A group of pieces with the same size class and placement rule."""

    size_class: int
    count: int
    lot: int


class CellRange(NamedTuple):
    """Cells assigned round-robin to ``uses`` sequences, advancing one slot per round."""

    lot: int
    # Offset of the first cell relative to the start of the lot's concatenated pieces.
    shift: int
    width: int
    cells: int
    first_sequence: int
    uses: int
    first_slot: int


def build_layout(
    sizes: np.ndarray,
    plan: Sequence[tuple[np.ndarray, int]],
    capacity: int,
    max_padding: float,
) -> tuple[list[Allocation], list[CellRange]]:
    """Place all pieces in a plan, removing only as many sequences as ``max_padding`` requires.

    Within a sequence, pieces are ordered longest first, followed by any that fill the remaining gap.
    """
    total_size = sum(int(pattern @ sizes) * uses for pattern, uses in plan)
    max_sequences = max(
        -(-total_size // capacity), int(total_size / (capacity * (1 - max_padding)))
    )
    excess = max(sum(uses for _, uses in plan) - max_sequences, 0)

    allocations, cell_ranges, gaps = [], [], []
    unassigned = np.zeros_like(sizes)
    first_sequence = 0
    gap_total = 0
    for pattern, planned_uses in sorted(plan, key=lambda entry: entry[0] @ sizes):
        removed = min(planned_uses, excess)
        unassigned, excess, uses = (
            unassigned + removed * pattern,
            excess - removed,
            planned_uses - removed,
        )
        slot = 0
        for class_idx in np.flatnonzero(pattern * uses)[::-1]:
            num_cells = pattern[class_idx] * uses
            cell_ranges.append(
                CellRange(
                    len(allocations),
                    0,
                    sizes[class_idx],
                    num_cells,
                    first_sequence,
                    uses,
                    slot,
                )
            )
            allocations.append(
                Allocation(sizes[class_idx], num_cells, len(allocations))
            )
            slot += pattern[class_idx]
        gap_width = capacity - pattern @ sizes
        gaps.append(
            CellRange(-1, gap_total, gap_width, uses, first_sequence, uses, slot)
        )
        first_sequence = first_sequence + uses
        gap_total = gap_total + gap_width * uses

    start = 0
    for class_idx in np.flatnonzero(unassigned)[::-1]:
        stop = start + sizes[class_idx] * unassigned[class_idx]
        cell_ranges += [
            gap._replace(lot=len(allocations), shift=gap.shift - start)
            for gap in gaps
            if max(start, gap.shift) < min(stop, gap.shift + gap.width * gap.cells)
        ]
        allocations.append(
            Allocation(sizes[class_idx], unassigned[class_idx], len(allocations))
        )
        start = stop
    return allocations, cell_ranges
