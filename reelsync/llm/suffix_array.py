"""Minimizers and the enhanced suffix array for one partition of a corpus.

Every window of ``width`` bytes has an anchor (its minimizer): the position whose next eight bytes have the smallest
hash (Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004). Identical windows have
their anchors at the same offset, so the seed bytes at the anchor determine a window's suffix array partition.
Consecutive windows usually share an anchor and are shuffled together as one *context*, in which the anchor is ``lead``
bytes from the start.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reelsync.llm.arrays import (
    GOLDEN,
    sliding_uint64,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from reelsync.llm.texts import TextBatch, hash_ranges

# This byte never occurs in valid UTF-8. It pads contexts and is always treated as a mismatch, even against itself.
PADDING_BYTE = 0xFF
WINDOWS_PER_STEP = 1 << 15


def seed_length(width: int) -> int:
    """Return the seed length for a window width. Longer seeds match less by chance; shorter ones give fewer anchors."""
    return max(8, width // 3 - 1)


class Anchors(NamedTuple):
    """Per-anchor arrays: text index, offset of the first window in that text, window count, lead and seed hash."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    leads: np.ndarray
    seeds: np.ndarray


def find_anchors(texts: TextBatch, width: int) -> Anchors:
    """Return the anchors of all windows that do not cross a text boundary."""
    num_candidates = width - seed_length(width) + 1
    blocks = sliding_uint64(texts.data)
    minimizers = np.full(len(blocks) + 1, -1, np.int32)
    positions = np.arange(WINDOWS_PER_STEP + num_candidates, dtype=np.uint64)
    for start in range(0, len(blocks) - width + 1, WINDOWS_PER_STEP):
        minima = (
            blocks[start : start + WINDOWS_PER_STEP + num_candidates - 1] * GOLDEN
            >> np.uint64(32)
            << np.uint64(32)
        )
        minima |= positions[: len(minima)]
        span = 1
        while span < num_candidates:
            shift = min(span, num_candidates - span)
            minima = np.minimum(minima[:-shift], minima[shift:])
            span = span + shift
        minimizers[start : start + len(minima)] = minima.astype(np.int32) + start
    tail_lengths = np.minimum(np.diff(texts.offsets), width - 1)
    minimizers[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = -1

    bounds = np.flatnonzero(run_start_mask(minimizers))
    valid_runs = np.flatnonzero(minimizers[bounds] >= 0)
    starts = bounds[valid_runs]
    anchors = minimizers[bounds[valid_runs]].astype(np.int64)
    text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    seeds = hash_ranges(texts.data, anchors, anchors + seed_length(width)).view(
        np.int64
    )
    return Anchors(
        text_indices,
        starts - texts.offsets[text_indices],
        bounds[valid_runs + 1] - starts,
        anchors - starts,
        seeds,
    )


class SuffixArray:
    """Suffix array over the contexts of complete buckets, with longest common prefix (LCP) lengths and preceding bytes.

    Suffix ``i`` starts ``shifts[i]`` bytes into context ``rows[i]`` and has ``lengths[i]`` bytes. The array is sparse:
    a maximal repeat can only start where two contexts in a bucket diverge to the left of their anchor, or at the
    start of a context, so only those suffixes are sorted.
    """

    def __init__(
        self, buckets: np.ndarray, leads: np.ndarray, contexts: TextBatch, width: int
    ):
        max_lead = width - seed_length(width)
        sizes = np.diff(contexts.offsets)
        anchor = max_lead + 1
        max_length = max_lead + width
        aligned = np.full((len(leads), anchor + max_length + 1), PADDING_BYTE, np.uint8)
        aligned[
            offsets_to_parent_indices(contexts.offsets),
            concat_ranges(anchor - leads, sizes),
        ] = contexts.data
        buckets = np.cumsum(run_start_mask(buckets)) - 1

        order, left_lcp = _sort_with_lcp(buckets, aligned[:, anchor - 1 :: -1])
        is_branch_point = np.zeros((len(leads), max_lead + 2), bool)
        is_branch_point[buckets[order], left_lcp[:-1]] = True
        max_left_lcp = np.maximum(left_lcp[:-1], left_lcp[1:])[np.argsort(order)]
        distance = np.arange(max_lead + 1)
        suffix_mask = (
            is_branch_point[buckets, :-1]
            & (distance <= max_left_lcp[:, None])
            & (distance >= (width + leads - sizes)[:, None])
        )
        suffix_mask[np.arange(len(leads)), leads] = True

        rows, distances = np.nonzero(suffix_mask)
        suffixes = np.lib.stride_tricks.sliding_window_view(
            aligned, max_length + 1, axis=1
        )[rows, anchor - distances]
        order, lcp = _sort_with_lcp(buckets[rows] * anchor + distances, suffixes)
        self.rows = rows[order]
        self.shifts = (leads[rows] - distances)[order]
        self.lengths = sizes[self.rows] - self.shifts
        self.common = np.where(lcp >= width, lcp, 0)
        self.before = aligned[rows, anchor - distances - 1][order]

    def maximal_repeats(self) -> np.ndarray:
        """Return ``(length, start, end)`` for the suffix range of each maximal repeat of at least ``width`` bytes.

        A single stack-based scan traverses the LCP interval tree bottom-up (Abouelhoda, Kurtz and Ohlebusch,
        "Replacing suffix trees with enhanced suffix arrays", 2004). Every interval is right-maximal, and is also
        left-maximal if the bytes preceding its suffixes differ.
        """
        change_counts = np.cumsum(
            run_start_mask(self.before) | (self.before == PADDING_BYTE)
        ).tolist()
        bounds = np.flatnonzero(np.diff(self.common)) + 1
        repeats, stack = [], [(0, 0)]
        for end, depth in zip(
            bounds.tolist(), self.common[bounds].tolist(), strict=True
        ):
            start = end - 1
            while stack[-1][0] > depth:
                length, start = stack.pop()
                if change_counts[end - 1] > change_counts[start]:
                    repeats.append((length, start, end))
            if stack[-1][0] < depth:
                stack.append((depth, start))
        return np.array(repeats, np.int64).reshape(-1, 3)


def _sort_with_lcp(
    groups: np.ndarray, strings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of byte rows within their groups, and each row's LCP length with the previous row.

    The LCP length is -1 for the first row of each group, and a -1 sentinel follows the last row.
    """
    sort_keys = np.hstack([groups.astype(">u4").view(np.uint8).reshape(-1, 4), strings])
    order = np.argsort(sort_keys.view(f"S{sort_keys.shape[1]}")[:, 0], kind="stable")
    non_first_rows = np.flatnonzero(~run_start_mask(groups[order]))
    current = strings[order[non_first_rows]]
    previous = strings[order[non_first_rows - 1]]
    lcp = np.full(len(order) + 1, -1)
    lcp[non_first_rows] = ((current != previous) | (current == PADDING_BYTE)).argmax(
        axis=1
    )
    return order, lcp
