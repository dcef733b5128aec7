"""Alignment of a short word sequence with a stretch of a longer one."""

from __future__ import annotations

import numpy as np


def _last_row(pattern: np.ndarray, words: np.ndarray, most: int) -> np.ndarray:
    """Least edits between ``pattern`` and any stretch of ``words`` that ends before each position.

    Only the band of cells that an alignment with at most ``most`` edits can pass is computed; higher
    numbers of edits may be given too high.
    """
    count, out = len(words), len(pattern) + len(words) + 1
    latest = count - len(pattern) + most  # where a match may begin at the latest
    steps = np.arange(count + 1)
    row = np.where(steps <= latest, 0, out)
    for at, word in enumerate(pattern, 1):
        low, high = max(0, at - most), min(count, latest + at + most)
        if low > high:
            return np.full(count + 1, out)
        changed = row[low:high + 1] + 1
        left = max(low, 1)
        changed[left - low:] = np.minimum(changed[left - low:], row[left - 1:high] + (words[left - 1:high] != word))
        row[low:high + 1] = np.minimum.accumulate(changed - steps[low:high + 1]) + steps[low:high + 1]
        row[:low] = out
    return row


def best_alignment(pattern: np.ndarray, words: np.ndarray, most: int) -> tuple[int, int, int]:
    """Word edits, start and end of the stretch of ``words`` that is closest to ``pattern``.

    Exact if it has at most ``most`` edits; otherwise the edits given are more than ``most``.
    """
    if len(pattern) <= len(words) and np.array_equal(pattern, words[:len(pattern)]):
        return 0, 0, len(pattern)
    row = _last_row(pattern, words, most)
    end = int(row.argmin())
    if row[end] > most:
        return int(row[end]), end, end
    back = _last_row(pattern[::-1], words[:end][::-1], most)
    return int(row[end]), end - int(back.argmin()), end
