"""Repeated windows in slices of every small size."""

import numpy as np
import pytest

from chatlytics.llm import substring_dedup, suffix_dedup
from chatlytics.llm.repeats import anchors


@pytest.mark.parametrize("windows,most", [(suffix_dedup.WINDOWS, 420), (substring_dedup.WINDOWS, 40)])
def test_single_short_text(windows, most):
    """A task may get one text only, shorter than a window or barely longer."""
    tokens = np.random.default_rng(8).integers(1, 2**63, most, np.uint64)
    for size in range(most + 1):
        owner, pos, _, _ = anchors(tokens[:size], np.array([0]), np.array([size]), windows)
        assert len(pos) == len(owner)
        assert (len(pos) > 0) == (size >= windows.length)
        assert all(0 <= p <= size - windows.run for p in pos)


def test_two_short_texts_have_no_common_window():
    tokens = np.arange(1, 13, dtype=np.uint64)
    owner, *_ = anchors(tokens, np.array([0, 6]), np.array([6, 12]), substring_dedup.WINDOWS)
    assert not len(owner)
