"""Alignment ends worked out together, against those worked out one by one."""

import numpy as np

from churnkit.llm.passages import _ends, _extend


def test_ends_found_together_equal_those_found_one_by_one():
    draw = np.random.default_rng(3)
    # Made up: two texts of 400 words that mostly agree, one behind the other.
    one = draw.integers(0, 50, 400).astype(np.uint16)
    other = np.where(draw.random(400) < 0.05, 99, one).astype(np.uint16)
    words = np.concatenate([one, other])
    places = np.arange(400)

    onward = _ends(words, places, places + 400, 400 - places, 1)
    back = _ends(words, places, places + 400, places + 1, -1)

    for at in places:
        assert (onward[0][at], onward[1][at]) == _extend(one[at:], other[at:])
        assert (back[0][at], back[1][at]) == _extend(one[at::-1], other[at::-1])
    assert max(onward[0]) > 32  # some reach beyond the first look
    assert _ends(words, np.array([399]), np.array([799]), np.array([0]), 1)[0].tolist() == [0]
