"""Longest previous factors against a direct search."""

import time

import numpy as np

from claimlens.llm import passages


def test_previous_smaller_values():
    random = np.random.default_rng(1)
    for values in ([], [3], [1, 2, 3], [3, 2, 1], [2, 2, 1, 2], random.integers(0, 50, 300).tolist()):
        want = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(len(values))]
        assert passages.previous_smaller(np.array(values, np.int64)).tolist() == want


def test_previous_factors_match_a_direct_search():
    random = np.random.default_rng(2)
    part = random.integers(97, 99, 130, dtype=np.uint8)
    text = np.concatenate([part, random.integers(97, 99, 150, dtype=np.uint8), part[:120], np.full(210, 97, np.uint8), part[5:]])
    at = np.arange(len(text) - passages.LENGTH + 1)
    places = random.permutation(len(at)) // 2  # some suffixes share a position
    raw = text.tobytes()

    def shared(a: int, b: int) -> int:
        return next((n for n in range(passages.LENGTH) if raw[a + n] != raw[b + n]), passages.LENGTH)

    want = [max((shared(i, j) for j in at if places[j] < places[i]), default=0) for i in at]
    assert passages.previous_factors(text, at, places).tolist() == want


def test_previous_factors_of_one_repeated_byte_take_no_long_walk():
    text = np.full(1 << 20, 97, np.uint8)
    at = np.arange(len(text) - passages.LENGTH + 1)
    began = time.monotonic()
    factors = passages.previous_factors(text, at, at)
    assert factors[0] == 0 and (factors[1:] == passages.LENGTH).all()
    assert time.monotonic() - began < 30
