"""Suffix order and repeated strings against plain sorting and counting, on made-up bytes."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stratus.llm.suffixes import repeated_places, suffix_order

letters = st.lists(st.sampled_from([0, 1, 97, 98, 255]), max_size=120).map(bytes)


@settings(max_examples=150, deadline=None)
@given(letters, st.integers(1, 6))
def test_order_is_that_of_sorted_suffixes(text, times):
    text = text * times
    got = suffix_order(np.frombuffer(text, np.uint8), len(text) + 8)
    # Beyond the text zeros follow, so suffixes that differ in trailing zeros only may come in either order.
    assert sorted(got) == list(range(len(text)))
    cut = [text[i:].rstrip(b"\0") for i in got]
    assert cut == sorted(cut)


@settings(max_examples=150, deadline=None)
@given(letters, st.integers(1, 5), st.integers(1, 150))
def test_repeated_strings_are_those_counted_twice(text, times, length):
    text = text.replace(b"\0", b"c") * times
    count = Counter(text[i:i + length] for i in range(len(text) - length + 1))
    want = [i + length <= len(text) and count[text[i:i + length]] > 1 for i in range(len(text))]
    assert repeated_places(np.frombuffer(text, np.uint8), length).tolist() == want
