import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.suffix_array import common_prefixes, suffix_array


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.binary(max_size=60), st.text("ab", max_size=60).map(str.encode), st.text("abc", max_size=20).map(lambda x: x.encode() * 3)))
def test_order_and_common_prefixes(data):
    order = suffix_array(np.frombuffer(data, np.uint8))
    want = sorted(range(len(data)), key=lambda i: data[i:])
    assert order.tolist() == want
    shared, before = common_prefixes(np.frombuffer(data, np.uint8), order)
    for a, b in zip(want, want[1:]):
        n = next((k for k, (x, y) in enumerate(zip(data[a:], data[b:])) if x != y), len(data) - max(a, b))
        assert (before[b], shared[b]) == (a, n)
