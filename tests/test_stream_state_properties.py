"""The streaming acceptance rule against a row-by-row loop."""

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.streaming.state import accept_newer


def _loop(dates, last):
    accepted, out = last, []
    for d in dates:
        ok = accepted is None or d > accepted
        out.append(ok)
        if ok:
            accepted = d
    return out


@settings(max_examples=200, deadline=None)
@given(st.lists(st.dates(dt.date(2020, 1, 1), dt.date(2020, 3, 1)), max_size=40),
       st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 3, 1))))
def test_accept_newer_matches_a_loop(dates, last):
    got = accept_newer(np.array(dates, dtype=object), last).tolist()
    assert got == _loop(dates, last)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.dates(dt.date(2020, 1, 1), dt.date(2020, 3, 1)), min_size=1, max_size=40),
       st.integers(min_value=0, max_value=40))
def test_batch_boundaries_do_not_change_acceptance(dates, cut):
    cut = min(cut, len(dates))
    whole = _loop(dates, None)
    first = accept_newer(np.array(dates[:cut], dtype=object), None).tolist()
    kept = [d for d, ok in zip(dates[:cut], first) if ok]
    second = accept_newer(np.array(dates[cut:], dtype=object), max(kept) if kept else None).tolist()
    assert first + second == whole
