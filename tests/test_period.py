from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rosterlens.period import Period


@pytest.mark.parametrize(
    ("today", "key"),
    [
        (date(2025, 1, 1), "20241001_to_20241231"),
        (date(2025, 3, 31), "20241001_to_20241231"),
        (date(2025, 4, 1), "20250101_to_20250331"),
        (date(2025, 9, 30), "20250401_to_20250630"),
        (date(2025, 12, 31), "20250701_to_20250930"),
    ],
)
def test_defaults_to_latest_closed_quarter(today, key):
    assert Period.from_arguments(None, None, today).key == key


def test_start_and_end_dates_default_independently():
    assert (
        Period.from_arguments("2024-2-9", None, date(2025, 12, 31)).key
        == "20240209_to_20250930"
    )


@pytest.mark.parametrize(
    "text",
    ["", "2025-02-30", "25-07-01", "2025-07-01 ", "7/1/2025", "0000-01-01", "20250701"],
)
def test_rejects_malformed_dates(text):
    with pytest.raises(ValueError):
        Period.from_arguments(text, None)


@given(st.dates(date(1900, 1, 1), date(2200, 1, 1)), st.integers(0, 2000))
def test_quarters_cover_period_without_gaps(start, days):
    period = Period(start, start + timedelta(days))
    quarters = period.quarters()
    assert quarters[0].start <= period.start <= quarters[0].end
    assert quarters[-1].start <= period.end <= quarters[-1].end
    assert all(
        later.start - earlier.end == timedelta(1)
        for earlier, later in zip(quarters, quarters[1:])
    )
    assert all(
        quarter.start.day == 1 and quarter.start.month % 3 == 1 for quarter in quarters
    )
