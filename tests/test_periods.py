"""Reporting periods for the reporting day 2024-07-01, stated as literal dates."""

from __future__ import annotations

from datetime import date

import pytest

from shoplens.functions import Period, add_months, last_days, last_months, trailing_year, twelve_calendar_months
from shoplens.operators.maintenance import snapshot_window
from shoplens.operators.overview import overview_days
from shoplens.plans.rfm import previous_year

TODAY = date(2024, 7, 1)


def test_periods():
    assert twelve_calendar_months(TODAY) == Period(date(2023, 7, 1), date(2024, 7, 1))
    assert len(twelve_calendar_months(TODAY).months()) == 12
    assert trailing_year(TODAY) == Period(date(2023, 6, 30), date(2024, 7, 1))
    assert len(trailing_year(TODAY).months()) == 13
    assert last_months(TODAY, 3).start == date(2024, 4, 1)
    assert last_months(TODAY, 6).start == date(2024, 1, 1)
    assert last_days(TODAY, 15) == Period(date(2024, 6, 16), date(2024, 7, 1))
    assert overview_days(TODAY).day_list() == [date(2024, 6, 29), date(2024, 6, 30)]
    assert previous_year(trailing_year(TODAY)) == Period(date(2022, 6, 30), date(2023, 6, 30))
    assert snapshot_window(date(2024, 6, 30)) == Period(date(2024, 6, 11), date(2024, 7, 1))


def test_calendar_arithmetic():
    assert add_months(date(2024, 3, 31), -1) == date(2024, 2, 29)
    assert add_months(date(2024, 1, 15), -13) == date(2022, 12, 15)
    assert Period.days(date(2024, 6, 1), date(2024, 6, 30)).end == date(2024, 7, 1)
    with pytest.raises(ValueError):
        Period.days(date(2024, 6, 2), date(2024, 6, 1))
