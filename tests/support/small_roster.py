"""A synthetic roster of eleven sites, small enough to compute the expected report by hand."""

from datetime import date

from rosterlens.period import Period
from rosterlens.schema import DATE_COLUMNS, NUMBER_COLUMNS, SHEET_COLUMNS
from tests.support.tables import at

PERIOD = Period(date(2025, 7, 1), date(2025, 9, 30))

# Rows 5 and 11 are inactive. Row 3 ends on the first day of the period, and row 6 starts after the period ends.
_CSV_ROWS = """\
BTO,Alpha,Ana,Denver,CO,USA,39.75,-105.0,2025-01-15,2025-08-01,2025-08-15,Yes,3,2025-09-01,Yes,Low
BTO,Alpha,Ana,Denver,CO,USA,39.75,-105.0,2025-01-01,2025-09-01,2025-08-15,Yes,2,,Yes,High
BTO,Alpha,Ana,,,USA,40.0,-100.0,2025-02-01,2025-07-01,2025-08-15,No,,,No,High
BTO,Alpha,Ana,Denver,CO,,39.75,-105.0,2025-02-01,2025-08-01,2025-08-15,Dropout,1,,,
BTO,Alpha,Ana,Denver,CO,USA,39.75,-105.0,2024-01-01,2025-06-30,2025-08-15,Yes,100,2025-01-01,Yes,High
FEMP,Beta,Bo,Quito,P,ECU,0.0,-78.5,2026-01-01,2026-06-30,,No,4,2026-02-01,No,
ITO,Gamma,,Austin,TX,USA,30.25,-97.75,2025-03-01,2025-12-31,2025-10-01,yes,7,,Yes,Medium
SCEP,Delta,Di,Reno,NV,USA,,-119.75,,2025-10-31,2025-09-20,No,5,,Yes,
OTHER,Eps,Ed,Salem,OR,USA,45.0,-123.0,2025-04-01,2025-11-30,,Yes,6,2025-08-01,No,Low
OTHER,Eps,Ed,Salem,OR,USA,45.0,-123.0,2025-05-01,2025-11-30,,No,1,2025-08-02,No,Low
BTO,Zeta,Ana,Denver,CO,USA,39.75,-105.0,2025-01-01,,,Yes,50,,No,Low
"""
_PARSERS = {**dict.fromkeys(DATE_COLUMNS, at), **dict.fromkeys(NUMBER_COLUMNS, float)}

SITES = [
    {
        name: _PARSERS.get(name, str)(text)
        for name, text in zip(SHEET_COLUMNS, line.split(","))
        if text
    }
    for line in _CSV_ROWS.splitlines()
]
