"""Sample trade files and expected rows, shared by the tests of jobs that read the CSV feed."""

from datetime import datetime
from decimal import Decimal

HEADER = "guid,trade_type,amount,ccy,trade_date,trader_id,cpty_id\n"

TRADE_FILES = {
    "2021/07/a.csv": HEADER
    + "g1,FXSPOT,100.005,EUR,03-07-2021,1,5\n"
    + "g1,FXSPOT,100.005,EUR,03-07-2021,1,5\n"
    + 'g2,"FX, ""far""",n/a,DKK,00-07-2021,T42,4294967296\n',
    "desk/b.csv": HEADER
    + ",FXSPOT , 50, EUR, 04-07-2021, 001, null\n"
    + "G1,FXFWD,-1E1,EURO,03/07/2021,2,6\n"
    + ",,,,,,\n",
}

# Expected rows when TRADE_FILES is read as strings, before cleaning.
RAW_ROWS = [
    ("g1", "FXSPOT", "100.005", "EUR", "03-07-2021", "1", "5"),
    ("g1", "FXSPOT", "100.005", "EUR", "03-07-2021", "1", "5"),
    ("g2", 'FX, "far"', "n/a", "DKK", "00-07-2021", "T42", "4294967296"),
    (None, "FXSPOT ", " 50", " EUR", " 04-07-2021", " 001", " null"),
    ("G1", "FXFWD", "-1E1", "EURO", "03/07/2021", "2", "6"),
    (None,) * 7,
]

# Expected rows in the trade table: those within its column widths, cleaned and cast.
BOOKED_ROWS = [
    ("FXSPOT", Decimal("100.01"), "EUR", datetime(2021, 7, 3), 1, 5),
    ("FXSPOT", Decimal("100.01"), "EUR", datetime(2021, 7, 3), 1, 5),
    ('FX, "far"', None, "DKK", None, None, None),
    ("FXSPOT ", Decimal(50), "EUR", datetime(2021, 7, 4), 1, None),
    (None,) * 6,
]
