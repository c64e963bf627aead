"""Test rows for each back-office table, covering edge cases in the data cleaning rules.

All names, personal ID numbers and malformed records are synthetic.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import cycle

BIG_ID = 2**53 + 1


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


TEXTS = [
    "FXSPOT",
    None,
    "",
    " ",
    " padded ",
    "tab\t",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "two\nlines",
    "windows\r\nlines",
    "lone\rreturn",
    "#not a comment",
    "Ærø 東京 🙂",
    "x" * 30,
    "🙂" * 30,
    "x" * 31,
    "long " * 2000,
    "trade_type",
]
AMOUNTS = [
    "100",
    " 12.345",
    "-12.345",
    "0.004",
    "+4000",
    "1.5E6",
    "5e-3",
    ".5",
    "7.",
    "12\t",
    "1,200.00",
    "n/a",
    "NaN",
    "١٢",
    "",
    None,
    "9999999999999999.99",
    "9999999999999999.995",
    "1234567890123456789012",
    "1e400",
    "- 5",
    "0x10",
    "1_000",
]
CURRENCIES = ["DKK", " DKK", "DKK ", "dkk", "USD\t", "EURO", "", " ", None]
CURRENCIES += ["001", "a/b", "Ø%=", "EUR"]
DATES = [
    "15-06-2021",
    " 15-06-2021 ",
    "15-6-2021",
    "30-02-2021",
    "29-02-2020",
    "00-05-2021",
    "12-00-2021",
    "2021/06/15",
    "15-06-2021\t",
    "31-12-1969",
    "01-06-2021",
    "15-06-21",
    "",
    None,
]
IDS = [
    "17",
    " 17",
    "009",
    "+23",
    "-1",
    "8.0",
    "T42",
    " null",
    "2147483647",
    "2147483648",
    "",
    None,
]
GUIDS = [
    "aa-01",
    "AA-01",
    " aa-01",
    "bb-02",
    "",
    None,
    "cc-03",
    "-",
    "dd-04",
    "ee-05",
    " ",
]

_TRADE_ROWS = [
    fields[1:]
    for fields in zip(
        range(120),
        *map(cycle, (GUIDS, TEXTS, AMOUNTS, CURRENCIES, DATES, IDS)),
        cycle(["1", "2", "3", "77", "1", *IDS]),
    )
]
_VALID_TRADE_ROW = ("ff-06", " FXSPOT", " 10.5", " DKK", " 15-06-2021", " 3", " null")
_TRADE_ROWS += [_VALID_TRADE_ROW, (None,) * 7, *_TRADE_ROWS[:12], _VALID_TRADE_ROW]

FX_TRADES = [
    (
        i * 7 - 20 if i < 100 else BIG_ID + i,
        ("2021/a.csv", "desk/b b.csv", "2021/A.csv")[i // 4 % 3],
        utc_datetime("2021-06-22T23:30:00")
        + timedelta(minutes=30 * (i % 3), days=40 * (i % 2)),
        *fields,
    )
    for i, fields in enumerate(_TRADE_ROWS)
][::-1]

_JSON_BODIES = [
    '{"trade_type":"FXSPOT","trade_amount":"1.005","ccy":" EUR","trade_date":"01-02-2021",'
    '"trader_id":"7","cpty_id":"1"}',
    '{"cpty_id":2,"trader_id":8,"trade_amount":250,"ccy":"","trade_type":"a\\nb \\u00e6"}',
    ' {"trade_amount":12.5,"cpty_id":"4294967296","settled":true,"approver":null} ',
    '{"CCY":"USD","cpty_id":77,"tags":["a",{"b":1}],"venue":{"fee":1,"desk":{"no":"4"}}}',
    '{"venue":{"fee":0.5},"settled":"yes","rate":9223372036854775808,"trader_id":null}',
    "{}",
    '{"trade_type":"FXSPOT","trade_amount":"1',
    '{"ccy":"EUR"} trailing',
    '{"ccy":"EUR"}{"ccy":"USD"}',
    "{'ccy':'EUR'}",
    '[{"ccy":"EUR"}]',
    '"text"',
    "42",
    "null",
    "upload interrupted",
    "",
    " \t",
    None,
]
TRADE_JSON_LINES = [
    (3 * i, f"feed/{i % 2}.json", body) for i, body in enumerate(_JSON_BODIES * 2)
]

_BOOKED_TRADE_ROWS = [
    fields[1:]
    for fields in zip(
        range(90),
        cycle(TEXTS[:16]),
        cycle(
            [
                *map(
                    Decimal,
                    ("12.70", "-12.70", "0", "9999999999999999.99", "0.01", "5"),
                ),
                None,
            ]
        ),
        cycle(
            ["DKK", "USD", "SEK", "EUR", "GBP", "dkk", " GB", "", None, "DKK", "DKK"]
        ),
        cycle(
            [
                *[
                    utc_datetime("2021-05-31T23:59:59.999999") + timedelta(2.5 * n)
                    for n in range(12)
                ],
                None,
            ]
        ),
        cycle([17, 17, None, 2**40]),
        cycle([1, 2, 3, 4, 5, 6, 77, None, BIG_ID]),
    )
]
_BOOKED_TRADE_ROWS += [
    *_BOOKED_TRADE_ROWS[:9],
    *_BOOKED_TRADE_ROWS[:3],
    (None,) * 6,
    (None,) * 6,
]
BOOKED_TRADES = [
    (i + i // 10 * 3 - 4 if i < 95 else BIG_ID + i, *fields)
    for i, fields in enumerate(_BOOKED_TRADE_ROWS)
]

CPTY = [
    (1, "ACME", "Acme, Ltd", "001", "North"),
    (2, "acme", " ACME, LTD ", "002", "north"),
    (3, "", 'The "Other" Firm', " 002", None),
    (4, None, "Ærø Bank", "", ""),
    (5, "Æ", "ærø bank", None, "North"),
    (6, "AE", "Aero Bank", " ", "South"),
    (7, "seven", "001", "x", "South"),
    (8, None, None, None, None),
    (BIG_ID, "big", "", "X", "two\nlines"),
]
COUNTERPARTY = [
    (1, "ACME", "Acme, Ltd", "001"),
    (2, "ACME", "ACME, LTD", "2"),
    (3, None, 'The "Other" Firm', " 002"),
    (4, "", "Ærø Bank", None),
    (8, None, None, None),
    (9, None, None, None),
    (10, "gone", "Gone", "010"),
]

_CPR_NUMBERS = [
    "01-02-80-0001",
    "0102800001",
    " 01-02-80-0001",
    "",
    None,
    "00-00-00-0000",
    "--",
]
BANK_ACCOUNTS = [
    (5 * i, *fields)
    for i, *fields in zip(
        range(60),
        cycle([10, -5, 2**62, None]),
        cycle(["DKK", "dkk", "", None, "a/b"]),
        cycle([1, None, 2**40]),
        cycle(_CPR_NUMBERS),
    )
] + [(1000, 7, "SEK", 2, "03-04-70-0002"), (1001, 7, "SEK", 2, "03-04-70-0002")]

_REQUESTS = [
    ("cpr", "01-02-80-0001"),
    ("cpr", "01-02-80-0001"),
    ("guid", "aa-01"),
    ("cpr", "0000000000"),
    ("cpr", "09-09-99-9999"),
    ("cpr", ""),
    ("cpr", None),
    ("cpr", " - "),
    ("CPR", "00-00-00-0000"),
    (None, "bb-02"),
    ("cpr", "bb-02"),
    ("guid", "CC-03"),
    ("guid", ""),
    ("guid", "-"),
    ("cpr", "03-04-70-0002"),
]
ERASURE_REQUESTS = [
    (i, *request, utc_datetime("2021-07-01")) for i, request in enumerate(_REQUESTS)
]
ERASURE_REQUESTS += ERASURE_REQUESTS[:3]

_WATCHLIST_LINES = [
    {"c8": "Before", "c55": "orphan", "c12": "Restricted"},
    {"c0": "NA", "c53": "  "},
    {
        "c0": "10",
        "c1": "new",
        "c4": "Active",
        "c8": "Ana",
        "c9": "N/A",
        "c10": "Berg",
        "c55": "9",
    },
    {"c8": "Ana", "c10": "Berg", "c48": "Xland", "c55": "10"},
    {"c0": "", "c10": 'Берг, "A"', "c48": "Wland", "c55": "9", "c18": "01"},
    {"c48": "Xland", "c55": "null", "c1": "del"},
    {"c0": "9", "c1": "new", "c4": "nan", "c12": "Restricted", "c55": "ø"},
    {"c0": "20", "c1": "new", "c10": "Gone", "c55": "ø"},
    {"c12": "Restricted", "c55": "21", "c52": "two\nlines"},
    {"c0": "30", "c1": "del", "c12": "restricted", "c55": "31"},
    {"c0": "alone", "c1": "DEL"},
    {},
    {"c0": " ", "c10": " null"},
    *[{"c0": f"link{n}", "c1": "new", "c55": f"link{n + 1}"} for n in range(12)],
    {"c55": "21"},
    {"c0": "20", "c1": "del"},
    {"c0": "10", "c1": "upd", "c12": "Watched"},
    {"c4": "Ignored", "c10": "Later"},
    {"c0": "link0", "c1": "del"},
    {"c0": "link0", "c4": "Back"},
]
WATCHLIST_ROWS = [
    {"line_id": n * n, **line} for n, line in enumerate(_WATCHLIST_LINES)
][::-1]

CUSTOMER_RECORDS = [
    (text, "Berg", {"street": text, "city": city, "state": state, "zip": zip_code})
    for text, city, state, zip_code in zip(
        TEXTS * 2,
        cycle(
            [
                "Ærøby",
                "North/South",
                "O'Hara [x]",
                " ",
                "",
                None,
                "two\nlines",
                "..",
                "_x",
            ]
        ),
        cycle(["AA", "aa", "01", "", None]),
        cycle(["00123", " +7 ", "12345-6789", "99999999999", "", None]),
    )
] + [(None, None, None), (None, None, None), ("Ana", "", {})]


def _make_quote(symbol: object, timestamp: object, **prices: object) -> dict:
    return {
        "symbol": symbol,
        "datetime": timestamp,
        "exchange": "XQ",
        "pricedata": prices,
    }


_QUOTE_DOCUMENTS = [
    [
        _make_quote(
            "AB", "2021-03-01T23:30:00-02:00", last=10.5, bid=10, ask="11", tick=1.5
        ),
        _make_quote("AB", "2021-03-02T01:30:00Z", last=9, tick=-1, bidsize=2**40),
        7,
        None,
        [_make_quote("NESTED", "2021-03-02T01:30:00Z", last=1)],
        _make_quote(
            "ab", "2021-03-02T07:00:00.250+05:30", last=1e-7, lasttradedatetime="soon"
        ),
        {},
    ],
    _make_quote(
        "AB",
        "2021-03-02T01:30:00Z",
        last=8.25,
        lasttradedatetime="2021-03-02T01:00:00Z",
    ),
    [
        _make_quote("AB", "2021-03-02T00:10:00Z", last=12),
        _make_quote("AB", "2021-03-02T09:00:00", last=99),
        _make_quote("AB", "2021-02-30T09:00:00Z", last=99),
        _make_quote(None, "2021-03-02T09:00:00Z", last=99),
        _make_quote(5, "2021-03-02T09:00:00Z", last=True),
        {
            "symbol": "CD",
            "datetime": "2021-03-02T09:00:00Z",
            "pricedata": "none",
            "delaymin": "20",
        },
        {"symbol": "CD", "datetime": "2021-03-01T09:00:00Z", "pricedata": {"last": 3}},
    ],
    [],
    "text",
]
_QUOTE_BODIES = [json.dumps(document, indent=1) for document in _QUOTE_DOCUMENTS]
QUOTE_FILES = list(
    enumerate([*_QUOTE_BODIES, _QUOTE_BODIES[0][:-20], "", None, _QUOTE_BODIES[1]])
)

CARS = [
    fields[1:]
    for fields in zip(
        range(40),
        cycle(
            ["Zoom", "ZOOM", 'Zoom "Touring", 5-door', " Brum", "", None, "two\nlines"]
        ),
        cycle([2001, 2010, 2019, None, 1998, -3]),
        cycle([150.0, 170.7, None, 0.0, 88.25]),
        cycle(
            ["12000", "12,490", "on request", "0", "", None, "9000", "31000", "1" * 16]
        ),
    )
] + [(None, None, None, None)]

PERF_METRICS = [
    (
        1000 - i,
        ("load", "load", "Load", "load", None, "load", "load")[i % 7],
        None if i % 17 == 5 else Decimal((100, 7, 250, 9, 0, 11, 10, 8)[i % 8]) / 4,
        (
            None
            if i == 9
            else utc_datetime("2021-08-31T22:00:00") + timedelta(hours=i // 2 * 25)
        ),
    )
    for i in range(90)
]

EDGE_CASE_TABLES = {
    "fx_trades": FX_TRADES,
    "trade_json_lines": TRADE_JSON_LINES,
    "booked_trades": BOOKED_TRADES,
    "cpty": CPTY,
    "counterparty": COUNTERPARTY,
    "bank_accounts": BANK_ACCOUNTS,
    "erasure_requests": ERASURE_REQUESTS,
    "watchlist_rows": WATCHLIST_ROWS,
    "customer_records": CUSTOMER_RECORDS,
    "quote_files": QUOTE_FILES,
    "cars": CARS,
    "perf_metrics": PERF_METRICS,
}
