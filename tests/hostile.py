"""Generate small adversarial tables with frequent ties, nulls, boundary values and malformed text.

All data is synthetic, including the deliberately corrupted payloads. Values are sampled from short
lists so that collisions are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from ledgerloom.tag_map import STANDARD_ITEMS
from tests.building import TAG_MAP, make_datapoint, document, line, money

TICKERS = [
    "AAA",
    "aaa",
    "AAA ",
    "",
    "B,B",
    'Q"T',
    "Ünï",
    "😀x",
    "～z",
    "A/B",
    "NULL",
    "_x",
    "TOOLONGTICKER",
]
SUBSECTORS = ["Chips", "Chips", "Chips", "chips", "Chips ", "", "Ré,seaux"]
CORRUPT_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    "7",
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    "{'facts': {}}",
    '{"facts": {',
    "<html>busy</html>",
]
EMPTY_PAYLOADS = [
    "{}",
    " {}\r\n",
    '{"facts": null}',
    '{"facts": {"us-gaap": null}}',
    '{"facts": {"us-gaap": {"Sales": {"units": {"USD": [], "EUR": null}}, "Net": {}}}}',
]

_TAGS = [*TAG_MAP.tags, "LiabilitiesNoncurrent", "Stray", "stray", "Other"]
_OTHER_FORMS = ["10-Q", "10-Q", "10-K/A", "10-K/A", "10-k", "UNKNOWN", None]
_BAD_DATES = [
    None,
    "",
    "2021",
    "2021-02-30",
    "2021-09-30T00:00",
    " 2021-09-30",
    "2021-09-30\n",
]
_AMOUNTS = [0, 1, 57, 100, 100, 200, 300, 800, 800, -100, -57, "0.5", "1234.25", 10**14]


def _sample_with_default(
    rng: random.Random, default: object, alternatives: list, odds: float = 0.1
) -> object:
    return rng.choice(alternatives) if rng.random() < odds else default


def _random_date_string(rng: random.Random, day: date) -> str | None:
    return _sample_with_default(
        rng, rng.choice([str(day), f"{day.year}-{day.month}-{day.day}"]), _BAD_DATES
    )


def _generate_datapoint(rng: random.Random, point_id: int, ticker: str) -> dict:
    year = rng.randint(2018, 2024)
    start = date(year - rng.choice([0, 0, 0, 1]), rng.choice([1, 1, 1, 1, 4]), 1)
    full_year_days = (start.replace(year=start.year + 1) - start).days - 1
    durations = [
        -5,
        0,
        10,
        79,
        80,
        90,
        90,
        100,
        101,
        181,
        181,
        272,
        290,
        291,
        329,
        330,
        380,
        381,
    ]
    end = start + timedelta(
        _sample_with_default(rng, full_year_days, durations, odds=0.5)
    )
    filed = date(year + 1, 3, rng.choice([9, 10, 31]))
    arrival_delay = timedelta(
        days=rng.choice([0, 0, 7, 8, 400]), hours=rng.choice([0, 23])
    )
    return make_datapoint(
        point_id,
        _sample_with_default(rng, rng.choice(_AMOUNTS), [None]),
        ticker=ticker,
        taxonomy=_sample_with_default(rng, "us-gaap", ["dei"], odds=0.05),
        tag=_sample_with_default(rng, rng.choice(_TAGS), ["Sales", "Net"], odds=0.3),
        unit=_sample_with_default(rng, "USD", ["usd", "USD/shares"]),
        period_start=_random_date_string(rng, start),
        period_end=_random_date_string(rng, end),
        accn=_sample_with_default(rng, f"a-{year}", [None, "", "b"]),
        fy=_sample_with_default(rng, year, [None, 2011]),
        form=_sample_with_default(rng, "10-K", _OTHER_FORMS, odds=0.4),
        filed=_random_date_string(rng, filed),
        received_at=datetime.combine(filed, datetime.min.time()) + arrival_delay,
    )


def _generate_datapoints(rng: random.Random) -> list[dict]:
    ids = rng.sample(range(-5_000, 20_000), 6_000)
    weights = [40, 20, 10, 5, *[0.5] * (len(TICKERS) - 4)]
    points = [
        _generate_datapoint(rng, ids.pop(), rng.choices(TICKERS, weights)[0])
        for _ in range(5_000)
    ]
    alias_points = [
        {
            **point,
            "point_id": ids.pop(),
            "tag": f"{point['tag']}Alias{rng.randint(1, 2)}",
        }
        for point in rng.sample(points, 300)
    ]
    feed = points + alias_points + rng.sample(points, 300)
    # Add a few filers whose values satisfy a sum formula, which random data would not produce.
    formula_points = [
        make_datapoint(10**12 + 3 * filer + offset, val, ticker=f"SUM{filer}", tag=tag)
        for filer in range(5)
        for offset, (tag, val) in enumerate(
            {"Costs": 4 + filer, "Wages": 4, "Rent": filer}.items()
        )
    ]
    return rng.sample(feed, len(feed)) + formula_points


def _generate_raw_documents(rng: random.Random) -> list[dict]:
    file_names = [
        f"{ticker}_companyfacts.json"
        for ticker in [*TICKERS, *map("T{}".format, range(25))]
    ]
    rows = []
    for file_name in [*file_names, "AAA_companyfacts.json.tmp", "notes.json"]:
        points = [_generate_datapoint(rng, 0, "") for _ in range(400)]
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            valid_payload = document(
                rng.choices(points, k=400), indent=rng.choice([None, 1])
            )
            offset = timedelta(microseconds=rng.choice([-(10**13), -1, 0, 1]))
            landed_at = datetime(2025, 1, 1) + offset
            payload = _sample_with_default(
                rng, valid_payload, CORRUPT_PAYLOADS + EMPTY_PAYLOADS, odds=0.35
            )
            rows.append(
                {"file_name": file_name, "landed_at": landed_at, "payload": payload}
            )
    shuffled = rng.sample(rows, len(rows))
    return [
        {"landing_id": landing_id, **row} for landing_id, row in enumerate(shuffled)
    ]


def _generate_roster(rng: random.Random) -> list[dict]:
    tickers = [*TICKERS, *TICKERS, None, *map("T{}".format, range(30))]
    return [
        {
            "entry_id": entry_id,
            "ticker": ticker,
            "name": _sample_with_default(
                rng, "Made Up Inc.", [None, "", "😀" * 100, "x" * 101, "NULL"], 0.2
            ),
            "cik": _sample_with_default(
                rng, rng.randint(1, 60), [None, -5, 12_345_678_901]
            ),
            "subsector": _sample_with_default(
                rng, rng.choice(SUBSECTORS), [None, "s" * 51]
            ),
        }
        for entry_id, ticker in enumerate(rng.sample(tickers, len(tickers)))
    ]


def _generate_statement_rows(rng: random.Random) -> list[dict]:
    edge_case_values = [
        None,
        "",
        "n/a",
        "1,234",
        "(500)",
        "1e3",
        "+1",
        "1.",
        " 1",
        "7\n",
        "٣",
        "1" * 16,
    ]
    valid_values = [
        *map(str, _AMOUNTS),
        "0.00005",
        "-0.00005",
        "0.000049999",
        "9" * 15,
        "007",
    ]
    edge_case_years = [
        None,
        "",
        "1999",
        "2000",
        "2100",
        "2101",
        "2021.0",
        " 2021",
        "２０２１",
    ]
    return [
        line(
            row_id,
            _sample_with_default(rng, rng.choice(valid_values), edge_case_values),
            statement_type=_sample_with_default(
                rng, "income_statement", ["balance_sheet", "", "a/b=c"]
            ),
            ticker=_sample_with_default(
                rng, f"T{rng.randint(0, 35)}", [*TICKERS, None], odds=0.3
            ),
            fiscal_year=_sample_with_default(
                rng, str(rng.randint(2021, 2024)), edge_case_years
            ),
            line_item=_sample_with_default(
                rng, rng.choice(TAG_MAP.names), [None, "", "Net_income", "i" * 51]
            ),
            source_tag=_sample_with_default(
                rng, "Tag", [None, "", 'a,"b"\r\nc ', "t" * 150, "t" * 151]
            ),
        )
        for row_id in rng.sample(range(10_000), 2_000)
    ]


def _generate_facts(rng: random.Random) -> list[dict]:
    source_tags = ["Other", "MISSING", "COMPUTED: a - b", "COMPUTED", "", ' "odd",\n']
    return [
        {
            "ticker": ticker,
            "fiscal_year": year,
            "line_item": line_item,
            "value": money(
                _sample_with_default(
                    rng, rng.choice(_AMOUNTS[:-1]), [None] * 3 + [10**6], 0.2
                )
            ),
            "source_tag": _sample_with_default(rng, "Tag", source_tags, odds=0.3),
        }
        for ticker in [*TICKERS, *map("T{}".format, range(10, 90))]
        for year in rng.sample(range(2017, 2024), rng.choice([1, 2, 6, 7, 7]))
        for line_item in rng.sample(
            [*STANDARD_ITEMS, "unmapped"], rng.choice([1, 19, 21, 21, 21])
        )
    ]


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    companies = [
        {
            "ticker": ticker,
            "company_name": rng.choice(["Made Up Inc.", "NULL", "", ' "Two",\nlines ']),
            "subsector": _sample_with_default(
                rng, rng.choice(SUBSECTORS), [f"Only {ticker}"], odds=0.05
            ),
        }
        for ticker in [*TICKERS, *map("T{}".format, range(5, 85))]
    ]
    return {
        "roster": _generate_roster(rng),
        "raw_documents": _generate_raw_documents(rng),
        "datapoints": _generate_datapoints(rng),
        "statement_rows": _generate_statement_rows(rng),
        "dim_company": companies,
        "fact_financials": _generate_facts(rng),
    }
