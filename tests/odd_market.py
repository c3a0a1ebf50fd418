"""A small market dataset covering known edge cases.

All data is synthetic, including the deliberately corrupted files and API responses.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, time, timedelta

from quotemart import schemas
from tests.support import make_bar, overview, price, version

TABLES = (
    schemas.STAGED_PRICES,
    schemas.STAGED_OVERVIEWS,
    schemas.STAGED_COMPONENTS,
    schemas.DIM_COMPANY,
    schemas.OVERVIEW_SNAPSHOTS,
    schemas.WATCHLIST,
    schemas.PRICE_FILES,
    schemas.PRICE_DOWNLOADS,
    schemas.API_RESPONSES,
    schemas.INDEX_PAGES,
    schemas.STAGING_FILES,
)

_CALENDAR = [date(2025, 2, 1) + timedelta(days=offset) for offset in range(440)]
_WEEKDAYS = [day for day in _CALENDAR if day.weekday() < 5 and day.day != 4]
# The last two symbols sort in opposite order in UTF-8 and UTF-16.
_CORRELATED_SYMBOLS = ["OMNIQX", "TWIN", "GAPPY", "(ALL)", "", " pad ", "ﬀ", "😀"]
_INDEPENDENT_SYMBOLS = [
    "SPLIT",
    "FLAG",
    "UPSIDE",
    "RETIRED",
    "ORPHAN",
    "far-too-long-a-symbol",
]


def _generate_closes(rng: random.Random) -> dict[str, list[float]]:
    def compound_returns(returns: list[float]) -> list[float]:
        closes = [32.0]
        for daily_return in returns:
            closes.append(round(closes[-1] * (1 + daily_return), 2))
        return closes

    market_returns = [rng.gauss(0, 0.02) for _ in _WEEKDAYS]
    correlated = {
        symbol: compound_returns(
            [
                daily_return + rng.gauss(0, 0.003 * rank)
                for daily_return in market_returns
            ]
        )
        for rank, symbol in enumerate(_CORRELATED_SYMBOLS)
    }
    independent = {
        symbol: compound_returns([rng.gauss(0, 0.03) for _ in _WEEKDAYS])
        for symbol in _INDEPENDENT_SYMBOLS
    }
    edge_cases = {
        "CLONE": correlated["OMNIQX"],
        "FLAT": [5.0] * 300,
        "FLAT2": [7.0] * 130,
        "ONE": [1.005],
        "ZEROS": [0.0] * 25 + [3.0] + [0.0] * 25 + [1.0, 2.0, 3.0, 4.0, 0.0],
        "SIGNS": [
            rng.choice([-6.4, -3.2, -1, 0, 1, 1.6, 3.2, 6.4, 6.4001])
            for _ in range(280)
        ],
        "EDGES": [100, 101, 100, 110, 100, 90, 100, 102, 100, 102.01, 100, 89.9999]
        * 12,
        "WILD": [0.0001, 99999999.9999, 0.0001, -99999999.9999] * 8,
    }
    return correlated | independent | edge_cases


def _generate_prices(rng: random.Random) -> list[dict]:
    rows = []
    for symbol, closes in _generate_closes(rng).items():
        for day, close in zip(_WEEKDAYS, closes):
            if (
                symbol in _CORRELATED_SYMBOLS + _INDEPENDENT_SYMBOLS
                and rng.random() < 0.04
            ):
                continue
            volume = (
                0
                if symbol.startswith("FLAT")
                else rng.choice([-7, 0, 999, 1000, 123_456])
            )
            delay_days = rng.choice([3, 40, 200]) if rng.random() < 0.03 else 0
            load_ts = datetime.combine(day + timedelta(days=delay_days), time(23, 30))
            rows.append(
                make_bar(
                    symbol, day, close, volume=volume, load_ts=load_ts, source_name="A"
                )
            )
    for row in rng.sample(rows, 150):
        earlier_ts = row["load_ts"] - timedelta(hours=1)
        rows.append(
            row | {rng.choice(schemas.BAR_COLUMNS): None, "load_ts": earlier_ts}
        )
    for row in rng.choices(rows[:3], k=1500) + rng.sample(rows, 150):
        later_ts = row["load_ts"] + timedelta(days=rng.randrange(1, 400))
        rows.append(
            row | {"close_price": price(77), "load_ts": later_ts, "source_name": None}
        )
    rows.sort(key=lambda row: row["load_ts"])
    for row in rng.sample(rows, 40):
        row["load_ts"] = rng.choice([None, datetime(2025, 6, 1), datetime(2026, 1, 1)])
    return rows + [
        make_bar("TWIN", date(2025, 3, 8), 30, source_name="é" * 51),
        make_bar("TWIN", date(2020, 12, 31), 30, volume=10**15 - 1),
        make_bar("TWIN", date(2021, 1, 3), 31, volume=10**16, high_price=price(1)),
        make_bar("ORPHAN", date(2025, 3, 9), 30, volume=-(10**15), row_id=9 * 10**15),
        {},
    ]


def _make_company_versions() -> list[dict]:
    symbols = [*_CORRELATED_SYMBOLS, "CLONE", "FLAT", "ONE", "ZEROS", "SIGNS", "EDGES"]
    rows = [
        version(
            key,
            symbol,
            industry="Wind & Tidal",
            sub_industry=None if key % 2 else "Tidal",
        )
        for key, symbol in enumerate(symbols, 1)
        if symbol != "GAPPY"
    ]
    return rows + [
        version(20, "TWIN", valid_from=date(2025, 5, 1), industry="Wind & Tidal"),
        version(21, "TWIN", sector="(TOTAL)", company_name="Twin Two"),
        version(22, "GAPPY", valid_to=date(2025, 4, 1), is_current="N"),
        version(23, "GAPPY", valid_from=date(2025, 4, 20), industry="Wind & Tidal"),
        version(24, "SPLIT", valid_to=date(2025, 8, 31), is_current="N"),
        version(25, "SPLIT", valid_from=date(2025, 9, 1), sector="energy"),
        version(26, "FLAG", is_current="y"),
        version(27, "UPSIDE", valid_from=date(2026, 1, 1), valid_to=date(2025, 1, 1)),
        version(28, "RETIRED", valid_to=date(2025, 12, 1), is_current="N"),
        version(
            29,
            "RETIRED",
            valid_from=date(2025, 3, 1),
            valid_to=date(2025, 3, 1),
            is_current="N",
        ),
        version(30, "FLAT2", sector="Still"),
        version(-31, "WILD", sector="Wild"),
    ]


def _make_overviews() -> list[dict]:
    return [
        overview("OMNIQX", sector=None, market_cap=0),
        overview(
            "OMNIQX", industry="wind & TIDAL", exchange="moved", market_cap=10**19
        ),
        overview("OMNIQX", sector="LATER", market_cap=1),
        overview("TWIN", industry="WIND & TIDAL", market_cap=3 * 10**18),
        overview("GAPPY", country="Perú", market_cap=500),
        overview(
            "SPLIT", company_name="ÉLAN D'OR 21ST ТОРГ_co-op ", description="😀" * 4001
        ),
        overview("FLAG", description="é" * 4000),
        overview("RETIRED", company_name=""),
        overview("ORPHAN ", exchange="x" * 21),
        *(overview(symbol) for symbol in ("", "😀", "ﬀ")),
        *(
            overview(symbol, market_cap=900)
            for symbol in ("WILD", "SIGNS", "ZEROS", "ONE", None)
        ),
        overview("NAMELESS", company_name=None),
        {},
    ]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    rows = []
    for arrival_index in range(240):
        month = max(1, arrival_index // 30 + rng.choice([1, 1, 1, 0, -2]))
        attributes = {
            "company_name": rng.choice(["ACME"] * 6 + ["acme", "ACME ", None]),
            "industry": rng.choice(["OIL"] * 5 + [None]),
            "exchange": rng.choice(["nyse", None]),
            "snapshot_date": date(2025, month, 1),
            "row_id": arrival_index * 9_000 - 100_000,
        }
        rows.append(
            overview(
                rng.choice(["HOT", "HOT", "HOT", "B", "b", "", None]), **attributes
            )
        )
    return rows


_PRICE_CSV = (
    "timestamp,open,high,low,close,volume\r\n"
    "2026-06-26,1.5,2,.5,1.00005,1200.0\r\n"
    "2026-06-26,9,9,9,9,9\n"
    "\n"
    "2026-06-25,,n/a,NaN,Infinity,12.5\n"
    "2026-06-25,1,1,1,1.25,1\n"
    "2026-06-24,1e2,-1E-2,+3.,1e999,1.2e3\n"
    "2026-06-23,1d,0x10,1_0,2.00004,9223372036854775808\n"
    "2026-06-22,1,1,1,3,1000000000000000\n"
    "2026-06-19,1,1,99999999.99995,3,1\n"
    "2026-06-18,0.00001,12345678.9,1,-4.00005,-9\n"
    "2026-02-30,1,1,1,1,1\n2026-6-1,1,1,1,1,1\n0000-01-01,1,1,1,1,1\n2026-06-01 ,1,1,1,1,1\n"
    "2026-06-02,1,1,1,1,1,\n"
    "2026-06-03,1,1,1"
)


def _make_price_files() -> list[dict]:
    contents = {
        "prices_AAA.csv": _PRICE_CSV,
        "prices_AAA.csv.tmp": "h\n2026-06-29,1,1,1,1,1\n",
        "prices_aaa.csv": "h\n2026-06-29,1,1,1,1,1\n",
        "prices_A/B:C %41+é.csv": "2026-01-01,1,1,1,1,1\n2026-06-30,1,1,1,1,1",
        "prices_AHEAD.csv": "h\n2026-07-04,1,1,1,1,1\r\n",
        "prices_HEADER.csv": "timestamp,open,high,low,close,volume\n",
        "prices_BLANK.csv": "",
        "prices_LONG.csv": "\n".join(
            f"2026-06-01,1,1,1,1,{line}" for line in range(1, 2002)
        ),
        "notes.csv": _PRICE_CSV,
    }
    return [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]


def _make_downloads() -> list[dict]:
    def make_download(symbol: str, bar_time: str | None, close: float | None) -> dict:
        prices = dict.fromkeys(schemas.PRICE_COLUMNS, close)
        return {"symbol": symbol, "bar_time": bar_time, **prices, "volume": 5}

    return [
        make_download("AAA", "2026-06-25 00:00:00-04:00", 8.0),
        make_download("AAA", "2026-06-26", 0.0),
        make_download("AAA", "2026-06-26", 7.0),
        make_download("AAA", "2026-06-22", 2.0),
        make_download("AAA", "2026-06-19", 3.0),
        make_download("AHEAD", "2026-07-04", 1.0000005),
        make_download("LONG", "2026-06-01", 1.0000004),
        make_download("AAA", "2026-06-17 00:00:00+09:00", 2.5),
        make_download("AAA", "2026-06-17 15:00:00+09:00", 3.5),
        make_download("NEW", "2026-06-30 23:59:00-10:00", float("nan")),
        make_download("NEW", "2026-06-29", float("-inf")),
        make_download("NEW", "2026-06-26T00:00:00Z", 12.34565),
        make_download("NEW", "NaT", 1.0),
        make_download("NEW", None, None),
        make_download("UNWATCHED", "2026-06-29", 1.0),
    ]


def _make_api_responses() -> list[dict]:
    def make_company_json(symbol: str | None, **fields: object) -> str:
        return json.dumps(
            {"Symbol": symbol, "Name": "ACME", "Sector": "OIL", **fields}, indent=1
        )

    description = ' a "quoted", back\\slash\r\nsecond\rthird\n\nline é😀 '
    overviews = [
        ("AAA", '{"Note": "slow down"}'),
        ("AAA", make_company_json("CUT")[:-9]),
        ("AAA", make_company_json("TRAILING") + " }"),
        ("AAA", make_company_json("TWO") + "," + make_company_json("TWO")),
        ("AAA", f"[{make_company_json('LISTED')}]"),
        ("AAA", "{'Symbol': 'SINGLE'}"),
        ("AAA", '{"symbol": "LOWER"}'),
        ("AAA", '{"Symbol": "HALF", "Other": {"a": 1}'),
        ("AAA", make_company_json(None)),
        (
            "AAA",
            make_company_json(
                "AAA", Description=description, Country="", MarketCapitalization="None"
            ),
        ),
        ("AAA", make_company_json("AAA", Name="REFRESHED")),
        (
            "NEW",
            " \n"
            + make_company_json(
                "NEW", Industry=None, MarketCapitalization=12, Exchange="#1\r"
            ),
        ),
        ("AHEAD", make_company_json("AAA")),
        (
            "HEADER",
            make_company_json("HEADER", Name=" ", Description="a lone\rreturn\r"),
        ),
        ("BLANK", make_company_json("BLANK", Sector="")),
        ("A/B:C %41+é", make_company_json("A/B:C %41+é", Name='""')),
        ("NOTHING", None),
        ("NOTHING", ""),
        ("NOTHING", "null"),
        ("NOTHING", "<html>busy</html>"),
        ("UNWATCHED", make_company_json("UNWATCHED")),
    ]
    daily = [
        ("AAA", ' \n{"Note": "slow down"}\n2026-06-26,1,1,1,1,1'),
        ("AAA", None),
        (
            "AAA",
            "h\n2026-06-26,1,1,1,n/a,1\n2026-06-26,1,1,1,1.0001,1\n2026-06-20,1,1,1,1,1",
        ),
        ("AAA", "h\n2026-06-26,1,1,1,5,1\n2026-06-23,1,1,1,2.00005,1"),
        ("ELSEWHERE", _PRICE_CSV),
        ("ELSEWHERE", ""),
    ]
    return [
        {
            "endpoint": endpoint,
            "symbol": symbol,
            "body": body,
            "fetched_at": datetime(2026, 6, 30),
        }
        for endpoint, responses in (
            ("overview", overviews),
            ("daily", daily),
            ("other", daily),
        )
        for symbol, body in responses
    ]


def _make_html_pages() -> list[dict]:
    simple_row = "<tr>" + "<td>AAA</td>" * 8 + "</tr>"
    complex_row = (
        "<TR class=x><th>1</th><TD title='a>b'> <a href=\"/x?a>b\">B</a>RK.B\n</TD ><td></td>"
        "<td>AT&amp;T &amp;amp; &lt;b&gt;</td><td>one<br>two<BR />three</td><td>&nbsp;\t</td>"
        '<td>&eacute;&#246;&#x1F600; R&D</td><td>0000123</td><td>1 < 2, "so"\\</td></TR>'
    )
    header = "<thead><tr><th>Symbol</th></tr></thead>"
    pages = [
        f"<p>x<TABLE id='t'>{header}{simple_row}{complex_row}{simple_row}</TABLE><table>{complex_row}</table>",
        f"<!-- <table>{complex_row}</table> --><table>{simple_row}</table>",
        f"<table>{simple_row}<tr>{'<td>x</td>' * 7}</tr></table>",
        f"<table>{header}</table><table>{simple_row}</table>",
        f"<tablet>{simple_row}</tablet>",
        "",
        None,
    ]
    return [{"html": page, "fetched_at": datetime(2026, 6, 30)} for page in pages]


def _make_staging_files() -> list[dict]:
    prices_csv = (
        "SYMBOL,TRADE_DATE,OPEN_PRICE,HIGH_PRICE,LOW_PRICE,CLOSE_PRICE,VOLUME\r\n"
        "AAA,2026-06-30 00:00:00,1.00005,-1.00005,1e-3,99999999.99994,1200.5\r\n\r\n"
        ' a ,,NaN,,"",0e99,999999999999999.4\n'
        '"A,\n""B""","2026-06-29","1",+2.,.5,1E2,-2.5\n'
        "NaN,2026-06-26,1e-99999,1,1,1,1e14\n"
        "AAA,2026-02-30,1,1,1,1,1\nAAA,NaN,1,1,1,1,1\nAAA, 2026-06-30,1,1,1,1,1\n"
        'AAA,2026-06-30,"12,5",1,1,1,1\nAAA,2026-06-30,1,None,1,1,1\nAAA,2026-06-30,1,1,inf,1,1\n'
        "AAA,2026-06-30,1,1,1,99999999.99995,1\nAAA,2026-06-30,1,1,1,1,999999999999999.5\n"
        "AAA,2026-06-30,1,1,1,1e400,1\nAAA,2026-06-30,1,1,1,1\nAAA,2026-06-30,1,1,1,1,1,\n \n"
        ",,,,,,"
    )
    overviews_csv = (
        '"DESCRIPTION",SYMBOL,MARKET_CAP,COMPANY_NAME\r\n'
        '"one\r\n\r\ntwo, ""2""\n",AAA,None,C:\\dir\\\r\n'
        f'"{"long, " * 3000}",BBB,99999999999999999999.4,""""\r\n'
        '"\\",CCC,99999999999999999999.5, é😀 \r\n'
        "x,DDD,-2.5e0,NaN\r\nx,EEE,-,y\r\nx,FFF,1\r\n"
    )
    files = [
        ("prices", prices_csv),
        ("prices", "VOLUME,SYMBOL\n7,AAA\n7,AAA\n"),
        ("prices", "SYMBOL,TRADE_DATE\n"),
        ("prices", ""),
        ("overviews", overviews_csv),
        ("components", "CIK,EXTRA,SYMBOL\n0000123,x,BRK-B\n,,\n1,2\n"),
        ("components", 'FOUNDED\n"1890 (as ""Acme"")"\n\n""\n'),
        ("Prices", prices_csv),
    ]
    return [{"kind": kind, "content": content} for kind, content in files]


def tables() -> dict[schemas.Table, list[dict]]:
    rng = random.Random(7)
    index_members = [
        ("GAPPY", "b"),
        ("GAPPY", "Z"),
        ("GAPPY", None),
        (None, "x"),
        ("FLAG", "y" * 151),
    ]
    watchlist = [
        "AAA",
        "AAA",
        "NEW",
        "AHEAD",
        "HEADER",
        "BLANK",
        "NOTHING",
        "A/B:C %41+é",
    ]
    return {
        schemas.STAGED_PRICES: _generate_prices(rng),
        schemas.STAGED_OVERVIEWS: _make_overviews(),
        schemas.STAGED_COMPONENTS: [
            {"symbol": symbol, "gics_sub_industry": sub_industry}
            for symbol, sub_industry in index_members * 2
        ],
        schemas.DIM_COMPANY: _make_company_versions(),
        schemas.OVERVIEW_SNAPSHOTS: _generate_snapshots(rng),
        schemas.WATCHLIST: [{"symbol": symbol} for symbol in watchlist],
        schemas.PRICE_FILES: _make_price_files(),
        schemas.PRICE_DOWNLOADS: _make_downloads(),
        schemas.API_RESPONSES: _make_api_responses(),
        schemas.INDEX_PAGES: _make_html_pages(),
        schemas.STAGING_FILES: _make_staging_files(),
    }
