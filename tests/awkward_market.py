"""Generate a small market dataset covering the edge cases that the input tables allow.

All symbols, prices and malformed strings are synthetic test data.
"""

import datetime
import json
import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tests.support import make_arrow_table, day, moment

TRADING_DAYS = [day(offset) for offset in range(-60, 530) if offset % 7 < 5]
BETAS = {
    "SPY": 1.0,
    "XLK": 1.7,
    "XLY": 1.1,
    "XLF": 0.6,
    "XLU": 0.9,
    "XLP": 1.3,
    "INVERSE": -1.0,
    "ÉTÉ": 1.9,
    "FROZEN": 0.8,
    "HALTED": 1.2,
    "MESSY": 1.4,
    " PADDED": 0.5,
}
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -3.0)
EDGE_CASE_SYMBOLS = (None, "", "xlk", "été", "XLK ", "UNKNOWN")
EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "-inf",
        "1,204.50",
        "12.5d",
        "0x10",
        "1e999",
        "١٢",
        ".",
    ),
    *(
        "\t7.5\n",
        "+.5",
        "-2.5",
        "3.",
        "2E3",
        "9223372036854775807",
        "9223372036854775808",
    ),
    *('say "no",\r\nplease', "<html>" + "9" * 5000, "back\\slash"),
)
EDGE_CASE_DATES = (
    None,
    "",
    "2024-02-30",
    "2024-3-4",
    "0000-01-01",
    " 2024-03-04T23:00:00-05:00",
)


def write_edge_case_market_data(output_dir: Path, seed: int = 7) -> None:
    """Write all input tables to `output_dir` as Parquet files."""
    rng = _RandomDataGenerator(seed)
    bars = _generate_bars(rng)
    tables = {
        "market_data": bars,
        "bar_feed": _generate_feed(rng, bars),
        "sector_metadata": _generate_sectors(),
        "watchlists": enumerate(
            [",".join(BETAS), " spy ,\nXLK,,xlk\t,NO BARS", "", None]
        ),
        "download_frames": _generate_json_frames(rng),
        "forecast_feed": _generate_forecasts(rng),
        "intraday_trades": _generate_trades(rng),
        "metadata_changes": _generate_changes(rng),
        "corporate_actions": _generate_corporate_actions(rng),
        "macro_releases": _generate_releases(rng),
        "regime_labels": [
            (
                rng.date(),
                rng.pick(["offensive", "Defensive", "defensive ", "unsure", None]),
            )
            for _ in range(300)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")


class _RandomDataGenerator:
    def __init__(self, seed: int):
        self.random = np.random.default_rng(seed)

    def pick(self, options):
        return options[self.random.integers(len(options))]

    def spoil(self, value, replacements, probability: float = 0.1):
        return self.pick(replacements) if self.random.random() < probability else value

    def number(self, low: float, high: float) -> float | None:
        return self.spoil(self.random.uniform(low, high), EDGE_CASE_NUMBERS)

    def symbol(self) -> str | None:
        return self.spoil(self.pick(list(BETAS)), EDGE_CASE_SYMBOLS)

    def date(self) -> datetime.date | None:
        return self.spoil(day(self.random.integers(-80, 560)), [None], 0.03)


def _generate_bars(rng: _RandomDataGenerator) -> list[tuple]:
    market_returns = rng.random.normal(0, 0.01, len(TRADING_DAYS))
    market_returns[:4], market_returns[250] = 0, -0.09
    bars = []
    for symbol, beta in BETAS.items():
        idiosyncratic_returns = rng.random.normal(0, 0.005, len(TRADING_DAYS)) * (
            symbol != "SPY"
        )
        closes = 50 * np.cumprod(1 + beta * market_returns + idiosyncratic_returns)
        if symbol == "FROZEN":
            closes[150:270] = closes[150]
        if symbol == "XLY":
            closes[200:] /= 2
        for i, (date, close) in enumerate(zip(TRADING_DAYS, closes)):
            prices = [close * 0.999, close, close * 0.99, close * 1.01]
            if symbol == "MESSY":
                prices = [
                    rng.spoil(price, [*EDGE_CASE_NUMBERS, price * 10], 0.04)
                    for price in prices
                ]
                date += datetime.timedelta(rng.spoil(0, [1, 2]))
            if (symbol, i) == ("SPY", 30):
                prices[1] = None
            if (symbol, i) != ("SPY", 120) and (symbol != "HALTED" or i % 100 > 15):
                bars.append(
                    (symbol, date, *prices, rng.spoil(1000 + i, [None, -5, 0], 0.02))
                )
    bars += [("TWIN", *bar[1:]) for bar in bars if bar[0] == "XLK"]
    bars += [
        ("BRIEF", TRADING_DAYS[i - 3], 5.0, 5.0 + i**2, 4.0, 20.0, 1) for i in range(3)
    ]
    for _ in range(60):
        symbol, date, _, close, *rest = rng.pick(bars)
        conflicting_key = (
            rng.spoil(symbol and symbol.lower(), [None]),
            rng.spoil(date, [None]),
        )
        bars.append((*conflicting_key, rng.number(40, 60), close, *rest))
    return bars + [bars[700]] * (len(bars) // 2)


def _generate_feed(rng: _RandomDataGenerator, bars: list[tuple]) -> list[tuple]:
    feed_bars = [bar for bar in bars if bar[0] != "XLF" and rng.random.random() < 0.98]
    feed_bars += [
        (symbol, day(532), 50.0, 51.0, 49.0, 52.0, 7)
        for symbol in ("SPY", "XLK", "NEW")
    ]
    return [
        (
            row_id,
            moment(rng.pick(["00:00:00", "23:59:59"]), rng.random.integers(530, 534)),
            rng.spoil(symbol, EDGE_CASE_SYMBOLS, 0.005),
            rng.spoil(str(date), EDGE_CASE_DATES, 0.005),
            *(
                rng.spoil(str(v), EDGE_CASE_TEXTS, 0.01)
                for v in (open_, high, low, close, volume)
            ),
        )
        for row_id, (symbol, date, open_, close, low, high, volume) in enumerate(
            feed_bars
        )
    ]


def _generate_sectors() -> list[tuple]:
    return [
        ("XLK", "Circuits", 30.0),
        ("TWIN", "Circuits", 30.0),
        ("XLY", 'Games, "toys"\nand more', 1e-3 / 3),
        ("XLF", None, 12.5),
        ("XLU", "Unclassified", 0.0),
        ("XLP", " circuits ", -2.0),
        ("INVERSE", "", 4.0),
        ("ÉTÉ", "Façades\\", 7.0),
        ("FROZEN", "Façades\\", math.nan),
        ("HALTED", "Circuits", None),
        ("MESSY", "Circuits", math.inf),
        ("xlk", "Lower case", 9.0),
        ("SPY", "Listed by mistake", 100.0),
    ]


def _generate_json_frames(rng: _RandomDataGenerator) -> list[tuple]:
    def generate_payload() -> str:
        fields = [
            "Open",
            "High",
            "Low",
            "Close",
            "Close",
            "Volume",
            "close",
            "Currency",
        ]
        tickers = rng.pick([[[]], [["XLK"]], [["SPY"], ["XLK"]], [[], ["SPY"]]])
        columns = [[rng.pick(fields), *rng.pick(tickers)] for _ in range(10)]
        dates = [
            rng.spoil(str(day(rng.random.integers(8))), EDGE_CASE_DATES, 0.2)
            for _ in range(6)
        ]
        rows = [
            [
                rng.spoil(
                    rng.random.uniform(1, 99), [*EDGE_CASE_TEXTS, True, 1e22], 0.3
                )
                for _ in columns
            ]
            for _ in range(rng.pick([4, 6, 6, 8]))
        ]
        data = [rng.spoil(row, [row[:3], [], None]) for row in rows]
        return json.dumps({"columns": columns, "index": dates, "data": data})

    valid_frame = {"columns": [["Close"]], "index": ["2024-01-02"], "data": [[1]]}
    invalid_overrides = [
        {"columns": ["Close"]},
        {"data": [1]},
        {"index": "2024-01-02"},
        {"data": None},
    ]
    malformed_payloads = [
        None,
        "",
        "null",
        "{}",
        "<html>",
        generate_payload()[:90],
        json.dumps([valid_frame]),
    ]
    malformed_payloads += [
        json.dumps(valid_frame | override)
        for override in [*invalid_overrides, {"index": []}, {"columns": []}]
    ]
    return [
        (
            frame_id,
            rng.spoil(rng.pick(["XLK", "spy", "XLY"]), EDGE_CASE_SYMBOLS),
            day(rng.random.integers(6)),
            rng.pick([1, 2, 3, 4]),
            payload,
            rng.spoil(None, ["timed out"], 0.3),
        )
        for frame_id, payload in enumerate(
            [generate_payload() for _ in range(40)] + malformed_payloads
        )
    ]


def _generate_forecasts(rng: _RandomDataGenerator) -> list[tuple]:
    timestamps = [
        moment(time_of_day, day_offset)
        for day_offset in range(505, 545)
        for time_of_day in ("00:00", "23:30")
    ]
    return [
        (
            rng.spoil(f'"{rng.pick(list(BETAS))}"', [*EDGE_CASE_SYMBOLS, 'X"LK']),
            rng.spoil(rng.pick(timestamps), [None]),
            *(rng.number(1.4, 2.2), rng.number(0, 1.5), rng.number(1, 2.5)),
            day(rng.pick([510, 529])),
        )
        for _ in range(900)
    ]


def _generate_trades(rng: _RandomDataGenerator) -> list[tuple]:
    trades = []
    for trade_id in rng.random.permutation(1500).tolist():
        offset = datetime.timedelta(seconds=20 * int(rng.random.integers(540)))
        traded_at = (
            moment(rng.pick(["22:30", "22:29:59.999999"]), rng.pick([68, 529])) + offset
        )
        delay = datetime.timedelta(
            seconds=rng.spoil(1, [-5, 600, 600.000001, 86_400], 0.2)
        )
        symbol = rng.spoil(rng.symbol(), ["SPY"], 0.3)
        shares = rng.spoil(int(rng.random.integers(1, 500)), [None, 0, -1])
        timestamps = rng.spoil(traded_at, [None], 0.02), traded_at + delay
        trades += [
            (trade_id, symbol, *timestamps, rng.number(49, 51), shares)
        ] * rng.spoil(1, [2, 9])
    return trades


def _generate_changes(rng: _RandomDataGenerator) -> list[tuple]:
    return [
        (
            change_id,
            rng.symbol(),
            rng.spoil(day(4 * rng.random.integers(145)), [None]),
            moment("12:00", rng.random.integers(500)),
            rng.spoil(False, [True, None], 0.3),
            rng.spoil("Circuits", [None, "circuits"]),
            rng.spoil(rng.pick([1.0, 2.0]), EDGE_CASE_NUMBERS, 0.3),
        )
        for change_id in range(500)
    ]


def _generate_corporate_actions(rng: _RandomDataGenerator) -> list[tuple]:
    action_types = [
        "split",
        "SPLIT",
        "dividend",
        "Dividend",
        "dividend",
        "split ",
        "merger",
        None,
    ]
    actions = [
        ("XLY", TRADING_DAYS[200], "split", 3.0),
        ("xly", TRADING_DAYS[200], "Split", 2.0),
    ]
    actions.append(("XLY", TRADING_DAYS[200], "dividend", 0.4))
    for _ in range(150):
        actions.append(
            (rng.symbol(), rng.date(), rng.pick(action_types), rng.number(0.2, 3))
        )
    return [(action_id, *action) for action_id, action in enumerate(actions)]


def _generate_releases(rng: _RandomDataGenerator) -> list[tuple]:
    releases = []
    for week in range(-5, 80):
        for indicator in ("short_rate", "fuel_index", "price_index", "Short_Rate") * 2:
            released_on = rng.spoil(day(7 * week + rng.pick([1, 1, 5, 12])), [None])
            releases.append((indicator, day(7 * week), released_on, rng.number(1, 5)))
    return releases
