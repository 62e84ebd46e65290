"""Definitions of the `live` layer tables maintained by the streaming jobs."""

from betaline.marts.bars import BAR_KEY
from betaline.plans.tables import (
    BAR_DDL,
    BAR_VALUES_DDL,
    BY_FETCH_TIME,
    BY_MONTH,
    REJECTED_ROWS,
    VOLATILITY,
)
from betaline.sources.inputs import SCHEMAS
from betaline.sources.warehouse import Period, Table

FUND_WINDOW_KEY = ("symbol", "window_start")

_DELIVERY_DDL = "fetched_at timestamp_ntz, row_id bigint, deliveries bigint"
_TRADE_DDL = "trade_id bigint, symbol string, traded_at timestamp_ntz, price double, shares bigint"
_WINDOW_DDL = "symbol string, window_start timestamp_ntz"
_TRADE_PRICE_STRUCT = (
    "struct<traded_at: timestamp_ntz, trade_id: bigint, price: double>"
)
_BY_WINDOW = ("window_start", Period.HOUR)
_BY_TRADE = ("traded_at", Period.HOUR)

# Tables derived from the bar feed
BARS = Table("live", "bars", f"{BAR_DDL}, {_DELIVERY_DDL}", BAR_KEY, partition=BY_MONTH)
REJECTED_BARS = Table(
    "live", "rejected_bars", REJECTED_ROWS.schema, partition=BY_FETCH_TIME
)
CLOSES = Table(
    "live",
    "closes",
    f"symbol string, date date, close double, {_DELIVERY_DDL}",
    BAR_KEY,
    partition=BY_MONTH,
)
BENCHMARK_CLOSES = Table("live", "benchmark_closes", CLOSES.schema, BAR_KEY)
FUND_SPANS = Table(
    "live",
    "fund_spans",
    "symbol string, first_date date, last_date date, needs_from date",
)
LATEST_BETAS = Table(
    "live", "latest_betas", f"{VOLATILITY.schema}, needs_from date", ("symbol",)
)
DELIVERIES = Table(
    "live",
    "deliveries",
    "batch bigint, row_id bigint, fetched_at timestamp_ntz, symbol string, date date, close double",
    partition=BY_MONTH,
)
FEED_QUALITY = Table(
    "live",
    "feed_quality",
    "fetch_date date, received bigint, rejected bigint, null_closes bigint, repeats bigint, "
    "corrections bigint",
)

# Ledgers of processed trades, one per job so that jobs can start and stop independently
MINUTE_LEDGER = Table("live", "minute_bar_trades", _TRADE_DDL, partition=_BY_TRADE)
SWING_LEDGER = Table("live", "swing_alert_trades", _TRADE_DDL, partition=_BY_TRADE)
TURNOVER_LEDGER = Table("live", "turnover_trades", _TRADE_DDL, partition=_BY_TRADE)

# Tables derived from the trade stream
MINUTE_BARS = Table(
    "live",
    "minute_bars",
    f"symbol string, bar_start timestamp_ntz, {BAR_VALUES_DDL}, trades bigint",
    ("symbol", "bar_start"),
    partition=("bar_start", Period.HOUR),
)
QUARANTINED_TRADES = Table(
    "live",
    "set_aside_trades",
    f"{SCHEMAS['intraday_trades']}, reason string",
    partition=("received_at", Period.DAY),
)
SWING_ALERTS = Table(
    "live",
    "swing_alerts",
    f"{_WINDOW_DDL}, low double, high double, trades bigint, range_pct double",
    FUND_WINDOW_KEY,
    partition=_BY_WINDOW,
)
FUND_TURNOVER = Table(
    "live",
    "fund_turnover",
    f"{_WINDOW_DDL}, trades bigint, shares bigint, turnover double",
    FUND_WINDOW_KEY,
    partition=_BY_WINDOW,
)
SECTOR_TURNOVER = Table(
    "live",
    "sector_turnover",
    "sector_name string, window_start timestamp_ntz, trades bigint, symbols bigint, "
    "shares bigint, turnover double",
    ("sector_name", "window_start"),
    partition=_BY_WINDOW,
)
GROWTH = Table(
    "live",
    "growth",
    f"{_WINDOW_DDL}, opening {_TRADE_PRICE_STRUCT}, closing {_TRADE_PRICE_STRUCT}",
    FUND_WINDOW_KEY,
    partition=_BY_WINDOW,
)
RELATIVE_GROWTH = Table(
    "live",
    "relative_growth",
    f"{_WINDOW_DDL}, fund_growth double, market_growth double, relative_growth double",
    FUND_WINDOW_KEY,
    partition=_BY_WINDOW,
)
