"""Definitions of the tables maintained by the batch jobs, grouped by warehouse layer."""

from betaline.marts.bars import BAR_KEY
from betaline.sources.files import LANDED_FIELDS_DDL, CORRUPT_RECORD_COL
from betaline.sources.inputs import SCHEMAS
from betaline.sources.warehouse import Period, Table

BAR_VALUES_DDL = "open double, high double, low double, close double, volume bigint"
BAR_DDL = f"symbol string, date date, {BAR_VALUES_DDL}"
BY_MONTH = ("date", Period.MONTH)
BY_FETCH_TIME = ("fetched_at", Period.DAY)
_BY_FETCH_DATE = ("fetch_date", Period.DAY)
_BOUNDS_DDL = "lower_bound double, upper_bound double"

# stage: typed source rows, including duplicates
STAGE = Table(
    "stage", "feed_bars", f"row_id bigint, fetched_at timestamp_ntz, {BAR_DDL}"
)
LANDED_STAGE = Table(
    "stage",
    "landed_bars",
    f"row_id bigint, source_format string, fetch_date date, {BAR_DDL}",
    partition=_BY_FETCH_DATE,
)
FRAME_STAGE = Table("stage", "frame_bars", f"download_id bigint, {BAR_DDL}")

# raw: one bar per symbol and date
RAW = Table(
    "raw", "market_data", SCHEMAS["market_data"], key=BAR_KEY, partition=BY_MONTH
)

# dimensions
UNIVERSE = Table(
    "dimensions", "universe", "symbol string, mentions bigint, lists bigint"
)
SECTORS = Table(
    "dimensions", "sector_metadata", SCHEMAS["sector_metadata"], key=("symbol",)
)
SECTOR_VERSIONS = Table(
    "dimensions",
    "weight_history",
    "symbol string, version int, sector_name string, approx_weight_pct double, "
    "valid_from date, valid_to date, is_current boolean",
    key=("symbol", "version"),
)

# marts
VOLATILITY = Table(
    "marts",
    "sector_volatility",
    "symbol string, sector_name string, date date, rolling_covariance double, "
    "rolling_market_variance double, rolling_beta double, weighted_impact double",
    key=BAR_KEY,
    order=("symbol", "date"),
    partition=BY_MONTH,
)
REGIME = Table(
    "marts",
    "market_regime",
    "date date, offensive_beta double, defensive_beta double, sentiment_spread double, "
    "tech_bubble_ratio double",
    order=("date",),
)
RISK_REWARD = Table(
    "marts",
    "risk_reward_scatter",
    "symbol string, date date, sector_name string, approx_weight_pct double, "
    "avg_risk_beta double, total_return_pct double, investment_type string",
    order=("-date", "symbol"),
)
PREDICTIONS = Table(
    "marts",
    "prediction_table",
    f"symbol string, date date, forecast double, {_BOUNDS_DDL}",
)
FORECAST_CONE = Table(
    "marts",
    "forecast_combined",
    "symbol string, sector_name string, date date, actual_beta double, forecast_beta double, "
    f"{_BOUNDS_DDL}, type string",
    order=("symbol", "date"),
)
SPIKE_ALERTS = Table(
    "marts",
    "volatility_spike_alerts",
    "symbol string, date date, daily_return double, baseline_volatility double, z_score double, "
    "market_wide boolean",
    key=BAR_KEY,
)
INTRADAY_BARS = Table(
    "marts",
    "intraday_bars",
    f"symbol string, bar_start timestamp_ntz, {BAR_VALUES_DDL}, trades bigint, vwap double, "
    "date date",
    order=("symbol", "bar_start"),
    partition=("date", Period.DAY),
)
NIGHTLY_BETAS = Table(
    "marts",
    "nightly_betas",
    "night date, symbol string, date date, rolling_beta double, weighted_impact double, "
    "final_beta double",
    order=("symbol",),
    partition=("night", Period.DAY),
)

# models
BETA_MODELS = Table(
    "models",
    "beta_forecaster",
    "symbol string, training_rows bigint, last_date date, last_beta double, last_move double, "
    "momentum double, step_spread double, spread_growth double",
)
REGIME_MODEL = Table(
    "models", "regime_classifier", "intercept double, weights array<double>"
)
MODEL_SCORES = Table(
    "models",
    "held_out_scores",
    "model string, cases bigint, accuracy double",
    key=("model",),
)

# audit: quarantined records, skipped inputs and data quality results
REJECTED_ROWS = Table(
    "audit",
    "rejected_rows",
    f"{SCHEMAS['bar_feed']}, reject_reason string",
    partition=BY_FETCH_TIME,
)
REJECTED_LINES = Table(
    "audit",
    "rejected_lines",
    f"source_format string, fetch_date date, {LANDED_FIELDS_DDL}, {CORRUPT_RECORD_COL} string, "
    "reject_reason string",
    partition=_BY_FETCH_DATE,
)
UNREADABLE_FRAMES = Table(
    "audit",
    "unreadable_downloads",
    "download_id bigint, symbol string, run_date date, attempt int, problem string, "
    "payload_bytes int",
)
SKIPPED_SYMBOLS = Table("audit", "symbols_without_bars", "symbol string")
SKIPPED_SERIES = Table(
    "audit",
    "series_without_model",
    "symbol string, training_rows bigint, reason string",
)
SKIPPED_TRENDS = Table("audit", "series_without_trend", SKIPPED_SERIES.schema)
DUPLICATE_KEYS = Table(
    "audit",
    "duplicate_bar_keys",
    "symbol string, date date, copies bigint, versions bigint",
)
SEAM_VIOLATIONS = Table(
    "audit",
    "forecast_seam_violations",
    "symbol string, date date, forecast double, max_hist_date date",
)
COVERAGE = Table(
    "audit",
    "symbol_coverage",
    "symbol string, bars bigint, last_date date, sessions_behind bigint, status string",
)
TEST_RESULTS = Table(
    "audit",
    "test_results",
    "run_id string, model string, test string, column_name string, violations bigint, "
    "passed boolean",
    key=("run_id", "model", "test", "column_name"),
)
