"""Default market conventions, used by the jobs unless a caller overrides them."""

# The benchmark fund.
BENCHMARK = "SPY"
BENCHMARK_NAME = "S&P 500 Benchmark"

# The eleven standard sector funds, with their sector and approximate index weight in percent.
STANDARD_SECTORS = (
    ("XLK", "Technology", 34.30),
    ("XLF", "Financials", 13.10),
    ("XLC", "Communication Services", 10.50),
    ("XLY", "Consumer Discretionary", 10.10),
    ("XLV", "Health Care", 9.92),
    ("XLI", "Industrials", 8.09),
    ("XLP", "Consumer Staples", 4.94),
    ("XLE", "Energy", 2.91),
    ("XLU", "Utilities", 2.39),
    ("XLRE", "Real Estate", 1.90),
    ("XLB", "Materials", 1.68),
)
STANDARD_SYMBOLS = ",".join([BENCHMARK, *(symbol for symbol, _, _ in STANDARD_SECTORS)])

# Sector groups compared in the regime mart.
OFFENSIVE = ("XLK", "XLY", "XLF")
DEFENSIVE = ("XLU", "XLP", "XLV")
TECHNOLOGY = "XLK"

# Risk-reward chart labels.
SAFETY = "Safety (Buy)"
MOMENTUM = "Momentum (Ride)"
TOXIC = "Toxic (Sell)"
STAGNANT = "Stagnant (Avoid)"
BENCHMARK_LABEL = "Benchmark"
INVESTMENT_TYPES = (SAFETY, MOMENTUM, TOXIC, STAGNANT, BENCHMARK_LABEL)

# Fallback label for funds with no sector name in the sector table.
UNCLASSIFIED = "Unclassified"

# Lookback periods in bars. The beta window covers the current bar and the 90 preceding bars.
HISTORY_BARS = 2200
BETA_WINDOW = 91
REWARD_LAG = 90
SESSIONS_PER_YEAR = 252

# Forecast training period and horizon in calendar days, and prediction interval coverage.
TRAINING_DAYS = 730
FORECAST_DAYS = 30
FORECAST_LEVEL = 0.95
