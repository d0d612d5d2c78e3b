"""Fixed vocabularies and default parameters of the credit book."""

from __future__ import annotations

# Products. The first three amortize (level instalments); cards revolve.
AMORTIZING_PRODUCTS = ("personal_loan", "auto_loan", "mortgage")
REVOLVING_PRODUCTS = ("credit_card",)
PRODUCTS = AMORTIZING_PRODUCTS + REVOLVING_PRODUCTS

# Delinquency buckets from least to most severe; the position is the severity.
BUCKETS = ("current", "dpd_30", "dpd_60", "dpd_90_plus", "default")
LIVE_BUCKETS = BUCKETS[:4]
DELINQUENT_BUCKETS = BUCKETS[1:]

# Account statuses and the terminal ones.
STATUSES = ("active", "paid_off", "defaulted", "recovery_complete")
TERMINAL_STATUSES = ("paid_off", "defaulted", "recovery_complete")

# Legal month-to-month bucket moves: stay, go one deeper, or cure fully to
# current; default is absorbing.
LEGAL_TRANSITIONS = (
    ("current", "current"),
    ("current", "dpd_30"),
    ("dpd_30", "dpd_30"),
    ("dpd_30", "dpd_60"),
    ("dpd_30", "current"),
    ("dpd_60", "dpd_60"),
    ("dpd_60", "dpd_90_plus"),
    ("dpd_60", "current"),
    ("dpd_90_plus", "dpd_90_plus"),
    ("dpd_90_plus", "default"),
    ("dpd_90_plus", "current"),
    ("default", "default"),
)

# Borrower attribute vocabularies.
AGE_BANDS = ("18-24", "25-34", "35-44", "45-54", "55-64", "65+")
INCOME_BANDS = ("under_25k", "25k_to_50k", "50k_to_75k", "75k_to_100k", "over_100k")
REGIONS = ("northeast", "midwest", "south", "west")
SCORE_BANDS = ("subprime", "near_prime", "prime", "prime_plus", "super_prime")

# Inclusive credit-score ranges of each score band.
SCORE_BAND_RANGES = (
    ("subprime", 300, 600),
    ("near_prime", 601, 660),
    ("prime", 661, 720),
    ("prime_plus", 721, 780),
    ("super_prime", 781, 850),
)

# Event types of the loan-state event log.
EVENT_TYPES = ("origination", "delinquency_transition", "lifecycle_transition")

# Missed payments that trigger default: instalment loans and cards.
MISSED_TO_DEFAULT_INSTALMENT = 4
MISSED_TO_DEFAULT_REVOLVING = 6

# Recovery after default per product: (recovery rate, lag in months).
RECOVERY_PARAMETERS = {
    "personal_loan": (0.08, 6),
    "auto_loan": (0.45, 3),
    "mortgage": (0.70, 12),
    "credit_card": (0.08, 6),
}

# Card minimum payment: interest plus 1% of the statement, at least 30.00.
CARD_MINIMUM_RATE = 0.01
CARD_MINIMUM_FLOOR = 30.00

# IFRS 9 thresholds: significant increase in credit risk.
SICR_PD_MULTIPLE = 2.0
SICR_PD_DELTA = 0.02
# Behavioural life of a card when discounting, in months.
CARD_BEHAVIOURAL_TERM_MONTHS = 24
# Discounting horizon of Stage 1 (half of the 12-month window).
STAGE1_DISCOUNT_MONTHS = 6
# Markov horizons in monthly steps.
PD_HORIZON_12M = 12
PD_HORIZON_LIFETIME = 120

# Roll rates and vintages.
LOW_COUNT_THRESHOLD = 10
VINTAGE_MAX_MOB = 99
VINTAGE_CENSOR_THRESHOLD = 10

# Backtest dates (quarter starts) and loss horizon.
BACKTEST_DATES = (
    "2022-01-01",
    "2022-04-01",
    "2022-07-01",
    "2022-10-01",
    "2023-01-01",
    "2023-04-01",
    "2023-07-01",
    "2023-10-01",
)
BACKTEST_HORIZON_MONTHS = 12
# Last months of the quarters between which the allowance is compared.
QUARTER_END_MONTHS = tuple(f"{year}-{month:02d}-01" for year in (2022, 2023, 2024) for month in (3, 6, 9, 12))

# Name of the probability-weighted allowance row.
WEIGHTED_SCENARIO = "probability_weighted"

# Open end of a validity range.
OPEN_END_DATE = "9999-12-31"
