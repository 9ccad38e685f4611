"""Shared SQL fragments for the DuckDB reference queries.

The queries favour simplicity over performance, so that their logic is independent of the
Spark plans they validate. Timestamps are timezone-naive UTC.
"""

from pitlens.functions.stats import FLOAT_TOLERANCE
from pitlens.functions.time import to_micros
from pitlens.plans.defaults import AS_OF

AS_OF_US = to_micros(AS_OF)
SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
PANE_US = 5 * MINUTE_US
WINDOW_US = 30 * MINUTE_US


def round_half_up(value: str, sql_type: str = "DECIMAL(20,2)") -> str:
    """Return SQL that applies half-up rounding to a double's shortest decimal representation."""
    return f"TRY_CAST(CAST({value} AS VARCHAR) AS {sql_type})"


def total(value: str, sql_type: str = "DECIMAL(20,2)") -> str:
    """Return SQL that rounds amounts to cents and then sums them, defaulting to 0."""
    return f"TRY_CAST(coalesce(sum({round_half_up(value)}), 0) AS {sql_type})"


def exact_ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Return SQL for a ratio of non-negative integers, rounded half up; null on a zero divisor."""
    unscaled_value = f"(({numerator})::HUGEINT * {2 * 10**scale} + {denominator}) // nullif(2 * ({denominator}), 0)"
    return f"CAST(({unscaled_value}) * {10**-scale:.{scale}f} AS DECIMAL({precision},{scale}))"


def correlation(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation, which is null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def exceeds(statistic: str, threshold: str) -> str:
    """Return a greater-than predicate with a tolerance, so rounding error cannot decide ties."""
    return f"{statistic} > {threshold} + {FLOAT_TOLERANCE}"


def explode_windows(relation: str) -> str:
    """Return SQL that explodes each row into its six sliding windows, identified by ``end_us``."""
    return f"""(SELECT e.*, (event_us // {PANE_US} + nth) * {PANE_US} AS end_us
                FROM {relation} e, range(1, 7) AS windows(nth))"""


def in_last_day(epoch_us: str) -> str:
    """Return a predicate that checks whether a timestamp is in the dashboard's default range."""
    return f"{epoch_us} BETWEEN {AS_OF_US - 24 * HOUR_US} AND {AS_OF_US}"


BETS = "(SELECT DISTINCT * FROM bet_events)"
COUNTED_BETS = "(SELECT DISTINCT * FROM bet_events WHERE NOT is_shuffle)"
OUTCOMES = "(SELECT DISTINCT * FROM outcome_events)"
SEATS = "(SELECT DISTINCT * FROM seat_events)"
PLAYS = "(SELECT DISTINCT * FROM play_events)"

EVENTS = """(
    SELECT * FROM bet_events UNION ALL BY NAME SELECT * FROM outcome_events
    UNION ALL BY NAME SELECT * FROM seat_events UNION ALL BY NAME SELECT * FROM play_events)"""
FEED_EVENTS = (
    f"(SELECT * FROM {EVENTS} WHERE event_type NOT IN ('card_dealt', 'action'))"
)

STORED_ALERTS = (
    "(SELECT *, epoch_us(anomaly_detected_at) AS detected_us FROM stored_anomalies)"
)
