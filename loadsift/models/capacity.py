"""Capacity model: each request's response time as a linear function of load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsift.functions.sql import exprs
from loadsift.operators.gates import FIXED_LIMITS
from loadsift.operators.summary import filter_timed_samples
from loadsift.operators.timeline import with_active_users
from loadsift.schemas import REQUEST_KEYS

# Slopes at or below this value, in milliseconds per user, are treated as flat.
FLAT_SLOPE_THRESHOLD = 0.001


def fit_capacity(
    samples: DataFrame,
    users: DataFrame,
    limit_ms: int = FIXED_LIMITS.response_time,
    min_samples: int = 30,
) -> DataFrame:
    """Regress successful response times on active users per request, and estimate the load that reaches `limit_ms`."""
    regressions = (
        with_active_users(filter_timed_samples(samples).filter("status = 'OK'"), users)
        .groupBy(*REQUEST_KEYS)
        .agg(
            *exprs(
                "count(*) AS samples",
                "regr_slope(response_time, active) AS slope",
                "regr_intercept(response_time, active) AS intercept",
                "IF(min(response_time) < max(response_time), regr_r2(response_time, active), NULL) AS r2",
                "min(active) < max(active) AS load_varies",
            )
        )
    )
    reaches_limit = f"slope > {FLAT_SLOPE_THRESHOLD} AND intercept < {limit_ms}"
    valid_fits = regressions.filter(f"load_varies AND samples >= {min_samples}").drop(
        "load_varies"
    )
    return valid_fits.selectExpr(
        "*",
        f"IF({reaches_limit}, ({limit_ms} - intercept) / slope, NULL) AS users_at_limit",
    )
