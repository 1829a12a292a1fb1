"""Forecast each request's next p95 with a prediction interval, as a learned alternative to a fixed baseline.

A forecast is the log-scale median of the last few builds. The lookback should be short enough to track a level shift
but long enough to ignore an outlier. It is selected by backtesting on all earlier builds of all series, and the
interval comes from the backtest errors. The last build of every series is held out from both steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsift.functions.sql import exprs
from loadsift.operators.history import (
    BLOCK_ROWS,
    SERIES_KEYS,
    get_latency_series,
    with_preceding_values,
)
from loadsift.operators.ranking import with_group_aggregates
from loadsift.schemas import REQUEST_KEYS

LOOKBACKS = (1, 2, 3, 5, 7)

# Errors are quantized to this step size, which makes their sums exact and their percentiles cheap.
_ERROR_STEP = 0.001


def forecast_last_builds(
    history: DataFrame,
    coverage: float = 0.9,
    min_builds: int = 6,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the last build's `actual` p95 and out-of-sample forecast for each series with at least `min_builds` builds."""
    series = with_group_aggregates(
        with_preceding_values(get_latency_series(history), max(LOOKBACKS), block_rows),
        SERIES_KEYS,
        "count(*) AS builds",
    )
    lookback, low, high = _calibrate(
        series.filter("seq > 1 AND seq < builds"), coverage
    )
    return series.filter(f"seq = builds AND builds >= {min_builds}").selectExpr(
        *REQUEST_KEYS,
        "builds - 1 AS history",
        "pct95 AS actual",
        f"expm1({_log_median(lookback)}) AS predicted",
        f"least(predicted, greatest((1 + predicted) * exp({low}D) - 1, 0)) AS low",
        f"greatest(predicted, (1 + predicted) * exp({high}D) - 1) AS high",
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the forecasts' mean absolute log error and prediction interval coverage."""
    return forecasts.selectExpr(
        "count(*) AS forecasts",
        f"avg(abs(log1p(predicted) - {_clamped_log1p('actual')})) AS mean_log_error",
        "avg(IF(actual BETWEEN low AND high, 1D, 0D)) AS coverage",
    )


def _calibrate(backtest_rows: DataFrame, coverage: float) -> tuple[int, float, float]:
    """Return the lookback with the lowest absolute error and the bounds of the central `coverage` share of its log errors."""
    error = f"CAST(rint(({_clamped_log1p('pct95')} - {_log_median('lookback')}) / {_ERROR_STEP}D) AS BIGINT) AS error"
    tail_prob = (1 - coverage) / 2
    best = (
        backtest_rows.selectExpr(
            "pct95", "preceding", f"explode(array{LOOKBACKS}) AS lookback"
        )
        .selectExpr("lookback", error)
        .groupBy("lookback")
        .agg(
            *exprs(
                "sum(abs(error)) AS loss",
                f"percentile(error, array({tail_prob}D, {1 - tail_prob}D)) AS bounds",
            )
        )
        .orderBy("loss", "lookback")
        .first()
    )
    if best is None:
        return LOOKBACKS[0], 0.0, 0.0
    return best.lookback, best.bounds[0] * _ERROR_STEP, best.bounds[1] * _ERROR_STEP


def _clamped_log1p(value: str) -> str:
    return f"log1p(greatest({value}, 0))"


def _log_median(lookback: int | str) -> str:
    count = f"least({lookback}, size(preceding))"
    sorted_window = (
        f"sort_array(slice(preceding, size(preceding) - {count} + 1, {count}))"
    )
    lower, upper = (
        f"get({sorted_window}, CAST(({count} - {offset}) DIV 2 AS INT))"
        for offset in (1, 0)
    )
    return f"(({_clamped_log1p(lower)} + {_clamped_log1p(upper)}) / 2)"
