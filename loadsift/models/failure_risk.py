"""Predict a request's failure probability in the second half of a build, using a model trained on first halves.

The model is a two-level beta-binomial. A request's failure rate in its build is shrunk towards the rate of the same
request in the test's other builds, which is in turn shrunk towards the overall rate. The shrinkage parameters are tuned
by predicting each build's second quarter from its first, so no second-half data leaks into training.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from loadsift.functions.labels import FAILED
from loadsift.functions.sql import exprs
from loadsift.operators.skew import join_skewed_groups
from loadsift.schemas import REQUEST_KEYS
from loadsift.sinks.table import Table

TEST_REQUEST_KEYS = ["simulation", "request_name", "method"]

PRIOR_STRENGTH_GRID = (10, 30, 100, 300, 1000)
TRUST_GRID = (0.5, 0.75, 0.9)


@dataclass(frozen=True)
class Shrinkage:
    """Shrinkage parameters: `strength` is the prior's pseudo-count, and `trust` scales deviations from `overall_rate`."""

    overall_rate: float
    strength: float
    trust: float

    def columns(self) -> list[str]:
        return [f"{value!r}D AS {name}" for name, value in vars(self).items()]


@dataclass(frozen=True)
class FailureModel:
    """A fitted model. `pools` holds first-half sample and failure counts per test and request over all training builds."""

    shrinkage: Shrinkage
    pools: DataFrame

    @classmethod
    def fit(cls, outcomes: DataFrame) -> FailureModel:
        """Fit on the output of `split_outcomes`, which is read several times and should be materialized."""
        count_columns = ["opening_seen", "opening_failed", "early_seen", "early_failed"]
        pools = outcomes.groupBy(*TEST_REQUEST_KEYS).agg(
            *exprs(*(f"sum({name}) AS pool_{name}" for name in count_columns))
        )
        overall_rates = outcomes.selectExpr(
            *(_smoothed_rate(split) for split in ("opening", "early"))
        ).first()

        param_grid = ", ".join(
            f"struct({strength}D, {trust}D)"
            for strength, trust in product(PRIOR_STRENGTH_GRID, TRUST_GRID)
        )
        loss = _log_loss_expr(
            _risk_from("opening"),
            "early_seen - opening_seen",
            "early_failed - opening_failed",
        )
        # Decimal sums are order-independent, which keeps parameter selection deterministic.
        best_params = (
            outcomes.join(pools, TEST_REQUEST_KEYS)
            .selectExpr(
                "*",
                f"{overall_rates.opening!r}D AS overall_rate",
                f"inline(array({param_grid})) AS (strength, trust)",
            )
            .groupBy("strength", "trust")
            .agg(*exprs(f"sum(CAST({loss} AS DECIMAL(28, 9))) AS loss"))
            .orderBy("loss", "strength", "trust")
            .drop("loss")
            .first()
        )
        shrinkage = Shrinkage(
            overall_rates.early,
            *(best_params or (PRIOR_STRENGTH_GRID[0], TRUST_GRID[0])),
        )
        return cls(
            shrinkage,
            pools.select(*TEST_REQUEST_KEYS, "pool_early_seen", "pool_early_failed"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FailureModel:
        shrinkage = Table(spark, f"{folder}/shrinkage").read().first()
        return cls(Shrinkage(*shrinkage), Table(spark, f"{folder}/pools").read())

    def save(self, folder: str) -> None:
        spark = self.pools.sparkSession
        shrinkage = spark.range(1, numPartitions=1).selectExpr(
            *self.shrinkage.columns()
        )
        Table(spark, f"{folder}/pools").rewrite(self.pools)
        Table(spark, f"{folder}/shrinkage").rewrite(shrinkage)

    def predict_later(self, outcomes: DataFrame) -> DataFrame:
        """Return the predicted risk and actual outcomes for each training-build request with second-half samples."""
        holdout = (
            outcomes.filter("samples > 0")
            .join(self.pools, TEST_REQUEST_KEYS)
            .selectExpr("*", *self.shrinkage.columns())
        )
        return holdout.selectExpr(
            *REQUEST_KEYS, "samples", "failures", f"{_risk_from('early')} AS risk"
        )

    def score(self, samples: DataFrame) -> DataFrame:
        """Predict the failure risk of each request in unseen builds from their samples so far."""
        counts = samples.groupBy(*REQUEST_KEYS).agg(
            *exprs(
                "min(simulation) AS simulation",
                "count(*) AS seen",
                f"count_if({FAILED}) AS failed",
            )
        )
        features = (
            counts.join(self.pools, TEST_REQUEST_KEYS, "left")
            .fillna(0)
            .selectExpr("*", *self.shrinkage.columns())
        )
        return features.selectExpr(
            *REQUEST_KEYS,
            f"{_risk('seen', 'failed', 'pool_early_seen', 'pool_early_failed')} AS risk",
        )

    def evaluate(self, predictions: DataFrame) -> DataFrame:
        """Compute the log loss of `predict_later` and of a baseline that always predicts the overall rate."""
        risk_exprs = {
            "log_loss": "risk",
            "constant_log_loss": f"{self.shrinkage.overall_rate!r}D",
        }
        return predictions.selectExpr(
            "sum(samples) AS samples",
            *(
                f"sum({_log_loss_expr(risk_exprs[name], 'samples', 'failures')}) / sum(samples) AS {name}"
                for name in risk_exprs
            ),
        )


def split_outcomes(samples: DataFrame) -> DataFrame:
    """Count samples and failures per request in a build's first quarter (`opening`), first half (`early`) and second half."""
    build_stats = samples.groupBy("build_id").agg(
        *exprs(
            "count(*) AS size",
            "unix_micros(min(ts)) AS first",
            "unix_micros(max(ts)) AS last",
        )
    )
    in_first_quarter = "4 * unix_micros(ts) <= 3 * first + last"
    in_first_half = "2 * unix_micros(ts) <= first + last"
    conditions = {
        "opening_seen": in_first_quarter,
        "opening_failed": f"{in_first_quarter} AND {FAILED}",
        "early_seen": in_first_half,
        "early_failed": f"{in_first_half} AND {FAILED}",
        "samples": f"NOT ({in_first_half})",
        "failures": f"NOT ({in_first_half}) AND {FAILED}",
    }
    # Deferring min(simulation) to a second aggregation lets Spark use hash aggregation for the samples.
    return (
        join_skewed_groups(samples, build_stats, ["build_id"], "size")
        .groupBy("simulation", *REQUEST_KEYS)
        .agg(
            *exprs(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in conditions.items()
                )
            )
        )
        .groupBy(*REQUEST_KEYS)
        .agg(
            *exprs(
                "min(simulation) AS simulation",
                *(f"sum({name}) AS {name}" for name in conditions),
            )
        )
    )


def _smoothed_rate(split: str) -> str:
    return f"coalesce((sum({split}_failed) + 0.5D) / (sum({split}_seen) + 1), 0.5D) AS {split}"


def _risk(
    sample_count: str,
    failure_count: str,
    prior_sample_count: str,
    prior_failure_count: str,
) -> str:
    """Return the SQL expression for a request's failure risk. Requires the `Shrinkage` columns."""
    prior = f"({prior_failure_count} + strength * overall_rate) / ({prior_sample_count} + strength)"
    posterior = f"({failure_count} + strength * {prior}) / ({sample_count} + strength)"
    return f"(overall_rate + trust * ({posterior} - overall_rate))"


def _risk_from(split: str) -> str:
    sample_count = f"{split}_seen"
    failure_count = f"{split}_failed"
    return _risk(
        sample_count,
        failure_count,
        f"pool_{sample_count} - {sample_count}",
        f"pool_{failure_count} - {failure_count}",
    )


def _log_loss_expr(risk: str, sample_count: str, failure_count: str) -> str:
    return f"-(({failure_count}) * ln({risk}) + ({sample_count} - ({failure_count})) * ln(1 - {risk}))"
