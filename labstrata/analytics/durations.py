"""Duration statistics and predictions for workflow runs."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, percentile_approx

from labstrata.functions.times import instant, seconds_between
from labstrata.operators.joins import lookup
from labstrata.session import materialize

QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# Bucket library counts on a log scale; each bucket spans a factor of about 1.4.
SIZE_BUCKET_EXPR = "CAST(2 * log2(1 + library_count) AS int)"
# Run count at which a size bucket's median gets the same weight as its workflow's median.
MIN_TRAINING_RUNS = 10


def get_successful_runs(runs: DataFrame, states: DataFrame) -> DataFrame:
    """Return successful runs of named workflows, with duration and library count at start time."""
    run_times = states.groupBy("run_record_id").agg(
        expr("min(state_time) AS began_at"),
        expr(
            "min(state_time) FILTER (WHERE upper(status) = 'SUCCEEDED') AS succeeded_at"
        ),
    )
    initial_library_ids = (
        "filter(libraries, entry -> entry.association_date <= began_at).library_id"
    )
    return (
        runs.filter("workflow_name IS NOT NULL")
        .join(run_times.filter("succeeded_at IS NOT NULL"), "run_record_id")
        .select(
            "run_record_id",
            "workflow_name",
            "workflow_version",
            "succeeded_at",
            expr(
                f"nvl(array_size(array_distinct({initial_library_ids})), 0) AS library_count"
            ),
            seconds_between("began_at", "succeeded_at").alias("actual_seconds"),
        )
    )


def compute_duration_quantiles(successful_runs: DataFrame) -> DataFrame:
    """Estimate duration quantiles per workflow version using mergeable, bounded-size sketches."""
    estimates = percentile_approx("actual_seconds", list(QUANTILES.values()))
    return successful_runs.groupBy("workflow_name", "workflow_version").agg(
        expr("count(*) AS runs"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


@dataclass(frozen=True)
class DurationModel:
    """Predicts a run's duration from its workflow and library count.

    Durations are long-tailed, so the model uses medians, which minimise absolute error, at three
    levels: global, per workflow, and per workflow and size bucket. Predictions shrink the bucket
    median towards the workflow median, giving more weight to buckets with more runs.
    """

    medians: DataFrame

    @classmethod
    def fit(cls, successful_runs: DataFrame) -> "DurationModel":
        """Compute the medians for all three levels in a single rollup."""
        # Rounding to 1% steps limits the median aggregation to a few thousand distinct values.
        log_median = "median(round(log1p(actual_seconds), 2))"
        medians = (
            successful_runs.withColumn("band", expr(SIZE_BUCKET_EXPR))
            .rollup("workflow_name", "band")
            .agg(expr(f"{log_median} AS log_median"), expr("count(*) AS runs"))
        )
        return cls(materialize(medians, "duration-model"))

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``. Unseen workflows get the global median, or 0 if untrained."""
        global_median = (
            self.medians.filter("workflow_name IS NULL").select("log_median").scalar()
        )
        workflow_medians = self.medians.filter("band IS NULL").selectExpr(
            "workflow_name", "log_median AS usual"
        )
        bucket_adjustment = (
            f"nvl((log_median - usual) * runs / (runs + {MIN_TRAINING_RUNS}), 0)"
        )
        return (
            lookup(runs, workflow_medians, ["workflow_name"])
            .withColumns(
                {
                    "usual": coalesce("usual", global_median, lit(0.0)),
                    "band": expr(SIZE_BUCKET_EXPR),
                }
            )
            .transform(lookup, self.medians, ["workflow_name", "band"])
            .selectExpr(
                *runs.columns,
                f"expm1(usual + {bucket_adjustment}) AS predicted_seconds",
            )
        )


def backtest(successful_runs: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on runs that succeeded before ``cutoff`` and predict durations for the rest."""
    is_train = col("succeeded_at") < instant(cutoff)
    predictions = DurationModel.fit(successful_runs.filter(is_train)).predict(
        successful_runs.filter(~is_train)
    )
    return predictions.select(
        "run_record_id", "workflow_name", "actual_seconds", "predicted_seconds"
    )
