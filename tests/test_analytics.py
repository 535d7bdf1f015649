"""Run duration estimates and predictions, checked against actual values."""

import math
from collections import defaultdict
from random import Random
from statistics import mean, median

from labstrata.analytics import durations, queries
from labstrata.specs import build_spec_sql
from tests.support import parse_timestamp, create_df, run_sql, values

RUNS_SCHEMA = """run_record_id int, workflow_name string, library_count int, succeeded_at timestamp_ntz,
    actual_seconds double"""
PAST = parse_timestamp("2025-01-01")
CUT = parse_timestamp("2025-06-01")
FUTURE = parse_timestamp("2025-12-01")


def test_approx_quantiles_are_within_rank_tolerance(spark, sample_dir):
    actual_durations = defaultdict(list)
    for _, name, version, _, seconds in run_sql(
        sample_dir, build_spec_sql("run_durations")
    )[1]:
        actual_durations[name, version].append(seconds)
    rows = queries.approx_duration_quantiles(spark, sample_dir).collect()
    assert {row[:2]: row.runs for row in rows} == {
        key: len(runs) for key, runs in actual_durations.items()
    }
    for row in rows:
        for column, quantile in durations.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * row.runs), 1)
            max_rank = math.ceil((quantile + 0.01) * row.runs)
            assert (
                row[column]
                in sorted(actual_durations[row[:2]])[min_rank - 1 : max_rank]
            )


def test_backtest_returns_all_held_out_runs_with_actual_durations(spark, awkward_dir):
    _, runs = run_sql(awkward_dir, build_spec_sql("run_durations"))
    rows = queries.run_duration_model(spark, awkward_dir).collect()
    held_out_runs = [
        (run[0], run[1], run[4]) for run in runs if run[3] >= queries.TRAINING_CUTOFF
    ]
    assert held_out_runs and sorted(row[:3] for row in rows) == sorted(held_out_runs)
    assert all(0 <= row.predicted_seconds < math.inf for row in rows)


def test_model_outperforms_workflow_median_on_held_out_runs(spark):
    rng, runs = Random(1), []
    for run_id in range(1500):
        name, library_count = rng.choice(["per library", "fixed"]), rng.randint(0, 30)
        base_seconds = 100 * (1 + library_count) if name == "per library" else 900
        outlier_factor = 100 if rng.random() < 0.02 and run_id < 1000 else 1
        seconds = base_seconds * outlier_factor * rng.lognormvariate(0, 0.2)
        runs.append(
            (run_id, name, library_count, PAST if run_id < 1000 else FUTURE, seconds)
        )
    medians = {
        name: median(r[4] for r in runs[:1000] if r[1] == name)
        for _, name, *_ in runs[:20]
    }

    rows = durations.backtest(create_df(spark, RUNS_SCHEMA, runs), CUT).collect()
    model_mae = mean(abs(row.actual_seconds - row.predicted_seconds) for row in rows)
    assert model_mae < 0.7 * mean(
        abs(row.actual_seconds - medians[row.workflow_name]) for row in rows
    )


def test_unseen_workflow_falls_back_to_global_median_or_zero_without_training_data(
    spark,
):
    unseen_run = (9, "new", 1, FUTURE, 5.0)
    training_runs = [
        (n, "old", 1, PAST, seconds) for n, seconds in enumerate([0.0, 600.0, 90000.0])
    ]
    [prediction] = durations.backtest(
        create_df(spark, RUNS_SCHEMA, [*training_runs, unseen_run]), CUT
    ).collect()
    assert abs(prediction.predicted_seconds - 600) < 6
    untrained_predictions_df = durations.backtest(
        create_df(spark, RUNS_SCHEMA, [unseen_run]), CUT
    )
    assert values(untrained_predictions_df, "predicted_seconds") == {0: 1}
