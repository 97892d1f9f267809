"""Batch processing for a table of run requests.

Parameters are raw user input. Runs that fail validation are published under ``rejected`` with a
reason. Results for valid runs are published under ``results`` and returned. All runs share one
query plan, and runs with identical parameters are computed once.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, when

from tallygrid.operators.calibration import OUTLIER_COUNTS, outlier_counts
from tallygrid.operators.kcenter import compute_radii_per_setting
from tallygrid.operators.prefixes import (
    distinct_per_run,
    frequent_per_run,
    sticky_accuracy_per_run,
)
from tallygrid.plans.scratch import scratch_scope
from tallygrid.sources.stores import VersionedOutput

# Validation rules per run type, mapping each rejection reason to the SQL predicate that must hold.
_OUTLIER_RULES = {
    "param_d must lie between 0.01 and 1e7": "param_d BETWEEN 0.01D AND 1e7D",
    "param_m must be at least 0": "param_m >= 0",
}
_KCENTER_RULES = {
    "param_k must be at least 1": "param_k >= 1",
    "param_l must be at least 1": "param_l >= 1",
}
_FREQUENT_RULES = {
    "param_n must be null or at least 1": "param_n IS NULL OR param_n >= 1",
    "phi must be above 0 and at most 1": "phi > 0 AND phi <= 1",
}
_STICKY_RULES = {
    **_FREQUENT_RULES,
    "epsilon must be above 0 and below phi": "epsilon > 0 AND epsilon < phi",
    "delta must be above 0 and below 1": "delta > 0 AND delta < 1",
}
_DISTINCT_RULES = {
    "threshold must be null or at least 1": "threshold IS NULL OR threshold >= 1"
}


def _process_requests(
    runs: DataFrame,
    rules: Mapping[str, str],
    compute_results: Callable[[DataFrame], DataFrame],
    output_path: str,
) -> DataFrame:
    reasons = (
        when(expr(rule), None).otherwise(reason) for reason, rule in rules.items()
    )
    runs_with_reason = runs.withColumn("reason", coalesce(*reasons))
    output = VersionedOutput(runs.sparkSession, output_path)
    with scratch_scope(runs.sparkSession):
        output.write(
            results=compute_results(
                runs_with_reason.filter("reason IS NULL").drop("reason")
            ),
            rejected=runs_with_reason.filter("reason IS NOT NULL"),
        )
    return output.read("results")


def _include_invalid_runs(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Add an ``is_valid`` flag to the results, and a row with null results for each invalid run."""
    flagged_results = results.selectExpr("true AS is_valid", "*")
    return (
        runs.select("run_id")
        .join(flagged_results, "run_id", "left")
        .fillna(False, "is_valid")
    )


def run_outlier_requests(
    points: DataFrame, runs: DataFrame, output_path: str
) -> DataFrame:
    """Count exact and grid-based outliers for each ``run_id, set_id, param_d, param_m``."""

    def compute_results(valid_runs: DataFrame) -> DataFrame:
        counts = outlier_counts(points, valid_runs, ["set_id"])
        results = valid_runs.join(counts, ["set_id", "param_d", "param_m"], "left")
        return _include_invalid_runs(
            runs, results.select("run_id", *OUTLIER_COUNTS).fillna(0)
        )

    return _process_requests(runs, _OUTLIER_RULES, compute_results, output_path)


def run_kcenter_requests(
    points: DataFrame, runs: DataFrame, output_path: str
) -> DataFrame:
    """Compute coreset size, center count and radius per ``run_id, set_id, param_k, param_l``."""
    count_cols = ["n_points", "coreset_size", "n_centers"]

    def compute_results(valid_runs: DataFrame) -> DataFrame:
        radii = compute_radii_per_setting(points, valid_runs, ["set_id"])
        results = valid_runs.join(radii, ["set_id", "param_k", "param_l"], "left")
        return _include_invalid_runs(
            runs, results.select("run_id", *count_cols, "radius").fillna(0, count_cols)
        )

    return _process_requests(runs, _KCENTER_RULES, compute_results, output_path)


def run_frequent_requests(
    lines: DataFrame, runs: DataFrame, output_path: str
) -> DataFrame:
    """Find the exact frequent items for each ``run_id, port, param_n, phi``."""
    return _process_requests(
        runs, _FREQUENT_RULES, partial(frequent_per_run, lines), output_path
    )


def run_sticky_requests(
    lines: DataFrame, runs: DataFrame, output_path: str
) -> DataFrame:
    """Measure sticky sampling accuracy for each ``run_id, port, param_n, phi, epsilon, delta``."""
    return _process_requests(
        runs, _STICKY_RULES, partial(sticky_accuracy_per_run, lines), output_path
    )


def run_distinct_requests(
    lines: DataFrame, runs: DataFrame, output_path: str
) -> DataFrame:
    """Compute stream length, distinct count and maximum for each ``run_id, port, threshold``."""
    return _process_requests(
        runs, _DISTINCT_RULES, partial(distinct_per_run, lines), output_path
    )
