"""Per-run metrics derived from logged consumer counters: throughput, drain points and catch-up forecasts."""

from pyspark.sql import DataFrame

from keyferry.functions.expressions import (
    alias_exprs,
    over,
    struct_expr,
    seconds_between,
    window_start,
)
from keyferry.operators.ordered import (
    BlockWindowSpec,
    with_block_windows,
    max_before,
    previous,
)

QUIET_SECONDS = 10
# Lag that decreases by less than this many messages per second is treated as flat.
FLAT_SLOPE_THRESHOLD = 0.001

_COUNTERS = ["events", "applied", "errors"]


def compute_interval_rates(readings: DataFrame) -> DataFrame:
    """Compute counter deltas and the apply rate between consecutive readings of each run."""
    previous_reading = previous(
        struct_expr("read_at", *(f"{counter}_total" for counter in _COUNTERS))
    )
    seconds = seconds_between("before.read_at", "read_at")
    deltas = {
        f"new_{counter}": f"({counter}_total - before.{counter}_total)"
        for counter in _COUNTERS
    }
    return _with_run_windows(readings.distinct(), before=previous_reading).select(
        "run_id",
        "read_at",
        *alias_exprs(
            seconds=seconds,
            **deltas,
            applied_per_second=f"{deltas['new_applied']} / {seconds}",
        ),
        "lag_total",
    )


def find_drain_points(
    readings: DataFrame, quiet_seconds: float = QUIET_SECONDS
) -> DataFrame:
    """Find the first reading at which each run has had no lag and no new events for ``quiet_seconds``."""
    # A streak is a sequence of readings with the same level: the event total if there is no lag, otherwise 0.
    level = "IF(lag_total = 0 AND events_total > 0, events_total, 0) AS level"
    levels = _with_run_windows(
        readings.selectExpr("run_id", "read_at", level).distinct(),
        before=previous("level"),
    )
    streak_starts = levels.selectExpr(
        "run_id", "read_at", "level", "IF(level = before, NULL, read_at) AS start"
    )
    streaks = _with_run_windows(streak_starts, earlier_start=max_before("start"))
    is_drained = f"level > 0 AND start IS NULL AND {seconds_between('earlier_start', 'read_at')} >= {quiet_seconds}"
    drained_ts = f"IF({is_drained}, read_at, NULL)"
    return streaks.groupBy("run_id").agg(
        *alias_exprs(
            readings="count(*)",
            drained=f"min({drained_ts}) IS NOT NULL",
            drained_at=f"min({drained_ts})",
            quiet_since=f"min_by(earlier_start, {drained_ts})",
            events_at_drain=f"min_by(level, {drained_ts})",
        )
    )


def forecast_catchup(readings: DataFrame) -> DataFrame:
    """Fit a least-squares line to each run's lag and estimate when the lag reaches zero.

    Only runs with at least three readings of positive lag are returned. Regression statistics are computed per
    ten-minute bucket and then pooled, which avoids the precision loss of using raw epoch timestamps.
    """
    points = (
        readings.filter("lag_total > 0")
        .select("run_id", "read_at", "lag_total")
        .distinct()
    )
    bucketed = points.selectExpr("*", f"{window_start('read_at', 600)} AS origin")
    x = seconds_between("origin", "read_at")
    bucket_stats = bucketed.groupBy("run_id", "origin").agg(
        *alias_exprs(
            n="count(*)",
            first_at="min(read_at)",
            mean_x=f"avg({x})",
            y="avg(lag_total)",
            xx=f"regr_sxx(lag_total, {x})",
            xy=f"regr_sxy(lag_total, {x})",
        )
    )
    run_window = over(["run_id"])
    shifted = bucket_stats.selectExpr(
        "*", f"mean_x + {seconds_between(f'min(first_at) {run_window}', 'origin')} AS x"
    )
    centred = shifted.select(
        "*",
        *alias_exprs(
            dx=f"x - sum(n * x) {run_window} / sum(n) {run_window}",
            dy=f"y - sum(n * y) {run_window} / sum(n) {run_window}",
        ),
    )
    slope = "try_divide(sum(xy + n * dx * dy), sum(xx + n * dx * dx))"
    intercept = f"(sum(n * y) - {slope} * sum(n * x)) / sum(n)"
    regressions = centred.groupBy("run_id").agg(
        *alias_exprs(
            points="sum(n)",
            started_at="min(first_at)",
            slope=slope,
            intercept=intercept,
        )
    )
    is_catching_up = f"slope < -{FLAT_SLOPE_THRESHOLD}D"
    forecast = alias_exprs(
        catching_up=is_catching_up,
        seconds_to_drain=f"IF({is_catching_up}, -intercept / slope, NULL)",
    )
    return regressions.filter("points >= 3").select("*", *forecast)


def _with_run_windows(readings: DataFrame, **specs: BlockWindowSpec) -> DataFrame:
    return with_block_windows(readings, ["run_id"], ["read_at"], **specs)
