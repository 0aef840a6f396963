"""Holt's exponential smoothing with an additive trend, for many series in parallel.

Each series is one row, and the recurrence is a fold over the row's array, parameterized by its
``alpha`` and ``beta`` columns. Series and candidate parameters are therefore distributed across
the cluster like any other rows.

Define the state as s = (level + trend - y, trend), where y is the daily value. While y is
constant, one day maps s to M s, with M = [[1 - alpha - alpha beta, 1], [-alpha beta, 1]], and n
days add s' G s to the sum of squared errors (SSE), for a matrix G that depends only on n. Both
matrices are computed by repeated doubling up to the longest gap, so the cost scales with the
number of active days rather than the length of the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    explode,
    expr,
    first,
    lit,
    sequence,
    sort_array,
    struct,
)

from tallyard.operators.evaluation import with_pushdown_barrier

FORECAST_DAYS = 7

# Coarse-to-fine grid search for alpha and beta: try steps of 0.1, then refine around the best pair.
_GRID_STEPS = (0.1, 0.02)
_GRID_RADIUS = 5

# SQL expressions for the two components of a vector.
Vector = tuple[str, str]


def _struct_sql(**fields: str) -> str:
    return f"named_struct({', '.join(f'{name!r}, {value}' for name, value in fields.items())})"


def _apply_transition(s: Vector) -> Vector:
    """Return SQL for M s, using the transition matrix in the ``run`` struct."""
    return (
        f"(run.m11 * {s[0]} + run.m12 * {s[1]})",
        f"(run.m21 * {s[0]} + run.m22 * {s[1]})",
    )


def _bilinear_form(a: Vector, b: Vector) -> str:
    """Return SQL for a' G b: the product of the first components, summed over ``run``'s days."""
    return (
        f"({a[0]} * (run.g11 * {b[0]} + run.g12 * {b[1]})"
        f" + {a[1]} * (run.g12 * {b[0]} + run.g22 * {b[1]}))"
    )


def _with_run_matrices(series_df: DataFrame) -> DataFrame:
    """Add a ``runs`` array whose k-th element holds M and G for 2^k days."""
    one_day_sql = _struct_sql(
        m11="1 - alpha - alpha * beta",
        m21="-alpha * beta",
        **dict.fromkeys(("m12", "m22", "g11"), "1D"),
        **dict.fromkeys(("g12", "g22"), "0D"),
    )
    m_col1 = ("run.m11", "run.m21")
    m_col2 = ("run.m12", "run.m22")
    doubled_sql = _struct_sql(
        **dict(
            zip(
                ("m11", "m21", "m12", "m22"),
                (*_apply_transition(m_col1), *_apply_transition(m_col2)),
            )
        ),
        g11=f"run.g11 + {_bilinear_form(m_col1, m_col1)}",
        g12=f"run.g12 + {_bilinear_form(m_col1, m_col2)}",
        g22=f"run.g22 + {_bilinear_form(m_col2, m_col2)}",
    )
    append_sql = f"(runs, _) -> concat(runs, transform(slice(runs, -1, 1), run -> {doubled_sql}))"
    runs_sql = f"aggregate(array_repeat(0, array_max(steps.power)), array({one_day_sql}), {append_sql})"
    return with_pushdown_barrier(series_df, runs=expr(runs_sql))


def _fold_steps(start: str, **extra_updates: str) -> str:
    """Return SQL folding ``steps`` into the ``now`` accumulator: level, trend, SSE and extras."""
    state = ("(now.level + now.trend - step.value)", "now.trend")
    forecast_offset, trend = _apply_transition(state)
    next_state_sql = _struct_sql(
        level=f"step.value + {forecast_offset} - {trend}",
        trend=trend,
        sse=f"now.sse + {_bilinear_form(state, state)}",
        **{name: template.format(*state) for name, template in extra_updates.items()},
    )
    step_sql = (
        f"(now, step) -> transform(array(runs[step.power]), run -> {next_state_sql})[0]"
    )
    return f"aggregate(steps, {start}, {step_sql})"


def build_series(
    daily_df: DataFrame, value_col: str, by: Sequence[str], last_date: Column
) -> DataFrame:
    """Build one row per series, from its first ``date`` to ``last_date``, zero-filling gaps.

    ``steps`` is run-length encoded: each element represents 2^``power`` days of one ``value``.
    """
    gap_sql = "datediff(coalesce(get(days, i + 1).date, last_date + 1), day.date) - 1"
    powers_sql = (
        "filter(sequence(0, int(log2(gap + 1))), power -> getbit(gap, power) = 1)"
    )
    gap_steps_sql = (
        f"transform({powers_sql}, power -> {_struct_sql(value='0D', power='power')})"
    )
    active_step_sql = _struct_sql(value="double(day.value)", power="0")
    day_steps_sql = f"transform(array({gap_sql}), gap -> array_prepend({gap_steps_sql}, {active_step_sql}))[0]"
    sorted_days = sort_array(
        collect_list(struct("date", col(value_col).alias("value")))
    )
    return (
        daily_df.groupBy(*by)
        .agg(sorted_days.alias("days"))
        .withColumn("last_date", last_date)
        .withColumn(
            "steps", expr(f"flatten(transform(days, (day, i) -> {day_steps_sql}))")
        )
        .drop("days")
    )


def with_fixed_parameters(series_df: DataFrame, alpha: float, beta: float) -> DataFrame:
    """Set fixed smoothing parameters and start each series at its first value with zero trend."""
    return series_df.withColumns(
        {
            "alpha": lit(float(alpha)),
            "beta": lit(float(beta)),
            "start_level": expr("steps[0].value"),
            "start_trend": lit(0.0),
        }
    )


def _fit_initial_state() -> Column:
    """Return a struct of the SSE (first, for ordering), parameters and optimal initial state.

    Predictions are linear in the initial state, so a single fold smooths the series from a zero
    trend while tracking each prediction's sensitivity to the initial level (u) and trend (v).
    Regressing the residuals (e) on u and v gives the least-squares correction to the initial state.
    """
    vectors = {
        "e": ("-{0}", "-{1}"),
        "u": ("now.u1", "now.u2"),
        "v": ("now.v1", "now.v2"),
    }
    product_fields = ("eu", "ev", "uu", "uv", "vv")
    sensitivity_fields = ("u1", "u2", "v1", "v2")
    initial_state_sql = _struct_sql(
        level="steps[0].value",
        **dict.fromkeys(("trend", "sse", *product_fields), "0D"),
        **dict(zip(sensitivity_fields, ("1D", "0D", "1D", "1D"))),
    )
    sums_sql = _fold_steps(
        initial_state_sql,
        **{
            a + b: f"now.{a}{b} + {_bilinear_form(vectors[a], vectors[b])}"
            for a, b in product_fields
        },
        **dict(
            zip(
                sensitivity_fields,
                (*_apply_transition(vectors["u"]), *_apply_transition(vectors["v"])),
            )
        ),
    )
    level_delta, trend_delta = (
        f"coalesce(try_divide({numerator}, s.uu * s.vv - s.uv * s.uv), 0D)"
        for numerator in ("s.eu * s.vv - s.ev * s.uv", "s.ev * s.uu - s.eu * s.uv")
    )
    solution_sql = _struct_sql(
        sse=f"s.sse - {level_delta} * s.eu - {trend_delta} * s.ev",
        alpha="alpha",
        beta="beta",
        start_level=f"steps[0].value + {level_delta}",
        start_trend=trend_delta,
    )
    return expr(f"transform(array({sums_sql}), s -> {solution_sql})[0]")


def _expand_parameter_grid(
    candidates_df: DataFrame, param_col: str, step: float
) -> DataFrame:
    """Explode each row into a grid of ``param_col`` values in [0, 1] around its current value."""
    offsets = explode(sequence(lit(-_GRID_RADIUS), lit(_GRID_RADIUS)))
    return (
        candidates_df.withColumn("offset", offsets)
        .withColumn(param_col, F.round(col(param_col) + col("offset") * step, 9))
        .where(col(param_col).between(0, 1))
        .drop("offset")
    )


def with_fitted_parameters(series_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit each series' smoothing parameters and initial state by minimizing one-step-ahead SSE."""
    num_partitions = series_df.sparkSession.sparkContext.defaultParallelism
    passthrough_aggs = [
        first(name).alias(name) for name in series_df.columns if name not in by
    ]
    best_fit = F.min(_fit_initial_state()).alias("best")
    fitted_df = series_df.withColumns({"alpha": lit(0.5), "beta": lit(0.5)})
    for step in _GRID_STEPS:
        # The data is small but CPU-intensive, so set the partition count explicitly, not by size.
        alpha_grid_df = _expand_parameter_grid(fitted_df, "alpha", step).repartition(
            num_partitions, *by, "alpha"
        )
        best_df = (
            _with_run_matrices(_expand_parameter_grid(alpha_grid_df, "beta", step))
            .groupBy(*by)
            .agg(best_fit, *passthrough_aggs)
        )
        fitted_df = best_df.select(*series_df.columns, "best.*")
    return fitted_df.drop("sse")


def forecast(series_df: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Forecast each series with its smoothing parameters, returning one row per forecast day.

    Adds ``horizon``, ``forecast_date``, ``forecast`` and ``sse``, the sum of squared one-step-ahead
    errors. Forecasts are not rounded and may be negative.
    """
    final_state_sql = _fold_steps(
        _struct_sql(level="start_level", trend="start_trend", sse="0D")
    )
    final_state = col("end")
    horizon = col("horizon")
    return (
        with_pushdown_barrier(_with_run_matrices(series_df), end=expr(final_state_sql))
        .withColumn("horizon", explode(sequence(lit(1), lit(days))))
        .withColumns(
            {
                "forecast_date": date_add("last_date", horizon),
                "forecast": final_state["level"] + horizon * final_state["trend"],
                "sse": final_state["sse"],
            }
        )
        .drop("steps", "runs", "end")
    )
