"""Tests for error-prone report definitions, with hand-calculated expected results."""

import inspect
import math
from concurrent.futures import ThreadPoolExecutor

from tallyard.catalog import duckdb_sql, get_named_queries
from tallyard.operators.filters import filter_dates
from tallyard.reports import engagement, errors, people, periods, sessions, tools, usage
from tallyard.tables import DATA_TABLES
from tests.builders import parse_utc, parse_date, make_df
from tests.support import assert_rows, assert_same_table, connect_duckdb, rows_of


def _make_rows_at(*times: str, **values) -> list[dict]:
    return [{"timestamp": parse_utc(f"2025-05-{time}"), **values} for time in times]


def _make_session_rows(*intervals: tuple[str, str]) -> list[dict]:
    return [
        {
            "session_id": f"s{i}",
            "started_at": parse_utc(f"2025-05-{start}"),
            "ended_at": parse_utc(f"2025-05-{end}"),
        }
        for i, (start, end) in enumerate(intervals)
    ]


def test_date_filter_includes_full_start_and_end_dates(spark):
    times = ["01 23:59:59.999999", "02 00:00:00", "03 23:59:59.999999", "04 00:00:00"]
    requests_df = make_df(spark, "api_requests", _make_rows_at(*times))
    filtered_df = filter_dates(
        requests_df, "2025-05-02", parse_date("2025-05-03")
    ).select("timestamp")
    assert_rows(filtered_df, [(parse_utc(f"2025-05-{time}"),) for time in times[1:3]])


def test_date_filtered_queries_match_reference_sql(spark, odd_dir):
    start_date, end_date = "2025-04-21", "2025-04-30"
    connection = connect_duckdb(odd_dir)
    for name, spec in DATA_TABLES.items():
        if spec.time_column:
            predicate = (
                f"\"{spec.time_column}\"::DATE BETWEEN '{start_date}' AND '{end_date}'"
            )
            connection.read_parquet(f"{odd_dir}/{name}.parquet").filter(
                predicate
            ).create_view(name)

    date_range_queries = {
        name: query
        for name, query in get_named_queries().items()
        if "start_date" in inspect.signature(query).parameters and duckdb_sql(name)
    }
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(
            lambda query: query(spark, odd_dir, start_date, end_date).toArrow(),
            date_range_queries.values(),
        )
    for name, result in zip(date_range_queries, results):
        assert_same_table(result, connection.sql(duckdb_sql(name)).to_arrow_table())


def test_overview_returns_zeros_for_empty_input_and_propagates_nan_cost(spark):
    assert rows_of(usage.overview_metrics(make_df(spark, "api_requests", []))) == [
        (0,) * 8
    ]
    nan_cost_df = make_df(spark, "api_requests", [{}, {"cost_usd": math.nan}])
    assert math.isnan(usage.overview_metrics(nan_cost_df).first().total_cost_usd)


def test_seven_day_lookback_covers_eight_dates(spark):
    requests_df = make_df(
        spark,
        "api_requests",
        _make_rows_at("01 23:59:59", "02 00:00:00", "09 08:00:00"),
    )
    overview = periods.trailing_days_overview(requests_df, [7]).first()
    assert overview[:4] == (7, parse_date("2025-05-02"), parse_date("2025-05-09"), 2)


def test_token_efficiency_averages_ratios_and_token_metrics_divides_sums(spark):
    token_counts = [(0, 10), (10, 10), (10, 30)]
    requests_df = make_df(
        spark,
        "api_requests",
        [
            {"input_tokens": n_in, "output_tokens": n_out}
            for n_in, n_out in token_counts
        ],
    )
    assert usage.token_efficiency(requests_df).first().output_input_ratio == 2.0
    assert usage.token_metrics(requests_df).first().input_output_ratio == 0.4


def test_unmatched_users_rank_as_one_group_with_distinct_session_count(spark):
    emails = ["ada@example.test", "ADA@example.test", "who@example.test", None]
    requests_df = make_df(spark, "api_requests", [{"email": email} for email in emails])
    top_users_df = people.top_users_by_tokens(
        requests_df, make_df(spark, "employees", [{}]), top_n=1
    )
    assert rows_of(top_users_df) == [(1, None, None, None, None, None, 45, 0.75, 3, 1)]


def test_levels_sort_naturally_with_other_labels_last(spark):
    levels = ["L10", "Intern", "L2", "L1"]
    employees_df = make_df(
        spark, "employees", [{"email": level, "level": level} for level in levels]
    )
    requests_df = make_df(
        spark, "api_requests", [{"email": email} for email in [*levels, None]]
    )
    result_df = people.tokens_by_level(requests_df, employees_df).select(
        "level", "sort_key"
    )
    assert rows_of(result_df) == [
        ("L1", 1),
        ("L2", 2),
        ("L10", 10),
        ("Intern", None),
        (None, None),
    ]


def test_zero_duration_sessions_count_in_statistics_but_not_in_duration_metrics(spark):
    rows = _make_session_rows(("01 08:00", "01 08:00"), ("01 09:00", "01 09:10"))
    sessions_df = make_df(
        spark, "sessions", [row | {"event_count": n} for row, n in zip(rows, (1, 5))]
    )
    assert rows_of(sessions.session_statistics(sessions_df)) == [
        (2, 3.0, 5.0, 10.0, 3.0)
    ]
    assert rows_of(sessions.session_metrics(sessions_df)) == [(2, 5.0, 10.0, 10.0)]


def test_tool_without_executions_has_null_result_metrics(spark):
    decisions_df = make_df(spark, "tool_decisions", [{}, {"decision": "later"}])
    summary_df = tools.tool_usage_summary(
        decisions_df, make_df(spark, "tool_results", [])
    )
    assert rows_of(summary_df) == [("grep", 2, 1, 0, None, None, None, None, 0.5, None)]


def test_daily_error_rate_can_exceed_one_and_skips_days_without_requests(spark):
    requests_df = make_df(spark, "api_requests", _make_rows_at("01", "01", "02"))
    errors_df = make_df(spark, "api_errors", _make_rows_at("02", "02", "02", "03"))
    assert rows_of(errors.error_rate_by_day(requests_df, errors_df)) == [
        (parse_date("2025-05-01"), 2, 0, 0.0),
        (parse_date("2025-05-02"), 1, 3, 3.0),
    ]


def test_error_recovery_requires_strictly_later_request_and_nonempty_session_id(spark):
    request_rows = _make_rows_at("01 08:00:00", "03 08:00:00.5") + _make_rows_at(
        "09", session_id=""
    )
    error_rows = _make_rows_at("01 07:59:59", "01 08:00:00", "04") + _make_rows_at(
        "01", session_id=""
    )
    result_df = errors.error_recovery(
        make_df(spark, "api_requests", request_rows),
        make_df(spark, "api_errors", error_rows),
    )
    assert_rows(result_df, [(None, 4, 2, 86_400.75, 86_400.75)])


def test_events_are_attributed_to_latest_prompt_regardless_of_time_gap(spark):
    prompt_rows = _make_rows_at("01 08:00", "01 08:00", "20 08:00") + _make_rows_at(
        "01 08:00", prompt_length=99
    )
    turns_df = sessions.prompt_turn_costs(
        make_df(spark, "user_prompts", prompt_rows),
        make_df(
            spark, "api_requests", _make_rows_at("01 07:59", "01 08:00", "19 23:00")
        ),
        make_df(spark, "tool_results", _make_rows_at("20 08:00")),
    )
    assert_rows(
        turns_df.drop("session_id", "turn_start"),
        [(1, 99, 2, 30, 0.5, 0), (2, 40, 0, 0, 0.0, 1)],
    )


def test_peak_concurrency_counts_shared_endpoints_and_sessions_spanning_midnight(spark):
    rows = _make_session_rows(
        ("01 22:00", "03 01:00"), ("03 01:00", "03 01:00"), ("06 09:00", "05 09:00")
    )
    assert_rows(
        sessions.peak_concurrent_sessions(make_df(spark, "sessions", rows)),
        [
            (parse_date("2025-05-01"), 1, 1, parse_utc("2025-05-01 22:00")),
            (parse_date("2025-05-02"), 0, 1, parse_utc("2025-05-02 00:00")),
            (parse_date("2025-05-03"), 1, 2, parse_utc("2025-05-03 01:00")),
        ],
    )


def test_identity_resolution_links_shared_emails_transitively_and_ignores_blanks(spark):
    chain_length = 40
    linked_rows = [
        {"user_id": f"u{i:02d}", "email": email}
        for i in range(chain_length)
        for email in (f"e{i}", f" E{i + 1} ")
    ]
    isolated_rows = [
        {"user_id": f"x{i}", "email": email}
        for i, email in enumerate([" ", "", "É", "é"])
    ]
    result_df = engagement.resolve_user_identities(
        make_df(spark, "sessions", isolated_rows),
        make_df(spark, "api_requests", linked_rows),
    )
    assert_rows(
        result_df,
        [
            (f"u{i:02d}", "u00", chain_length, chain_length + 1)
            for i in range(chain_length)
        ]
        + [
            ("x0", "x0", 1, 0),
            ("x1", "x1", 1, 0),
            ("x2", "x2", 1, 1),
            ("x3", "x3", 1, 1),
        ],
    )
