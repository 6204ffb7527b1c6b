"""Test analysis queries on small synthetic site datasets against hand-calculated results."""

from datetime import date, timedelta
from random import Random

import pytest

from rosterlens.period import Period
from rosterlens.plans.catalog import named_queries
from tests.support.compare import assert_same_rows, collect_sorted
from tests.support.small_roster import SITES
from tests.support.tables import append_file, at, make_site


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, sites=SITES, **options):
        append_file(tmp_path, "sites", sites)
        return named_queries()[query_name](spark, str(tmp_path), **options)

    return run_query


@pytest.fixture
def requests(tmp_path):
    common_fields = {"requested_at": at("2025-10-01")}
    default_request = {**common_fields, "request_id": 1}
    filtered_request = {
        **common_fields,
        "request_id": 2,
        "start_arg": "2025-6-30",
        "site_type": "yes",
        "chosen_offices": ["OTHER"],
    }
    invalid_request = {**common_fields, "request_id": 3, "end_arg": "2025-02-30"}
    append_file(
        tmp_path,
        "report_requests",
        [default_request, filtered_request, invalid_request, default_request],
    )


def days_after_start(days):
    return at("2025-01-01") + timedelta(days=days)


def test_cleaning_prefers_canonical_values_used_by_reports(spark, tmp_path):
    raw_site = make_site(
        latitude="1", longitude="2", start_date="1/1/2025", planned_end="2025-12-01"
    )
    dirty_rows = [
        {
            **raw_site,
            "office": "bto",
            "implementation": "yes",
            "completed": "no ",
            "city": "denver",
        }
    ] * 3
    sheet = [
        {**row, "site_name": str(n)}
        for n, row in enumerate([*dirty_rows, *[{**raw_site, "completed": "No"}] * 2])
    ]
    append_file(tmp_path, "sites_raw", sheet)
    cleaned_df = named_queries()["clean_site_table"](spark, str(tmp_path))
    assert (
        collect_sorted(cleaned_df, "office", "implementation", "completed", "city")
        == [("BTO", "Yes", "No", "denver")] * 5
    )


def test_static_and_interactive_counts_match_for_listed_offices_after_cleaning(
    spark, sample_dir, tmp_path
):
    queries = named_queries()
    columns = ["office", "implementation_sites", "training_sites", "recognized_sites"]
    queries["clean_site_table"](spark, sample_dir, folder=str(tmp_path))
    static_rows, interactive_rows = (
        set(
            collect_sorted(
                queries[f"office_summary_{report}"](spark, str(tmp_path)).filter(
                    "NOT is_total"
                ),
                *columns,
            )
        )
        for report in ("static", "interactive")
    )
    assert len(static_rows) >= 4 and static_rows <= interactive_rows


def test_projected_cohort_includes_earlier_sites(run):
    earlier_site = make_site(planned_end=at("2024-06-01"), actual_end=at("2024-09-09"))
    cohorts_df = run(
        "projected_cohort_ends",
        [
            earlier_site,
            make_site(planned_end=at("2024-08-01")),
            {**earlier_site, "coach": "Bo"},
        ],
    )
    assert collect_sorted(cohorts_df, "coach", "site_count", "actual_end") == [
        ("Ana", 2, at("2024-09-09"))
    ]


def test_running_sites_over_more_than_a_hundred_quarters(run):
    rng = Random(1)
    period = Period(date(1990, 1, 1), date(2025, 9, 30))
    intervals = [
        (
            rng.choice("abcdefgh"),
            *(days_after_start(-rng.randrange(14_000)) for _ in "se"),
        )
        for _ in range(60)
    ]
    expected = []
    for quarter in period.quarters():
        reported = [
            (name, start, end)
            for name, start, end in intervals
            if end.date() >= quarter.start
        ]
        running = [
            name
            for name, start, end in reported
            if start <= end and start.date() <= quarter.end
        ]
        if reported:
            expected.append(
                (
                    quarter.start,
                    "BTO",
                    len(reported),
                    len(running),
                    len(set(running)),
                    len(running),
                )
            )
    sites = [
        make_site(cohort_name=name, start_date=start, planned_end=end)
        for name, start, end in intervals
    ]
    assert (
        len(expected) > 124
        and collect_sorted(run("running_by_quarter", sites, period=period)) == expected
    )


def test_detects_conflicting_rows(run):
    sites = [
        make_site(site_name="a"),
        make_site(site_name="b"),
        make_site(site_name="b"),
        make_site(site_name="a", city=None, coach="Bo"),
    ]
    assert collect_sorted(run("conflicting_site_rows", sites)) == [
        ("BTO", "Alpha", "a", 2, 1, 4, ["city", "coach"])
    ]


def test_detects_duplicate_rows(run):
    sites = [
        make_site(participants=2),
        make_site(notes="x"),
        make_site(site_name="x"),
        make_site(participants=2),
        make_site(participants=2),
    ]
    assert collect_sorted(run("repeated_site_rows", sites)) == [
        (1, 5, 3, "BTO", "Alpha", None, True, 4)
    ]


def test_repairs_outlier_coordinates(run):
    outliers = [
        make_site(latitude=-105.0, longitude=39.5),
        make_site(longitude=105.0),
        make_site(latitude=10.0),
    ]
    assert collect_sorted(
        run("repair_coordinates", [*outliers, *[make_site()] * 3])
    ) == [
        (1, "swapped", 39.5, -105),
        (2, "longitude_sign", 39.75, -105),
        (3, "unexplained", None, None),
    ]


def test_anticipation_accuracy(run):
    sites = [
        make_site(
            anticipated_recognition_date=days_after_start(0),
            recognition_date=days_after_start(days),
        )
        for days in (-10, 0, 5, 25)
    ]
    assert collect_sorted(run("anticipation_accuracy", [*sites, make_site()])) == [
        ("BTO", 4, 2, 5, 0, 25)
    ]


def test_coach_scorecard(run):
    assert collect_sorted(run("coach_scorecard").filter("coach = 'Ana'")) == [
        ("BTO", "Ana", 2, 6, 4, 1, 3, 2, 0.5, 1)
    ]


def test_cohorts_sharing_a_boundary_date_overlap(run):
    intervals = {"a": (0, 9), "b": (9, 19), "c": (30, 30), "backwards": (5, 1)}
    sites = [
        make_site(
            cohort_name=name,
            start_date=days_after_start(start),
            planned_end=days_after_start(end),
        )
        for name, (start, end) in intervals.items()
    ]
    assert collect_sorted(run("coach_peak_load", sites)) == [
        ("Ana", 3, 2, date(2025, 1, 10), 21)
    ]


def test_teams_are_connected_components_of_coaches_sharing_cohorts(run):
    coach_cohorts = [
        ("Cy", "x"),
        ("Bo", "x"),
        ("Bo", "y"),
        ("Ana", "y"),
        ("Ana", ""),
        ("Di", ""),
    ]
    teams_df = run(
        "coach_teams",
        [make_site(coach=coach, cohort_name=name) for coach, name in coach_cohorts],
    )
    expected = [("Ana", "Ana", 5), ("Bo", "Ana", 5), ("Cy", "Ana", 5), ("Di", "Di", 1)]
    assert collect_sorted(teams_df, "coach", "team", "team_sites") == expected


def test_cohort_overruns(run):
    expected = [("BTO", 2025, 1, 0, -17, -17, -17), ("SCEP", 2025, 1, 0, -41, -41, -41)]
    assert collect_sorted(run("cohort_overruns")) == expected


def test_estimates_expected_recognitions_from_likelihood_ratings(run):
    assert collect_sorted(run("likelihood_outcomes")) == [
        ("BTO", "High", 2, 1, 0.5, 0, 0),
        ("BTO", "Low", 1, 1, 1, 1, 1),
        ("OTHER", "Low", 0, 0, None, 0, None),
    ]


def test_uncontacted_sites_rank_first_in_call_order(run):
    overdue_site = make_site(anticipated_recognition_date=at("2025-12-01"))
    sites = [
        {**overdue_site, "last_contact_date": at("2025-12-21")},
        overdue_site,
        {**overdue_site, "implementation": "Dropout"},
    ]
    call_list = collect_sorted(
        run("overdue_recognitions", sites),
        "call_order",
        "row_id",
        "days_overdue",
        "days_since_contact",
    )
    assert call_list == [(1, 2, 30, None), (2, 1, 30, 10)]


def test_enrolment_flow(run):
    assert collect_sorted(
        run("enrolment_flow_by_quarter").filter("office = 'BTO'").drop("office")
    ) == [
        (date(2024, 1, 1), 1, 0, 0, 1, 0, 0),
        (date(2025, 1, 1), 5, 0, 1, 6, 0, 1),
        (date(2025, 7, 1), 0, 3, 1, 6, 3, 2),
    ]


def test_recognition_curve_right_censors_recent_sites(run):
    sites = [
        make_site(recognition_date=days_after_start(days)) for days in (10, 100)
    ] + [make_site(start_date=days_after_start(320)), make_site()]
    assert_same_rows(
        run("recognition_curve", sites).collect(),
        [("BTO", 10, 4, 1, 0.25), ("BTO", 100, 2, 1, 0.625)],
    )


def test_ranking_excludes_cohorts_with_fewer_than_five_sites(run):
    ended_site = make_site(actual_end=days_after_start(9))
    recognized_site = make_site(
        actual_end=days_after_start(9), recognition_date=days_after_start(9)
    )
    sites = [
        *[ended_site] * 4,
        recognized_site,
        *[{**recognized_site, "coach": "Bo"}] * 5,
        *[{**recognized_site, "coach": "Cy"}] * 4,
    ]
    ranked_rows = collect_sorted(
        run("top_cohorts", sites), "office_rank", "coach", "recognition_rate"
    )
    assert ranked_rows == [(1, "Bo", 1), (2, "Ana", 0.2)]


def test_request_periods(run, requests):
    assert collect_sorted(
        run("resolve_report_periods"),
        "request_id",
        "period",
        "static_start",
        "site_type",
    ) == [
        (1, "20250701_to_20250930", "July 01, 2025", "all"),
        (2, "20250630_to_20250930", "June 30, 2025", "yes"),
        (3, None, None, None),
    ]


def test_request_view_counts(run, requests):
    assert collect_sorted(run("request_view_counts")) == [
        (1, 9, 4, 3, 5),
        (2, 4, 2, 1, 1),
    ]


def test_request_summaries(run, requests):
    totals_df = run("request_summaries").filter("is_total")
    assert collect_sorted(
        totals_df, "request_id", "total_participants", "pct_recognized"
    ) == [(1, 29, "133%"), (2, 111, "75%")]
