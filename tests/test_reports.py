"""Report parsing, completeness and daily facts on small made-up report bodies."""

import datetime as dt
from decimal import Decimal

from builders import rows
from spendlens import schemas as S
from spendlens.operators import ads as D
from spendlens.sources import reports as R

DAY = dt.date(2026, 7, 1)
HEADER = "Date\tCampaignName\tCampaignId\tCampaignType\tClicks\tImpressions\tCost"


def _report(path, body, kind="campaign", cabinet="cab-1", day=DAY, landed=dt.datetime(2026, 7, 2, 21)):
    return {"file_path": path, "kind": kind, "cabinet_id": cabinet, "report_day": day, "landed_at": landed,
            "body": body}


def _reports(spark, *records):
    return rows(spark, S.AD_REPORTS, list(records))


def test_title_footer_crlf_and_short_rows(spark):
    # Made-up report: a quoted title, CRLF endings, a short row, a stray quote and a footer.
    body = (
        '"Some report title"\r\n' + HEADER + "\r\n"
        "2026-07-01\tA \"q\"\t101\tTEXT\t3\t100\t1234567\r\n"
        "2026-07-01\tshort\t102\r\n"
        "Total rows: 2\r\n"
    )
    reps = _reports(spark, _report("a/report.tsv", body))
    lines = R.parse_ad_reports(reps).collect()
    assert len(lines) == 1
    assert lines[0].line_no == 3 and lines[0].fields["CampaignName"] == 'A "q"'
    (reject,) = R.ad_report_rejects(reps).collect()
    assert (reject.reason, reject.line_no, reject.field_count, reject.expected_count) == ("field_count", 4, 3, 7)
    (fact,) = D.campaign_daily_facts(reps).collect()
    assert fact.cost == Decimal("1.234567") and fact.clicks == 3 and fact.impressions == 100


def test_bad_counters_and_dates(spark):
    # Made-up report with an unparseable counter, an impossible date and a bad campaign ID.
    body = "\n".join([
        HEADER,
        "2026-07-01\tA\t101\tTEXT\t--\t10\t2000000",
        "2026-02-30\tA\t101\tTEXT\t1\t10\t1000000",
        "2026-07-01\tB\t--\tTEXT\t1\t1\t1000000",
    ])
    reps = _reports(spark, _report("b/report.tsv", body))
    facts = {r.campaign_id: r for r in D.campaign_daily_facts(reps).collect()}
    assert facts[101].clicks == 0 and facts[101].cost == Decimal("2.000000")
    assert facts[0].campaign_name == "B"
    reasons = sorted(r.reason for r in R.ad_report_rejects(reps).collect())
    assert reasons == ["bad_date"]


def test_one_campaign_under_two_names_keeps_the_greatest(spark):
    body = "\n".join([HEADER, "2026-07-01\tA\t101\tTEXT\t1\t1\t1000000", "2026-07-01\tB\t101\tTEXT\t1\t1\t2000000"])
    reps = _reports(spark, _report("c/report.tsv", body))
    (kept,) = D.daily_facts(reps, "campaign").collect()
    assert kept.campaign_name == "B" and kept.cost == Decimal("2.000000")
    (summed,) = D.daily_facts(reps, "campaign", on_collision="sum").collect()
    assert summed.cost == Decimal("3.000000")


def test_slice_states(spark):
    accounts = rows(spark, S.AD_ACCOUNTS, [{"login": "acc", "cabinet_id": "cab-1"}])
    window = D.DateWindow(DAY, DAY + dt.timedelta(days=1))
    reps = _reports(
        spark,
        _report("d1/c.tsv", HEADER + "\n2026-07-01\tA\t1\tT\t1\t1\t1"),
        _report("d1/p.tsv", "   \n", kind="placement"),
        _report("d1/k.tsv", "Date\tCampaignId\n", kind="criterion"),
        _report("d2/c.tsv", "", day=DAY + dt.timedelta(days=1)),
        _report("d2/p.tsv", "no header here", kind="placement", day=DAY + dt.timedelta(days=1)),
    )
    status = {r.day: r for r in D.report_slice_status(accounts, reps, window).collect()}
    first, second = status[DAY], status[DAY + dt.timedelta(days=1)]
    assert (first.campaign_state, first.placement_state, first.criterion_state, first.complete) == (
        "ok", "empty", "empty", True)
    assert (second.campaign_state, second.placement_state, second.criterion_state, second.complete) == (
        "failed", "failed", "missing", False)
    reasons = sorted(r.reason for r in R.ad_report_rejects(reps).collect())
    assert reasons == ["empty", "no_header"]


def test_latest_landing_wins_and_replacement_is_idempotent(spark):
    old = _report("e/old.tsv", HEADER + "\n2026-07-01\tA\t1\tT\t1\t1\t1000000")
    new = _report("e/new.tsv", HEADER + "\n2026-07-01\tA\t1\tT\t5\t5\t5000000", landed=dt.datetime(2026, 7, 5))
    reps = _reports(spark, old, new)
    (fact,) = D.campaign_daily_facts(reps).collect()
    assert fact.clicks == 5
    target = D.daily_facts(D.latest_landings(reps, earliest=True), "campaign")
    fresh = D.daily_facts(D.latest_landings(reps), "campaign")
    slices = reps.select("cabinet_id", "report_day").distinct()
    once = D.replace_slices(target, fresh, slices)
    twice = D.replace_slices(once, fresh, slices)
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(fresh.collect())


def test_expected_slices_guard_reversed_window(spark):
    accounts = rows(spark, S.AD_ACCOUNTS, [{"login": "acc", "cabinet_id": ""}])
    assert D.expected_report_slices(accounts, D.DateWindow(DAY, DAY - dt.timedelta(days=1))).isEmpty()
    (row,) = D.expected_report_slices(accounts, D.DateWindow(DAY, DAY)).collect()
    assert row.cabinet_id == "acc"


def test_landed_files_read_like_the_table(spark, scratch):
    import os

    folder = os.path.join(scratch, "landing", "kind=campaign", "cabinet_id=cab-9", "day=2026-07-01")
    os.makedirs(folder)
    with open(os.path.join(folder, "report.tsv"), "w", encoding="utf-8") as f:
        f.write(HEADER + "\n2026-07-01\tA\t7\tT\t1\t2\t3000000\n")
    reps = R.read_landed_reports(spark, os.path.join(scratch, "landing"))
    (row,) = reps.collect()
    assert (row.kind, row.cabinet_id, row.report_day) == ("campaign", "cab-9", DAY)
    (fact,) = D.campaign_daily_facts(reps).collect()
    assert fact.campaign_id == 7 and fact.cost == Decimal("3.000000")


def test_only_the_reports_a_join_keeps_are_split(spark):
    # Made-up reports, of which the join keeps one.
    reports = _reports(spark, *(_report(path, HEADER + "\n2026-07-01\tA\t101\tTEXT\t3\t100\t5") for path in "ab"))
    kept = reports.join(reports.where("file_path = 'a'").select("file_path"), "file_path", "left_semi")
    days = R.accepted_lines(kept).select(R.line_date().alias("date")).where("date is not null")
    below_join = days._jdf.queryExecution().optimizedPlan().toString().split("Join LeftSemi")[1]
    assert "body" in below_join and "transform(" not in below_join
    assert [r.date for r in days.collect()] == [DAY]
