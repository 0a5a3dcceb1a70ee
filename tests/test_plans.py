"""Plan properties and the writing jobs: pushed filters, no Python UDFs, atomic versions, gates."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spendlens import queries
from spendlens.operators import ads as D
from spendlens.operators import marts as M
from spendlens.operators import quality as Q
from spendlens.params import DEFAULT_RUN
from spendlens.plans import ads as ads_job
from spendlens.plans import crm as crm_job
from spendlens.plans import marts as marts_job
from spendlens.plans.storage import Parts, TableStore
from spendlens.sources.tables import Tables
from spendlens.streaming.reports import stream_report_ingest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _pushed(plan: str) -> str:
    """All pushed-filter lists of the plan's scans, joined."""
    return " ".join(part.split("]")[0] for part in plan.split("PushedFilters: [")[1:])


@pytest.mark.parametrize("name", ["build_matched_leads", "build_campaign_mart", "sync_crm_leads", "ad_report_rejects"])
def test_no_python_udfs_in_plans(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_crm_window_reaches_the_scan(spark, sf0001):
    plan = _plan(queries.changed_leads_window(spark, sf0001))
    assert "created_at" in _pushed(plan)


def test_report_window_reaches_the_scan(spark, sf0001):
    plan = _plan(queries.report_slice_status(spark, sf0001))
    assert "report_day" in _pushed(plan)


def test_keywords_meet_leads_in_equi_joins(spark, sf0001):
    plan = _plan(queries.project_keyword_match(spark, sf0001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_ingestion_writes_complete_slices_then_fails(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    store = TableStore(spark, os.path.join(scratch, "store"))
    window = D.DateWindow(dt.date(2026, 1, 1), DEFAULT_RUN.as_of)
    with pytest.raises(ads_job.IncompleteSlicesError):
        ads_job.ingest_ads(t.ad_reports, t.ad_accounts, t.campaigns, store, window, DEFAULT_RUN.run_ts)
    written = store.read("campaign_facts").select(*D.FACT_COLUMNS["campaign"])
    expected = queries.full_ad_reload(spark, sf0001)
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    first = store.latest_version("campaign_facts")
    ads_job.ingest_ads(t.ad_reports, t.ad_accounts, t.campaigns, store, window, DEFAULT_RUN.run_ts,
                       fail_on_incomplete=False)
    assert store.latest_version("campaign_facts") > first
    again = store.read("campaign_facts").select(*D.FACT_COLUMNS["campaign"])
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, written.collect()), key=repr)


def test_a_stream_of_reports_keeps_no_bodies_in_memory(spark, sf0001, scratch):
    t, window = Tables(spark, sf0001), D.DateWindow(dt.date(2026, 7, 1), dt.date(2026, 7, 3))
    reports = D.in_window(t.ad_reports, window)
    reports.coalesce(1).write.parquet(os.path.join(scratch, "landing"))
    store, held = TableStore(spark, os.path.join(scratch, "store")), []
    before = set(spark.sparkContext._jsc.getPersistentRDDs())

    def clock(_):
        held.extend(set(spark.sparkContext._jsc.getPersistentRDDs()) - before)
        return DEFAULT_RUN.run_ts

    stream = spark.readStream.schema(reports.schema).parquet(os.path.join(scratch, "landing"))
    stream_report_ingest(stream, t.ad_accounts, store, window, os.path.join(scratch, "checkpoint"), clock).awaitTermination()
    expected = D.window_facts(t.ad_accounts, t.ad_reports, window, "campaign")
    written = store.read("campaign_facts").select(*expected.columns)
    assert held == [] and written.count() > 0
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_uncommitted_version_is_invisible(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.write(spark.createDataFrame([(1,)], "x int"), "t")
    spark.createDataFrame([(2,)], "x int").write.parquet(store.table_path("t", "99999999999999999999"))
    assert [r.x for r in store.read("t").collect()] == [1]


def test_failed_reconciliation_keeps_the_published_mart(spark, sf0001, scratch):
    run = queries.NightlyRun(Tables(spark, sf0001), DEFAULT_RUN)
    store = TableStore(spark, os.path.join(scratch, "store"))
    cmart, facts, matched = run.campaign_mart(), run.facts("criterion"), run.matched
    good = marts_job.rebuild_criterion_mart(cmart, facts, matched, store)
    version = store.latest_version("criterion_mart")
    broken_matched = matched.withColumn("lead_date", F.date_add("lead_date", 1))
    with pytest.raises(Q.ReconciliationError):
        marts_job.rebuild_criterion_mart(cmart, facts, broken_matched, store)
    assert store.latest_version("criterion_mart") == version
    assert good.count() == M.build_criterion_mart(cmart, facts, matched).count()


def test_other_sessions_read_the_published_view(spark, sf0001, scratch):
    run = queries.NightlyRun(Tables(spark, sf0001), DEFAULT_RUN, stage=True)
    store = TableStore(spark, os.path.join(scratch, "store"))
    mart = marts_job.rebuild_criterion_mart(run.campaign_mart(), run.facts("criterion"), run.matched, store)
    seen = spark.newSession().table(marts_job.CRITERION_VIEW)
    expected = M.criterion_view(mart)
    assert seen.dtypes == expected.dtypes and seen.count() > 0
    assert sorted(map(repr, seen.collect())) == sorted(map(repr, expected.collect()))


def test_crm_sync_logs_what_is_odd_in_its_batch(spark, sf0001, scratch, caplog):
    t = Tables(spark, sf0001)
    store = TableStore(spark, os.path.join(scratch, "store"))
    with caplog.at_level("INFO", logger=crm_job.__name__):
        crm_job.sync_leads(t.crm_leads, t.crm_contacts, t.lead_store, store, DEFAULT_RUN.crm_window, DEFAULT_RUN.run_ts)
    for what in ("NULL values", "oversized IDs", "duplicates"):
        assert f"crm_leads, {what}: " in caplog.text


# ---------------------------------------------------------------- tables in parts


def files(store, name):
    return {row.f for row in store.read(name).select(F.input_file_name().alias("f")).distinct().collect()}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_replaced_days_leave_the_files_of_others(spark, scratch):
    store, by_day = TableStore(spark, os.path.join(scratch, "store")), Parts.by_column("date")
    days = [dt.date(2026, 7, i) for i in (1, 2, 3)]
    store.write(spark.createDataFrame([(d, i) for i, d in enumerate([*days, None])], "date date, x int"), "t", by_day)
    before = files(store, "t")
    fresh = spark.createDataFrame([(days[1], 7)], "date date, x int")
    store.replace_parts(fresh, "t", by_day, by_day.of(spark.createDataFrame([(d,) for d in days[1:]], "date date")))
    assert rows(store.read("t")) == rows(spark.createDataFrame([(days[0], 0), (days[1], 7), (None, 3)], "date date, x int"))
    assert len(files(store, "t") & before) == 2 and len(files(store, "t") - before) == 1
    assert rows(store.read("t", ["date=2026-07-02", "date=2026-07-03"])) == [(days[1], 7)]
    store.write(fresh.limit(0), "t", by_day)
    assert store.read("t").count() == 0 and store.read("t").columns == ["date", "x"]


def test_replaced_files_go_unless_they_are_read(spark, scratch):
    store, parts = TableStore(spark, os.path.join(scratch, "store")), Parts.by_key("x", 2)
    table = spark.range(20).withColumnRenamed("id", "x")
    store.write(table, "t", parts)
    other = TableStore(spark, store.root)
    with store.reading("t") as old:
        store.replace_parts(table.where("x < 5"), "t", parts, ["key_part=0", "key_part=1"])
        assert store.drop_replaced("t") == [] and old.count() == 20
    assert store.drop_replaced("t", dt.timedelta(hours=1)) == [] and other.drop_replaced("t") == []
    dropped = store.drop_replaced("t")
    assert len(dropped) == 2 and not any(os.path.exists(os.path.join(store.root, x)) for x in dropped)
    assert rows(store.read("t")) == [(i,) for i in range(5)] and store.drop_replaced("t") == []


def test_a_small_crm_batch_rewrites_only_its_parts(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    store, p = TableStore(spark, os.path.join(scratch, "store")), DEFAULT_RUN
    crm_job.sync_leads(t.crm_leads, t.crm_contacts, t.lead_store, store, p.crm_window, p.run_ts)
    before, stored = files(store, "lead_store"), store.read("lead_store")
    one = t.crm_leads.where(p.crm_window.contains_ntz("created_at")).orderBy("estate_buy_id").limit(1)
    later = p.run_ts + dt.timedelta(days=1)
    crm_job.sync_leads(one, t.crm_contacts, t.lead_store, store, p.crm_window, later)
    lead = one.first().estate_buy_id
    assert len(before - files(store, "lead_store")) == 1
    now = store.read("lead_store")
    assert [r.estate_buy_id for r in now.where(F.col("updated_at") == F.lit(later).cast("timestamp_ntz")).collect()] == [lead]
    assert rows(now.where(f"estate_buy_id != {lead}")) == rows(stored.where(f"estate_buy_id != {lead}"))


def test_a_report_without_a_required_column_fails_alone(spark, scratch):
    day, landed = dt.date(2026, 7, 1), dt.datetime(2026, 7, 2)
    head = {"campaign": "", "placement": "\tPlacement", "criterion": "\tAdGroupId\tAdGroupName\tCriterionId\tCriterion\tDevice"}
    value = {"campaign": "", "placement": "\tsite", "criterion": "\t1\tgroup\t2\tword\tphone"}
    reports = []
    for cabinet in ("good", "bad"):
        for kind in head:
            cost = "Cost" if (cabinet, kind) != ("bad", "placement") else "Price"
            body = f"Date\tCampaignName\tCampaignId\tCampaignType{head[kind]}\tClicks\tImpressions\t{cost}\n2026-07-01\t{cabinet}\t{len(cabinet)}\ttext{value[kind]}\t1\t10\t5000000\n"
            reports.append((f"{cabinet}/{kind}", kind, cabinet, day, landed, body))
    landings = spark.createDataFrame(reports, "file_path string, kind string, cabinet_id string, report_day date, landed_at timestamp, body string")
    accounts = spark.createDataFrame([("good", None), ("bad", None)], "login string, cabinet_id string")
    campaigns = spark.createDataFrame([], "campaign_id bigint, campaign_name string, ad_network_type string, cabinet_id string, updated_at timestamp_ntz")
    store = TableStore(spark, os.path.join(scratch, "store"))
    with pytest.raises(ads_job.IncompleteSlicesError, match="1 incomplete report slices: bad/bad/2026-07-01"):
        ads_job.ingest_ads(landings, accounts, campaigns, store, D.DateWindow(day, day), DEFAULT_RUN.run_ts)
    for table in (*ads_job.FACT_TABLES.values(), "campaigns"):
        assert [r.cabinet_id for r in store.read(table).collect()] == ["good"]
    assert [r.placement_state for r in store.read("incomplete_report_slices").collect()] == ["failed"]
