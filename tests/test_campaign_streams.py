"""Campaign event stream jobs and the score-feed alerts against reference SQL,
plus restart behaviour of the checkpointed streams."""

from __future__ import annotations

import pytest

from churnwise.plans import campaign_jobs as cj
from tests.conftest import assert_rows_match, duck_connection, rows_of_duck, rows_of_spark, sf_dir

CASES = [
    ("offer_events_clean_sink", cj.offer_events_clean_sink, cj.OFFER_EVENTS_CLEAN_SINK_SQL, ["event_id"]),
    (
        "campaign_daily_funnel_stream",
        cj.campaign_daily_funnel_stream,
        cj.CAMPAIGN_DAILY_FUNNEL_STREAM_SQL,
        ["campaign_id", "day", "event_type"],
    ),
    ("campaign_outcomes", cj.campaign_outcomes, cj.CAMPAIGN_OUTCOMES_SQL, ["campaign_id"]),
    ("acceptance_by_tier", cj.acceptance_by_tier, cj.ACCEPTANCE_BY_TIER_SQL, ["risk_segment", "month"]),
    ("offer_response_latency", cj.offer_response_latency, cj.OFFER_RESPONSE_LATENCY_SQL, ["campaign_id"]),
    ("late_event_report", cj.late_event_report, cj.LATE_EVENT_REPORT_SQL, ["campaign_id", "day"]),
    ("live_risk_alerts", cj.live_risk_alerts, cj.LIVE_RISK_ALERTS_SQL, ["score_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql, keys):
    d = sf_dir(folder)
    got = rows_of_spark(job(spark, d))
    want = rows_of_duck(duck_connection(d), sql)
    assert_rows_match(got, want, keys, rel=1e-9, abs_tol=1e-9)


def test_rerun_of_stream_changes_nothing(spark):
    """A second run resumes from the checkpoint: no event is landed twice."""
    d = sf_dir("sf0.001")
    first = rows_of_spark(cj.offer_events_clean_sink(spark, d))
    second = rows_of_spark(cj.offer_events_clean_sink(spark, d))
    assert len(first) == len(second) == len({r["event_id"] for r in second})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streamed_current_scores_equal_batch_merge(spark, folder):
    """The upsert stream, fed one file per micro-batch, gives exactly the batch
    merge of all delivered score rows; a rerun from the checkpoint changes nothing."""
    from churnwise.plans import score_reports

    d = sf_dir(folder)
    want = rows_of_spark(score_reports.current_scores(spark, d))
    got = rows_of_spark(cj.streaming_current_scores(spark, d))
    assert_rows_match(got, want, ["model_name", "id"], rel=0, abs_tol=0)
    again = rows_of_spark(cj.streaming_current_scores(spark, d))
    assert_rows_match(again, want, ["model_name", "id"], rel=0, abs_tol=0)


def test_score_upsert_across_batches_is_cut_free(spark, tmp_path):
    """Rows of one (model, id) spread over three files, the later score
    delivered first and a tie on ``scored_at`` broken by ``score_id``."""
    import datetime as dt

    from churnwise.operators.assemble import current_scores
    from churnwise.sources.schemas import SCHEMAS
    from churnwise.streaming import events as st

    t = dt.datetime(2016, 1, 1)
    files = [
        [(3, "m", "a", t + dt.timedelta(days=2), 0.9), (1, "m", "b", t, 0.2)],
        [(1, "m", "a", t, 0.1), (4, "m", "b", t, None), (5, "n", "a", t, 0.5)],
        [(2, "m", "a", t + dt.timedelta(days=2), 0.3), (6, "n", "a", t - dt.timedelta(days=1), 0.7)],
    ]
    schema = SCHEMAS["churn_scores"]
    src = tmp_path / "feed"
    all_rows = None
    for i, rows in enumerate(files):
        part = spark.createDataFrame(
            [{"score_id": r[0], "model_name": r[1], "id": r[2], "scored_at": r[3], "churn_prob": r[4]} for r in rows],
            schema,
        )
        part.coalesce(1).write.parquet(str(src / f"part{i}"))
        all_rows = part if all_rows is None else all_rows.unionByName(part)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(src / "part*"))
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    st.current_scores_stream(spark, stream, table, ckpt)
    got = {(r["model_name"], r["id"]): (r["score_id"], r["churn_prob"]) for r in st.read_current_scores(spark, table).collect()}
    want = {(r["model_name"], r["id"]): (r["score_id"], r["churn_prob"]) for r in current_scores(all_rows).collect()}
    assert got == want == {("m", "a"): (3, 0.9), ("m", "b"): (4, None), ("n", "a"): (5, 0.5)}
    assert spark.read.parquet(table).select("batch").distinct().count() == 3


def test_one_micro_batch_takes_many_files(spark, tmp_path):
    """Events delivered in many small files are counted in one pass, not in a pass per file."""
    raw = spark.read.parquet(f"{sf_dir('sf0.001')}/offer_events.parquet").limit(60)
    raw.repartition(12).write.parquet(str(tmp_path / "offer_events.parquet"))
    rows = cj.campaign_daily_funnel_stream(spark, str(tmp_path)).collect()
    table, _ = cj._stream_dirs(spark, str(tmp_path), "campaign_daily_funnel")
    assert sum(r.events for r in rows) == raw.select("event_id").distinct().count()
    assert spark.read.parquet(f"{table}/seen").select("batch").distinct().count() == 1
