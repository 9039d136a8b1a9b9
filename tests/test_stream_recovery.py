"""Streams after an interruption and with late rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from churnwise.streaming import events as ev

DAY = dt.datetime(2016, 2, 1, 12)


def test_events_land_after_a_killed_first_batch(spark, tmp_path):
    source, table = str(tmp_path / "in"), tmp_path / "table"
    schema = "event_id long, id string, campaign_id long, event_type string, event_time timestamp, ingest_time timestamp, channel string, detail string"
    row = (1, "a", 7, " OFFER_SENT", DAY, DAY, "mail", None)
    spark.createDataFrame([row, row], schema).write.parquet(source)
    # What a batch leaves behind when it is killed while writing.
    (table / "batch=0" / "_temporary" / "0").mkdir(parents=True)
    ev.clean_events_sink(spark, spark.readStream.schema(schema).parquet(source), str(table), str(tmp_path / "ckpt"))
    spark.createDataFrame([row, (2, *row[1:])], schema).write.mode("append").parquet(source)
    ev.clean_events_sink(spark, spark.readStream.schema(schema).parquet(source), str(table), str(tmp_path / "ckpt"))
    assert sorted((r.event_id, r.event_type) for r in ev.read_clean_events(spark, str(table)).collect()) == [(1, "offer_sent"), (2, "offer_sent")]


def test_a_late_score_revises_alerts(spark, tmp_path):
    source, table = str(tmp_path / "in"), str(tmp_path / "table")
    schema = "score_id long, id string, model_name string, scored_at timestamp, churn_prob double"

    def deliver(*scores):
        rows = [(i, "a", "gbt_tuned", DAY + dt.timedelta(days=day), prob) for i, day, prob in scores]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        ev.live_risk_alerts_stream(spark, spark.readStream.schema(schema).parquet(source), table, str(tmp_path / "ckpt"))
        return sorted((r.score_id, r.scored_at) for r in ev.read_alerts(spark, table).collect())

    at = lambda day: DAY + dt.timedelta(days=day)
    assert deliver((1, 0, 0.2), (3, 4, 0.9)) == [(3, at(4))]
    # An older high score comes late: it raises the alert, the later one no longer does.
    assert deliver((2, 2, 0.8)) == [(2, at(2))]
    # So does an older low score, after which the next one alerts again.
    assert deliver((4, 3, None), (5, 5, 0.95)) == [(2, at(2)), (3, at(4))]


def test_alerts_do_not_depend_on_how_scores_are_cut_into_batches(spark):
    rng = random.Random(4)
    rows = [(i, f"c{rng.randrange(40)}", DAY + dt.timedelta(hours=rng.randrange(200)), rng.choice([None, 0.1, 0.4, 0.5, 0.9]), rng.randrange(3)) for i in range(400)]
    rows += [(*row[:4], 2) for row in rows if row[4] == 0][:9]  # delivered twice
    scores = spark.createDataFrame(rows, ev.SCORE_SCHEMA + ", batch int")
    standing = {}
    for batch in range(3):
        changes = ev.changed_alerts(scores.where(F.col("batch") <= batch), batch).collect()
        assert all(r.alerting != standing.get(r.score_id, False) for r in changes)
        standing |= {r.score_id: r.alerting for r in changes}
    want, last = set(), {}
    for score_id, customer, _, prob in sorted({row[:4] for row in rows}, key=lambda row: (row[2], row[0])):
        reached = prob is not None and prob >= 0.5
        if reached and not last.get(customer):
            want.add(score_id)
        last[customer] = reached
    assert {i for i, alerting in standing.items() if alerting} == want
