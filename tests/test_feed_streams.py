"""Streams over the finance and repair feeds against a plain replay of their messages."""

import json

import pytest
from pyspark.sql import functions as F

from packetlake.jobs import streams


def kept_messages(spark, folder, topic, event):
    """(key, fields) of the feed's valid messages in broker order."""
    rows = spark.read.parquet(f"{folder}/feed_messages.parquet").where(F.col("topic") == topic).orderBy("broker_time", "partition", "offset")
    for row in rows.collect():
        try:
            fields = json.loads(row.value)
        except ValueError:
            continue
        if isinstance(fields, dict) and fields.get("unique_id") is not None and str(fields.get("event_code")).strip() == event:
            yield fields["unique_id"], fields


def time_text(value):
    return None if not value or value.startswith("0000") else value[:19]


@pytest.mark.parametrize("job, table, event", [("stream_ingest_cash_draws", "cash_draws", "sk_finance_cash_draws"),
                                               ("stream_ingest_recharge_orders", "recharge_orders", "sk_finance_recharge")])
def test_latest_version_wins(spark, sf0001, job, table, event):
    expected = {}
    landed = spark.read.parquet(f"{sf0001}/{table}.parquet").withColumn("at", F.date_format("last_update_time", "yyyy-MM-dd HH:mm:ss"))
    for row in landed.collect():
        expected[row.unique_id] = max(expected.get(row.unique_id, ""), row["at"])
    for key, fields in kept_messages(spark, sf0001, event, event):
        expected[key] = max(expected.get(key, ""), time_text(fields.get("last_update_time")) or "")
    found = getattr(streams, job)(spark, sf0001)
    assert {r[0]: r[1] or "" for r in found.select("unique_id", F.date_format("last_update_time", "yyyy-MM-dd HH:mm:ss")).collect()} == expected


@pytest.mark.parametrize("job, table, event", [("stream_replay_packets", "packets", "sk_redbonus"), ("stream_replay_grabs", "grabs", "sk_redbonus_grab")])
def test_stored_facts_never_change(spark, sf0001, job, table, event):
    held, expected = {}, {}
    for row in spark.read.parquet(f"{sf0001}/{table}.parquet").orderBy("landed_at", "money").collect():
        held.setdefault(row.unique_id, float(row.money))
    for key, fields in kept_messages(spark, sf0001, event + "_re_data", event):
        expected.setdefault(key, held.get(key, float(fields["money"])))
    rows = getattr(streams, job)(spark, sf0001).collect()
    assert len(rows) == len(expected) and {r.unique_id: float(r.money) for r in rows} == expected
