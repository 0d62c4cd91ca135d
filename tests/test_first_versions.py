"""The kept table of first versions against a version pick over all landings."""

import re

import pytest
from pyspark.sql import functions as F

from packetlake.sources.first_versions import FirstVersions
from packetlake.sources.stored import filter_valid_rows, read_ledger
from packetlake.sources.tables import load
from tests.conftest import data_root


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_updates_in_steps_equal_one_pick(spark, tmp_path, folder):
    landed = load(spark, str(data_root() / folder), "ledger")
    kept = FirstVersions(str(tmp_path / "days"))
    for until in ("2024-05-20", "2024-06-10 12:00:00", "2024-06-10 12:00:00", "2024-06-01", None, None):
        kept.update(filter_valid_rows(landed), until)
    for start, end in ((None, None), ("2024-06-09", "2024-06-10"), ("2024-05-30", "2024-06-12"), (None, "2024-05-02")):
        assert rows(read_ledger(kept, start, end)) == rows(read_ledger(landed, start, end))
    day = read_ledger(kept, "2024-06-09", "2024-06-10")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*dt#\d+ >= 2024-06-09", plan)
    files = kept.read("2024-06-09", "2024-06-10").select(F.input_file_name().alias("f")).distinct().collect()
    assert files and all("dt=2024-06-09" in x.f for x in files)


def test_later_versions_never_replace_first_ones(spark, tmp_path):
    """Made-up landings: a later version on another day, a tie, and an update that failed before it was noted."""
    def landing(*values):
        return spark.createDataFrame([values], "unique_id string, money int, billt_id int, create_time string, landed_at string").withColumns(
            {c: F.to_timestamp(c) for c in ("create_time", "landed_at")})

    first = landing("a", 2, 1, "2024-06-01 10:00:00", "2024-06-01 10:00:00").union(landing("a", 1, 1, "2024-06-01 10:00:00", "2024-06-01 10:00:00"))
    later = landing("a", 0, 1, "2024-06-03 10:00:00", "2024-06-04 10:00:00").union(landing("b", 7, 1, "2024-06-01 09:00:00", "2024-06-04 10:00:00"))
    kept = FirstVersions(str(tmp_path / "days"))
    with pytest.raises(FileNotFoundError):
        kept.read()
    kept.update(first.limit(0), "2024-05-01")
    assert kept.read().count() == 0
    kept.update(first)
    last = kept._last_update(spark).until
    later.withColumn("dt", F.to_date("create_time")).where("unique_id = 'b'").write.partitionBy("dt").parquet(f"{kept.path}/rows/until={last + 5}")
    kept.update(first.union(later))
    assert sorted((r.unique_id, r.money, r.create_time.day) for r in kept.read().collect()) == [("a", 1, 1), ("b", 7, 1)]
    assert kept.read("2024-06-03").count() == 0
