"""Stream jobs over the landed broker records of a folder.

Each job runs its stream until it has caught up with the available records
(``availableNow``), then returns the resulting keyed table as read back.
Progress, rejects and tables live in a fresh folder below the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packetlake import codes, schemas
from packetlake.jobs.common import Tables
from packetlake.operators.ledger import user_dimension
from packetlake.session import materialize, run_folder
from packetlake.sources import stored
from packetlake.sources.tables import scan_or_empty
from packetlake.streaming import ingest
from packetlake.streaming.ingest import LEDGER_NAMES, MEMBER_NAMES, StreamPaths
from packetlake.streaming.live_figures import LiveFigures


def _paths(spark: SparkSession, name: str) -> StreamPaths:
    return StreamPaths(run_folder(spark, name))


_TYPES = dict(schemas.LEDGER_COLUMNS + schemas.MEMBER_COLUMNS + schemas.PACKET_COLUMNS + schemas.GRAB_COLUMNS)


def _read(spark: SparkSession, table, cols: list[str]) -> DataFrame:
    """The keyed table's current rows, or no rows of those columns when no batch ever ran."""
    rows = table.read(spark)
    if rows is None:
        return spark.createDataFrame([], schemas.struct_of([(c, _TYPES[c]) for c in cols]))
    return rows.select(*[f"`{c}`" for c in cols])


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Keyed ledger table kept from ledger messages: each message replaces the stored entry."""
    Tables(spark, root)
    paths = _paths(spark, "stream_ingest")
    ingest.ingest_ledger(ingest.file_message_stream(spark, root), paths)
    return _read(spark, ingest.ledger_table(paths), LEDGER_NAMES)


def stream_ingest_ledger_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Ledger stream that also keeps the recharge entries in their own keyed table."""
    Tables(spark, root)
    paths = _paths(spark, "stream_ingest_ledger_fanout")
    ingest.ingest_ledger(ingest.file_message_stream(spark, root), paths, recharges=True)
    return _read(spark, ingest.ledger_table(paths, "recharges"), LEDGER_NAMES)


def stream_resume(spark: SparkSession, root: str, restarts: int = 2) -> DataFrame:
    """Ledger ingestion stopped and restarted from its saved progress; the result is unchanged."""
    Tables(spark, root)
    paths = _paths(spark, "stream_resume")
    for _ in range(restarts + 1):
        ingest.ingest_ledger(ingest.file_message_stream(spark, root, max_files_per_trigger=1), paths)
    return _read(spark, ingest.ledger_table(paths), LEDGER_NAMES)


def stream_cdc_ingest(spark: SparkSession, root: str, app_code: str = codes.DEFAULT_APP_CODE) -> DataFrame:
    """Binlog insert and update envelopes of the ledger applied to a keyed table."""
    Tables(spark, root)
    paths = _paths(spark, "stream_cdc_ingest")
    ingest.ingest_cdc(ingest.file_message_stream(spark, root, "cdc_messages"), paths, app_code)
    table = ingest.KeyedTable(paths.table("ledger"), "unique_id", ingest.CDC_ORDER, keep="last")
    return _read(spark, table, LEDGER_NAMES)


def stream_replay(spark: SparkSession, root: str) -> DataFrame:
    """Repair feed result: stored entries unchanged, missing ones inserted from their first message."""
    t = Tables(spark, root)
    paths = _paths(spark, "stream_replay")
    ingest.replay_ledger(ingest.file_message_stream(spark, root), t.ledger, paths)
    seen = scan_or_empty(spark, paths.table("seen"), [("unique_id", "string")]).select("unique_id").distinct()
    kept = stored.stored_ledger(t.ledger).join(seen, "unique_id", "left_semi").select(*LEDGER_NAMES)
    inserted = ingest.KeyedTable(paths.table("inserted"), "unique_id", ingest.messages.BROKER_ORDER, keep="first")
    return kept.unionByName(_read(spark, inserted, LEDGER_NAMES))


def stream_replay_users(spark: SparkSession, root: str) -> DataFrame:
    """Repair feed for users: the last replayed row per user replaces the stored one."""
    Tables(spark, root)
    paths = _paths(spark, "stream_replay_users")
    ingest.ingest_users(ingest.file_message_stream(spark, root), paths,
                        topic=codes.EVENT_USERS + codes.REPLAY_SUFFIX, keep_event=None)
    return _read(spark, ingest.users_table(paths), MEMBER_NAMES)


def stream_ingest_users(spark: SparkSession, root: str) -> DataFrame:
    """The keyed user table seeded with the current users and kept from user messages."""
    t = Tables(spark, root)
    paths = _paths(spark, "stream_ingest_users")
    ingest.seed_users(stored.current_members(t.members), paths)
    ingest.ingest_users(ingest.file_message_stream(spark, root), paths)
    return _read(spark, ingest.users_table(paths), MEMBER_NAMES)


def _ingest_table(spark: SparkSession, root: str, event: str, columns) -> DataFrame:
    Tables(spark, root)
    paths = _paths(spark, f"stream_ingest_{event}")
    ingest.ingest_table(ingest.file_message_stream(spark, root), paths, event, columns)
    table = ingest.KeyedTable(paths.table(event), "unique_id", ingest.messages.BROKER_ORDER, keep="last")
    return _read(spark, table, [n for n, _ in columns])


def stream_ingest_packets(spark: SparkSession, root: str) -> DataFrame:
    """Keyed packet table kept from packet messages: the last message per key wins."""
    return _ingest_table(spark, root, codes.EVENT_PACKETS, schemas.PACKET_COLUMNS)


def stream_ingest_grabs(spark: SparkSession, root: str) -> DataFrame:
    """Keyed grab table kept from grab messages: the last message per key wins."""
    return _ingest_table(spark, root, codes.EVENT_GRABS, schemas.GRAB_COLUMNS)


def _landed_columns(landed: DataFrame) -> list[tuple[str, str]]:
    return [(name, kind) for name, kind in landed.dtypes if name != "landed_at"]


def _ingest_states(spark: SparkSession, root: str, event: str, landed: DataFrame) -> DataFrame:
    paths, columns = _paths(spark, f"stream_ingest_{event}"), _landed_columns(landed)
    feed = ingest.file_message_stream(spark, root, "feed_messages")
    ingest.ingest_states(feed, stored.current_versions(landed), paths, event, columns)
    return ingest.state_table(paths, event).read(spark).select(*(f"`{name}`" for name, _ in columns))


def stream_ingest_cash_draws(spark: SparkSession, root: str) -> DataFrame:
    """Keyed withdrawal-request table seeded with the stored requests and kept from their messages."""
    return _ingest_states(spark, root, codes.EVENT_CASH_DRAWS, Tables(spark, root).cash_draws)


def stream_ingest_recharge_orders(spark: SparkSession, root: str) -> DataFrame:
    """Keyed recharge-order table seeded with the stored orders and kept from their messages."""
    return _ingest_states(spark, root, codes.EVENT_RECHARGE_ORDERS, Tables(spark, root).recharge_orders)


def _replay_facts(spark: SparkSession, root: str, event: str, landed: DataFrame) -> DataFrame:
    paths, columns = _paths(spark, f"stream_replay_{event}"), _landed_columns(landed)
    fed = ingest.replay_facts(ingest.file_message_stream(spark, root, "feed_messages"), paths, event, columns).read(spark)
    names = [f"`{name}`" for name, _ in columns]
    if fed is None:
        return landed.select(*names).limit(0)
    held = stored.stored_matches(landed, fed.select("unique_id"))
    held = stored.pick_version(held, "unique_id", ["landed_at", "money"], latest=False)
    return held.select(*names).union(fed.join(held.select("unique_id"), "unique_id", "left_anti").select(*names))


def stream_replay_packets(spark: SparkSession, root: str) -> DataFrame:
    """Repair feed of packets: stored packets unchanged, missing ones from their first message."""
    return _replay_facts(spark, root, codes.EVENT_PACKETS, Tables(spark, root).packets)


def stream_replay_grabs(spark: SparkSession, root: str) -> DataFrame:
    """Repair feed of grabs: stored grabs unchanged, missing ones from their first message."""
    return _replay_facts(spark, root, codes.EVENT_GRABS, Tables(spark, root).grabs)


def stream_batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch row count, offset range per partition and duration of the ledger stream."""
    Tables(spark, root)
    paths = _paths(spark, "stream_batch_metrics")
    ingest.batch_metrics(ingest.file_message_stream(spark, root), paths)
    return scan_or_empty(spark, paths.table("metrics"), ingest.METRICS).drop("batch")


def stream_live_kpis(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Main daily figures per tenant, day and segment, kept current while ledger messages arrive.

    A ``folder`` used before goes on from where it stopped.
    """
    t = Tables(spark, root)
    users = materialize(user_dimension(t.members), "live_users")
    live = LiveFigures(StreamPaths(folder or run_folder(spark, "stream_live_kpis")), users)
    live.start(stored.read_ledger(t.ledger))
    live.run(ingest.file_message_stream(spark, root))
    return live.read()


def stream_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Ledger messages kept after dropping repeats within six minutes of event time."""
    Tables(spark, root)
    paths = _paths(spark, "stream_dedupe")
    ingest.dedupe_ledger(ingest.file_message_stream(spark, root), paths)
    return scan_or_empty(spark, paths.table("kept"), ingest.DEDUPE_COLUMNS).select(*ingest.DEDUPE_OUTPUT)

