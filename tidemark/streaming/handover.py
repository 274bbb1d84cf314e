"""Starting a lake table from a snapshot and following the change log from there.

The snapshot becomes commit 0, at the log position recorded before it was read.  Only
log events after that position count, whenever they arrive, so nothing is applied twice
and nothing between the position and the end of the read is missed.  The snapshot is one
piece of the table, published in one step: a restarted job finds it and neither reads the
source again nor needs it to exist.  From then on the stream's checkpoint keeps the place in the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.lake.table import LakeTable
from tidemark.operators.changes import position_after
from tidemark.streaming.lake_upsert import start_upsert_stream

#: Name of the piece that holds the snapshot.
SNAPSHOT_PIECE = "snapshot"


def write_snapshot_commit(lake: LakeTable, read_snapshot: Callable[[], DataFrame]) -> bool:
    """Write the snapshot as commit 0 and compact it; False if an earlier run already did.

    ``read_snapshot`` gives rows as the table's changes have them; it is called only if they are needed.
    """
    if any(name.split("_")[0] == SNAPSHOT_PIECE for name in lake.pieces()):
        return False
    lake.write_changes(read_snapshot().withColumn("commit", F.lit(0)), piece=SNAPSHOT_PIECE)
    lake.compact(0)
    return True


def start_from_snapshot(
    lake: LakeTable,
    read_snapshot: Callable[[], DataFrame],
    position: tuple[int, int],
    messages: DataFrame,
    to_changes: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    **stream: object,
) -> StreamingQuery:
    """Load the snapshot unless it is there, then upsert log events after ``position`` (binlog file number, pos).

    Every commit is compacted once it is written.  ``stream`` passes options of ``start_upsert_stream``.
    """
    write_snapshot_commit(lake, read_snapshot)
    file_no, pos = (F.lit(x) for x in position)

    def after_snapshot(events: DataFrame) -> DataFrame:
        return to_changes(events.where(position_after(file_no, pos))).where(F.col("commit") > 0)

    return start_upsert_stream(messages, lake, checkpoint, after_snapshot, compact_newest=True, **stream)
