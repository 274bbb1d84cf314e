"""Continuous incremental reads of a lake table.

A file stream watches the lake's change pieces (published atomically by
rename, so a piece is seen whole or not at all).  Each micro-batch finds the
keys its new change rows touch and hands the consumer their rows as of the
lake's newest commit, or a delete marker: the same net changes
``LakeTable.read_incremental`` returns, applied by overwriting per key.  A late
row of an earlier commit therefore never takes a consumer back to an older state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.lake.table import LakeTable


def net_changes(lake: LakeTable, new_rows: DataFrame) -> DataFrame:
    """Net changes of the keys touched by ``new_rows``, as of the lake's newest commit."""
    newest = lake.commits()[-1]
    keys = new_rows.select(*lake.keys).distinct()
    state = lake.state(newest, lake.touched_slices(keys)).join(keys, on=list(lake.keys), how="left_semi")
    return state.select(
        *lake.keys,
        *[F.when(~F.col("deleted"), F.col(c)).alias(c) for c in lake.columns],
        "deleted",
        F.lit(newest).alias("as_of_commit"),
    )


def follow_changes(
    lake: LakeTable,
    take: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_seconds: int | None = 3,
    pieces_per_trigger: int | None = None,
) -> StreamingQuery:
    """Poll the lake for new pieces every ``trigger_seconds`` (None: what exists now, then stop)
    and call ``take(change_rows, batch_id)`` for each batch that brought change rows."""
    spark = lake.spark
    schema = spark.read.parquet(lake.changes_path).schema
    reader = spark.readStream.schema(schema).option("basePath", lake.changes_path)
    if pieces_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(pieces_per_trigger))
    stream = reader.parquet(f"{lake.changes_path}/piece=*")

    def each(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            take(batch, batch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_seconds is None else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.start()


def start_incremental_stream(lake: LakeTable, consume: Callable[[DataFrame, int], None], checkpoint: str, **polling: int | None) -> StreamingQuery:
    """Call ``consume(net_changes, batch_id)`` for each batch of new change rows; ``polling`` as in ``follow_changes``."""
    return follow_changes(lake, lambda rows, batch_id: consume(net_changes(lake, rows), batch_id), checkpoint, **polling)
