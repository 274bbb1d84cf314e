"""The items-shards lake table: all MySQL ``items_*`` tables in one lake table.

Keyed by (db, table, id), since shards reuse ids; the last change by log
position wins and a delete removes the key.  Commits are arrival hours, as
for the users lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.lake.table import LakeTable
from tidemark.lake.users import USERS_LAKE_START, arrival_commit
from tidemark.operators.changes import ITEMS_COLUMNS, flatten_image, items_changes

SHARD_KEYS = ["db", "table", "id"]
SHARD_VALUE_COLUMNS = ITEMS_COLUMNS[1:]


def shards_lake(spark: SparkSession, root: str) -> LakeTable:
    """Handle on the items-shards lake table at ``root``."""
    return LakeTable(spark, root, SHARD_KEYS, SHARD_VALUE_COLUMNS, order_col=None)


def shards_lake_changes(good_events: DataFrame, start: str = USERS_LAKE_START) -> DataFrame:
    """Rows a shards commit stores: key, op, position, chosen image and arrival commit."""
    items = good_events.where((F.col("connector") == "mysql") & F.col("table").startswith("items_"))
    changes = flatten_image(items_changes(items), ITEMS_COLUMNS)
    return changes.select(
        *SHARD_KEYS, "op", "seq", *SHARD_VALUE_COLUMNS, "topic", "partition", "offset",
        arrival_commit(F.col("timestamp"), start).alias("commit"),
    )
