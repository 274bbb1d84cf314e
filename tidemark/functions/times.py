"""Time conversions between captured values and the source server's wall clock.

MySQL reports ``TIMESTAMP`` columns as UTC instants (ISO text ending in ``Z``)
while the tables are read as wall-clock time of the server zone.  Epoch values
in the envelope (``ts_ms``) carry no zone and are read as plain clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Time zone of the captured MySQL server.
SERVER_TIME_ZONE = "Asia/Shanghai"

_EPOCH_TEXT = "1970-01-01 00:00:00"


def utc_text_to_wall_clock(text: Column, tz: str = SERVER_TIME_ZONE) -> Column:
    """ISO-8601 UTC text (``2026-03-02T00:07:50.178Z``) as wall clock of ``tz``.

    Unparsable text gives null instead of failing the job.
    """
    utc_clock = F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_clock)


def epoch_millis_to_clock(millis: Column) -> Column:
    """Milliseconds after 1970-01-01 00:00 as a ``TIMESTAMP_NTZ``, with no zone shift."""
    return F.timestamp_add("MILLISECOND", millis, F.lit(_EPOCH_TEXT).cast("timestamp_ntz"))

