"""Time formatting that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_utc_from_epoch(epoch: str | Column) -> Column:
    """Epoch seconds -> 'YYYY-MM-DDTHH:MM:SS+00:00'.

    Built from the day number and the second of the day, so it renders UTC
    whatever ``spark.sql.session.timeZone`` is.
    """
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    day = F.floor(e / 86400)
    sec = (e - day * 86400).cast("int")
    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit("T"),
        F.format_string("%02d:%02d:%02d", (sec / 3600).cast("int"), ((sec % 3600) / 60).cast("int"), sec % 60),
        F.lit("+00:00"),
    )
