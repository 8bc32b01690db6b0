"""Dashboard usage from the access log."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def access_counts(events: DataFrame, user: str = "user_name",
                  session: str = "session_id") -> DataFrame:
    """Distinct sessions per login; repeated and late events change nothing."""
    return (events.select(user, session).distinct().groupBy(user)
            .agg(F.count(F.lit(1)).alias("sessions")))


# DuckDB statement of access_counts.
ACCESS_COUNTS_SQL = "SELECT user_name, count(DISTINCT session_id) AS sessions FROM access_log GROUP BY user_name"
