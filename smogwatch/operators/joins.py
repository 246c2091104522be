"""Joins against dimension tables with a checked broadcast.

Monitors and stations are small next to the readings but grow with the
deployment. A broadcast is only requested after counting (at most
``max_rows + 1`` rows of) the small side; above the bound the join is left
to Spark's shuffle join, which adaptive execution may still convert at run
time from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) broadcast to every executor; ~100 bytes a row keeps it far below executor memory.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, stored: bool = False) -> DataFrame:
    """``broadcast(small)`` if it has at most ``max_rows`` rows, else ``small`` unchanged.

    Pass ``stored=True`` when ``small`` is derived from large data (an
    aggregate such as per-file means): it is checkpointed first, so the size
    check and the join both read the stored rows instead of each recomputing
    the aggregate from the large input.
    """
    if stored:
        small = small.checkpoint()
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def monitor_stations(monitors: DataFrame, stations: DataFrame) -> DataFrame:
    """monitor_id -> station_id and the station's code, for joining to readings."""
    st = bounded_broadcast(stations.select("station_id", F.col("station_code").alias("monitor_station_code")))
    return monitors.select("monitor_id", "station_id").join(st, "station_id", "left")
