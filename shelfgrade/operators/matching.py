"""As-of join that matches each arriving text to the catalog record nearest in time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, least, lit, struct, unix_micros, when

from shelfgrade.functions.weeks import MICROS_PER_HOUR
from shelfgrade.operators.catalog import RECORD_ORDER
from shelfgrade.scaling.picking import last_per_key
from shelfgrade.scaling.windows import next_non_null, previous_non_null, sliced_window

MATCH_WINDOW_HOURS = 14 * 24


def match_nearest_records(
    arrivals: DataFrame, records: DataFrame, window_hours: int = MATCH_WINDOW_HOURS
) -> DataFrame:
    """Match each arrival to the record with the same ``location`` and the nearest ``received_at``.

    Ties go to the earlier record, and the record columns are null if none falls within the window.
    Both inputs are unioned into one sorted timeline where each arrival is compared only with the previous
    and next record, which avoids a cross product of arrivals and records for skewed locations.
    """
    event_time = unix_micros("received_at").alias("moment")
    fields = ("batch_path", "id", "title", "language")
    candidates = last_per_key(
        records, ["location", "received_at"], RECORD_ORDER
    ).select("location", event_time, struct(event_time, *fields).alias("record"))
    timeline = candidates.unionByName(
        arrivals.select("location", event_time, "arrival_id").distinct(),
        allowMissingColumns=True,
    )
    with_neighbours = sliced_window(
        timeline,
        ["location"],
        ["moment", "arrival_id"],
        earlier=previous_non_null(col("record")),
        later=next_non_null(col("record")),
    )
    tolerance = lit(window_hours * MICROS_PER_HOUR)
    prev_gap = col("moment") - col("earlier.moment")
    next_gap = col("later.moment") - col("moment")
    nearest = when(prev_gap <= least(next_gap, tolerance), col("earlier")).when(
        next_gap <= tolerance, col("later")
    )
    arrival_rows = with_neighbours.filter(isnotnull("arrival_id"))
    return arrival_rows.select(
        "arrival_id", "location", *(nearest[name].alias(name) for name in fields)
    )
