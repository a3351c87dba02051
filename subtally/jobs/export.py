"""Convert the JSON platform's text export to JSON event files."""

import logging

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


def write_json_events(events_df: DataFrame, location: str) -> int:
    """Write the ``event_json`` column to a new directory and return the number of events.

    The output is JSON Lines, so both writes and reads can be split across tasks.
    """
    events_df.select("event_json").write.text(location)
    count = events_df.count()
    logger.info("Wrote %d JSON events to %s", count, location)
    return count
