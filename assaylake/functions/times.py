"""Time arithmetic and source date and timestamp formats."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and timestamp formats used by the sales, event and log sources.
DATE_FORMAT = "yyyy-MM-dd"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def floor_time(timestamp: Column, duration: timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned window of length `duration`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(duration // timedelta(microseconds=1)))
    )


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration // timedelta(seconds=1)} seconds"
