"""The log feed: lines containing a timestamp, level and service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.feeds.feed import Feed
from assaylake.functions.fields import name_fields, split_fields
from assaylake.functions.parsing import parse_timestamp
from assaylake.functions.times import LOG_TIME_FORMAT
from assaylake.operators.evaluation import evaluate_once
from assaylake.operators.rules import Rule, field_count, not_null
from assaylake.sources.exports import write_delimited

LOG_FIELDS = ("ts", "level", "service")


def is_error() -> Column:
    """Check whether a valid log line has level `ERROR`. Other spellings do not match."""
    return F.col("level") == "ERROR"


class LogFeed(Feed):
    """Feed of comma-separated logs read from `line`. Level and service are not validated."""

    name = "logs"
    raw_table = "log_feed"
    reason = "malformed_log"
    text_columns = (*LOG_FIELDS, "raw_line")
    value_types = {"ts": "timestamp", "level": "string", "service": "string"}

    def parse(self, raw_df: DataFrame) -> DataFrame:
        split_df = evaluate_once(raw_df, {"fields": split_fields(F.col("line"))})
        fields_df = split_df.withColumns(
            {**name_fields(F.col("fields"), LOG_FIELDS), "raw_line": F.col("line")}
        )
        return evaluate_once(fields_df, {"typed_ts": parse_timestamp(F.col("ts"))})

    def rules(self) -> list[Rule]:
        return [
            field_count("three_fields", F.col("fields"), len(LOG_FIELDS)),
            not_null("ts_parses", F.col("typed_ts")),
        ]

    def values(self) -> dict[str, Column]:
        return {
            "ts": F.col("typed_ts"),
            "level": F.col("level"),
            "service": F.col("service"),
        }

    def export(self, df: DataFrame, output_dir: str) -> None:
        time_cols = {"day": F.to_date("ts"), "ts": F.date_format("ts", LOG_TIME_FORMAT)}
        write_delimited(
            df.withColumns(time_cols), LOG_FIELDS, output_dir, partition_by="day"
        )
