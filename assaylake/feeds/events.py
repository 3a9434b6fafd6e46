"""The event feed: one JSON object per user action on the site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.feeds.feed import Feed
from assaylake.functions.parsing import parse_integer, parse_timestamp
from assaylake.functions.times import EVENT_TIME_FORMAT
from assaylake.operators.evaluation import evaluate_once
from assaylake.operators.rules import Rule, in_set, not_null
from assaylake.sources.exports import write_jsonl
from assaylake.sources.files import STRICT_JSON_OPTIONS

# The event types that the site sends.
EVENT_TYPES = ("click", "view", "purchase", "add_to_cart", "remove_from_cart")

# Maps source JSON fields to column names.
JSON_FIELDS = {"user_id": "user_id", "event": "event_type", "timestamp": "ts"}
# Read all fields as strings so that a value of the wrong JSON type fails only its own rule.
JSON_SCHEMA = ", ".join(f"{field} string" for field in JSON_FIELDS)

# Matches a string with an optional trailing colon, a bracket or comma, or a run of anything else.
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[\[\]{},]|[^"\[\]{},]++'
# Matches values the JSON parser may have normalized: nested values, zero and floating-point values.
_PARSER_NORMALIZED_VALUE = r'\A(?:[\[{]|(?:0|-?\d++\.\d++(?:E-?\d++)?|"-?Infinity")\z)'


def is_event_type(event_type: str) -> Column:
    """Check whether a valid event is of the given type."""
    return F.col("event_type") == event_type


class EventFeed(Feed):
    """Feed of JSON events read from the `line` column. Malformed JSON yields all-null fields."""

    name = "events"
    raw_table = "event_feed"
    reason = "invalid_event"
    text_columns = ("user_id", "event_type", "ts", "raw_line")
    value_types = {"user_id": "bigint", "event_type": "string", "ts": "timestamp"}

    def parse(self, raw_df: DataFrame) -> DataFrame:
        typed_df = evaluate_once(
            raw_df.withColumn(
                "json", F.from_json("line", JSON_SCHEMA, STRICT_JSON_OPTIONS)
            ),
            {
                "typed_user_id": parse_integer(F.col("json.user_id")),
                "typed_event": F.col("json.event"),
                "typed_ts": parse_timestamp(F.col("json.timestamp")),
            },
        )
        raw_values = {
            name: _extract_raw_value(field) for field, name in JSON_FIELDS.items()
        }
        return typed_df.withColumns({**raw_values, "raw_line": F.col("line")})

    def rules(self) -> list[Rule]:
        return [
            not_null("user_present", F.col("typed_user_id")),
            in_set("type_known", F.col("typed_event"), EVENT_TYPES),
            not_null("ts_parses", F.col("typed_ts")),
        ]

    def values(self) -> dict[str, Column]:
        return {
            "user_id": F.col("typed_user_id"),
            "event_type": F.col("typed_event"),
            "ts": F.col("typed_ts"),
        }

    def salvaged(self, raw_df: DataFrame) -> DataFrame:
        """Return all rows, valid or not, as typed columns, nulling fields that fail their rule."""
        field_rules = zip(self.values().items(), self.rules(), strict=True)
        return self.parse(raw_df).select(
            *(
                F.when(rule.passed, value).alias(name)
                for (name, value), rule in field_rules
            )
        )

    def export(self, df: DataFrame, output_dir: str) -> None:
        export_df = df.select(
            "user_id", "event_type", F.date_format("ts", EVENT_TIME_FORMAT)
        )
        write_jsonl(export_df.toDF(*JSON_FIELDS), output_dir)


def _extract_raw_value(field: str) -> Column:
    """Extract a string field's content, or the original JSON text of any other value.

    The parsed value is not always enough, because the parser normalizes 1e3 to 1000.0.
    """
    parsed = F.col("json")[field]
    tokens = F.regexp_extract_all("line", F.lit(_JSON_TOKEN), 0)
    # Binding the tokens to a lambda argument computes them once, and only for rows whose value
    # may have been normalized.
    raw_text = F.transform(
        F.array(tokens), lambda x: _extract_unquoted_value(x, field)
    )[0]
    return F.coalesce(F.when(parsed.rlike(_PARSER_NORMALIZED_VALUE), raw_text), parsed)


def _extract_unquoted_value(tokens: Column, field: str) -> Column:
    """Extract the text of the last top-level `field` from JSON tokens; null if it is a string."""

    def scan_token(state: Column, token: Column) -> Column:
        position, depth, start, end = (state[index] for index in range(4))
        is_key = (depth == 1) & token.rlike(rf'\A"{field}"\s*:')
        is_end = (depth == 1) & token.isin(",", "}") & (end < start)
        return F.array(
            position + 1,
            depth + token.isin("{", "[").cast("int") - token.isin("}", "]").cast("int"),
            F.when(is_key, position + 1).otherwise(start),
            F.when(is_end, position).otherwise(end),
        )

    def join_value_tokens(state: Column) -> Column:
        start, end = state[2], state[3]
        text = F.array_join(
            F.slice(tokens, start, F.greatest(end - start, F.lit(0))), ""
        )
        return F.regexp_substr(F.btrim(text, F.lit(" \t\r\n")), F.lit(r'(?s)\A[^"].*'))

    return F.aggregate(
        tokens, F.lit([1, 0, 1, 1]).cast("array<int>"), scan_token, join_value_tokens
    )
