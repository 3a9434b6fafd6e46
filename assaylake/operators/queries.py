"""Dry runs of quality rules on a data directory, to preview rejects before enforcing a rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.feeds import EVENTS, LOGS, SALES
from assaylake.feeds.clients import CLIENT_ATTRIBUTES, read_clients
from assaylake.feeds.events import EVENT_TYPES
from assaylake.feeds.sales import DEFECT_SPECS
from assaylake.functions.fields import split_fields
from assaylake.functions.parsing import parse_money
from assaylake.operators import defects, rules


def rule_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each sale has a non-null `client_id`."""
    rule = rules.not_null("client_present", F.col("client_id"))
    return _evaluate_rule(SALES.read(spark, data_dir), "client_id", rule)


def rule_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each sale's price parses to a positive amount."""
    rule = rules.positive("price_positive", parse_money(F.col("price")))
    return _evaluate_rule(SALES.read(spark, data_dir), "price", rule)


def rule_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each sale has a non-empty `product`."""
    rule = rules.non_empty("product_non_empty", F.col("product"))
    return _evaluate_rule(SALES.read(spark, data_dir), "product", rule)


def rule_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each sale's date parses as a timestamp."""
    rule = rules.valid_timestamp("date_parses", F.col("sale_date"))
    return _evaluate_rule(SALES.read(spark, data_dir), "sale_date", rule)


def rule_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each event line has a known type."""
    rule = rules.in_set("type_known", F.col("event_type"), EVENT_TYPES)
    return _evaluate_rule(
        EVENTS.parse(EVENTS.read(spark, data_dir)), "event_type", rule
    )


def rule_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each log line has three fields."""
    rule = rules.field_count("three_fields", split_fields(F.col("line")), 3)
    return _evaluate_rule(LOGS.read(spark, data_dir), "line", rule)


def split_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clients, with `side` indicating whether their attributes are complete."""
    complete_df, incomplete_df = rules.split_valid(
        read_clients(spark, data_dir), _completeness_rules()
    )
    return complete_df.withColumn("side", F.lit("complete")).unionByName(
        incomplete_df.withColumn("side", F.lit("incomplete"))
    )


def tag_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incomplete clients and the rules they fail, for the CRM owners to fix."""
    completeness_rules = _completeness_rules()
    _, incomplete_df = rules.split_valid(
        read_clients(spark, data_dir), completeness_rules
    )
    return rules.tag_rejects(incomplete_df, completeness_rules, "incomplete_client")


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales feed with one defect per rule, each injected into 2% of the rows."""
    raw_df = SALES.read(spark, data_dir).drop("received_at")
    return defects.inject_defects(raw_df, "line_id", DEFECT_SPECS)


def _evaluate_rule(rows: DataFrame, column: str, rule: rules.Rule) -> DataFrame:
    return rows.select("line_id", column, rule.passed.alias("passed"))


def _completeness_rules() -> list[rules.Rule]:
    return [
        rules.non_empty(f"{name}_non_empty", F.col(name)) for name in CLIENT_ATTRIBUTES
    ]
