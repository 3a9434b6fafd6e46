"""The sales feed: CSV records of one product sold to one client."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.feeds.feed import Feed
from assaylake.functions.parsing import parse_date, parse_integer, parse_money
from assaylake.operators.defects import DefectSpec
from assaylake.operators.evaluation import evaluate_once
from assaylake.operators.rules import Rule, non_empty, positive, not_null
from assaylake.sources.exports import write_csv

# Maps source CSV headers to column names.
CSV_COLUMNS = {
    "transaction_id": "transaction_id",
    "date": "sale_date",
    "client_id": "client_id",
    "produit": "product",
    "prix": "price",
    "quantite": "quantity",
}
ID_COLUMNS = ("transaction_id", "client_id")

# One defect per validation rule, for fault injection with `inject_defects`.
DEFECT_SPECS = (
    DefectSpec("price", "-10", percent=2),
    DefectSpec("quantity", "0", percent=2),
    DefectSpec("product", None, percent=2),
    DefectSpec("client_id", None, percent=2),
    DefectSpec("sale_date", "not-a-date", percent=2),
)


class SalesFeed(Feed):
    """Feed of sales with six CSV columns read as strings; the two IDs may already be integers.

    The transaction ID is not validated, and the client ID need not exist in the client table.
    """

    name = "sales"
    raw_table = "sales_feed"
    reason = "invalid_sale"
    text_columns = raw_columns = tuple(CSV_COLUMNS.values())
    value_types = {
        "transaction_id": "bigint",
        "sale_date": "date",
        "client_id": "bigint",
        "product": "string",
        "price": "decimal(18,2)",
        "quantity": "int",
        "total": "decimal(29,2)",
    }

    def parse(self, raw_df: DataFrame) -> DataFrame:
        id_cols = {f"typed_{name}": _parse_id(raw_df, name) for name in ID_COLUMNS}
        expensive_cols = {
            "typed_date": parse_date(F.col("sale_date")),
            "typed_price": parse_money(F.col("price")),
            "typed_quantity": parse_integer(F.col("quantity"), "int"),
        }
        # Keep an integer client ID as a plain column so its predicate is pushed down to the scan.
        if _is_string_column(raw_df, "client_id"):
            expensive_cols["typed_client_id"] = id_cols.pop("typed_client_id")
        return evaluate_once(raw_df, expensive_cols).withColumns(id_cols)

    def rules(self) -> list[Rule]:
        return [
            positive("price_positive", F.col("typed_price")),
            positive("quantity_positive", F.col("typed_quantity")),
            non_empty("product_non_empty", F.col("product")),
            not_null("client_present", F.col("typed_client_id")),
            not_null("date_parses", F.col("typed_date")),
        ]

    def values(self) -> dict[str, Column]:
        return {
            "transaction_id": F.col("typed_transaction_id"),
            "sale_date": F.col("typed_date"),
            "client_id": F.col("typed_client_id"),
            "product": F.col("product"),
            "price": F.col("typed_price"),
            "quantity": F.col("typed_quantity"),
            "total": F.col("typed_price") * F.col("typed_quantity"),
        }

    def export(self, df: DataFrame, output_dir: str) -> None:
        write_csv(df.select(*CSV_COLUMNS.values()).toDF(*CSV_COLUMNS), output_dir)


def with_total(sales_df: DataFrame) -> DataFrame:
    """Recompute `total`. As a wide decimal, it is cheaper to recompute than to shuffle."""
    return sales_df.withColumn("total", F.col("price") * F.col("quantity"))


def with_integer_ids(rejected_df: DataFrame) -> DataFrame:
    """Convert the IDs of rejected sales, stored as strings in quarantine, back to integers."""
    return rejected_df.withColumns(
        {name: _parse_id(rejected_df, name) for name in ID_COLUMNS}
    )


def _parse_id(df: DataFrame, name: str) -> Column:
    return (
        parse_integer(F.col(name))
        if _is_string_column(df, name)
        else F.col(name).cast("bigint")
    )


def _is_string_column(df: DataFrame, name: str) -> bool:
    return (name, "string") in df.dtypes
