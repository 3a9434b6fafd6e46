"""URL filtering with allow and block rules on host and path.

With its labels reversed, a host is a prefix of all its subdomains. One prefix sweep therefore finds
the rule hosts matching each URL, and a second finds the longest matching rule path for each of those
hosts. Nothing is broadcast without a size check, so there is no limit on the number of rules, even
for a single host.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.documents import ascii_lower, unwrap_row, wrap_row
from assaylake.llm.prefix_sweep import with_prefixes
from assaylake.operators.joins import lookup_join
from assaylake.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for `classify_urls` from a short list of (verdict, host, path)."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1).select(F.inline(typed_rules))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the best matching `rule` and its `verdict`.

    The host follows the first `://` and is ASCII-lowercased; the path ends before `?` or `#`. Both
    are empty if the URL is null or has no `://`.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence, with ties broken by the longer host. A rule listed with both
    verdicts blocks. If no rule matches, `rule` is null and the verdict is `default`. A rule without
    a path matches every path; a rule without a host or a valid verdict is ignored.

    Duplicate pages are preserved. The four new columns overwrite existing columns of the same name.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed = wrap_row(
        pages,
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    rules = materialize(_normalize_rules(rules))
    distinct_urls = materialize(parsed.select("host", "path").distinct())
    host_matches = with_prefixes(
        distinct_urls, _host_key(F.col("host")), rules.select("host_key")
    ).select("host", "path", F.explode("stack").alias("host_key"))
    rule_matches = materialize(
        with_prefixes(materialize(host_matches), _rule_key(), rules.select("rule_key"))
        .filter(F.size("stack") > 0)
        .select("host", "path", F.element_at("stack", -1).alias("rule_key"))
    )
    precedence = F.struct(F.length("rule"), F.length("host_key"), "rule", "verdict")
    best_matches = materialize(
        lookup_join(rule_matches, rules, ["rule_key"])
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    classified = lookup_join(parsed, best_matches, ["host", "path"], "left").fillna(
        {"verdict": default}
    )
    return unwrap_row(classified, "host", "path", "rule", "verdict")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and return one row per `rule`, with its `verdict` and sort keys."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return (
        rules.filter(
            F.col("verdict").isin(ALLOW, BLOCK) & F.col("host").rlike("^[^/]+$")
        )
        .groupBy(
            _host_key(host).alias("host_key"),
            path.alias("path"),
            F.concat(host, path).alias("rule"),
        )
        .agg(
            F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
        .select("host_key", _rule_key().alias("rule_key"), "rule", "verdict")
    )


def _host_key(host: Column) -> Column:
    """Reverse a host's labels, e.g. `www.example.com` becomes `com.example.www.`.

    The trailing dot prevents `example.com` from prefix-matching `examples.com`.
    """
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _rule_key() -> Column:
    return F.concat("host_key", F.lit("/"), "path")
