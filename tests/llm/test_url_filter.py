"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import random
import re

from assaylake.llm.url_filter import classify_urls, build_rule_table
from tests.comparing import in_order, collect_sorted_rows
from tests.llm.texts import lower

PAGES_SCHEMA = "page_id bigint, url string, verdict string"
RULES_SCHEMA = "verdict string, host string, path string, rule string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "a.com/x",
        "://",
        "http://",
        "http://a.com",
        "http://a.com?/x",
        "http://a.com#/x",
    ),
    *("HTTP://B.A.COM/X", "http://É.a.com/é", "http://a.com:80/x", "http://u@a.com/x"),
    *(
        "http://.com/",
        "http://a.com./x",
        "x?y=http://a.com/x://b.com/",
        "http://a.com\n/x\n",
    ),
    "http://" + "a." * 2000 + "com/" + "x" * 100_000,
]


def brute_force(url: str | None, rules: list[tuple], default: str) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = host_and_path.partition("/")[0]
    host, path = lower(host), host_and_path[len(host) :]
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, lower(domain) + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{lower(domain)}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(frame, cluttered, as_if_large):
    rng = random.Random(10)

    def random_host_and_path() -> tuple[str, str]:
        labels = [*rng.choices(["a", "ab", "a-b", "B"], k=rng.randint(0, 3)), "com"]
        path = "".join(rng.choices(["/", "/x", "/xy", "/é"], k=rng.randint(1, 3)))
        return ".".join(labels) + rng.choice(["", "", "m"]), path

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(200)
    ] + [("allow", "a.com", "")]
    urls = [
        *EDGE_CASE_URLS,
        *("http://" + "".join(random_host_and_path()) for _ in range(600)),
        *["s://a.com/x"] * 300,
    ]
    pages = [*enumerate(urls), (None, urls[-1]), (30, urls[30])]
    invalid_rules = [
        ("block", None, "/"),
        (None, "com", "/x"),
        ("maybe", "com", "/x"),
        ("allow", "", ""),
    ]
    rules_df = frame(
        RULES_SCHEMA,
        [(*rule[:2], rule[2] or None, "extra") for rule in rules + invalid_rules],
    )
    classified_df = classify_urls(
        cluttered(frame(PAGES_SCHEMA, [(*page, "extra") for page in pages])),
        rules_df,
        "block",
    )
    actual_df = classified_df.select(
        "page_id", "stack", "host", "path", "rule", "verdict"
    )
    assert collect_sorted_rows(actual_df) == in_order(
        (page_id, "extra", *brute_force(url, rules, "block")) for page_id, url in pages
    )


def test_classify_urls_handles_empty_rules_or_pages(spark, frame):
    classified_df = classify_urls(
        frame(PAGES_SCHEMA, [(1, "http://a.com/", None)]), build_rule_table(spark, [])
    )
    assert collect_sorted_rows(classified_df) == [
        (1, "http://a.com/", "allow", "a.com", "/", None)
    ]
    assert classify_urls(
        frame(PAGES_SCHEMA, []), build_rule_table(spark, [("block", "com", "/")])
    ).isEmpty()
