"""Tests for URL filtering against a brute-force reference matcher. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import concat, lit, repeat

from rillgauge.llm import jobs, jobs_sql
from rillgauge.llm.url_filters import (
    ALLOW,
    BLOCK,
    filter_urls,
    index_rules,
    build_pattern_rules,
)
from tests.llm.corpora import assert_extra_columns_preserved, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    write_input_table,
)

RULES_SCHEMA = "rule string, pattern string, verdict string, priority int"


def match_url_pattern(pattern, address):
    start_anchor, body, end_anchor = re.fullmatch(
        r"(\|{0,2})(.*?)(\|?)", pattern
    ).groups()
    wildcard_regexes = {"*": ".*", "#": "[^/?]*", "^": r"(?:[^\w.%-]|$)"}
    prefix_regex = {"": "", "|": "^", "||": r"^(?:[^/?]*\.)?"}[start_anchor]
    return re.search(
        prefix_regex
        + "".join(wildcard_regexes.get(c, re.escape(c)) for c in body)
        + "$" * len(end_anchor),
        address,
        re.ASCII,
    )


def test_indexed_lookup_matches_brute_force(spark, either_plan):
    rng = random.Random(21)

    def generate_string(fragments, max_fragments):
        return "".join(rng.choices(fragments.split(), k=rng.randint(2, max_fragments)))

    addresses = [
        f"{generate_string('a b ab . . -', 5)}/{generate_string('a b A ab / . ? = ( $ é', 6)}"
        for _ in range(600)
    ]
    patterns = {
        rng.choice(["", "|", "||"])
        + generate_string("a b ab A . / - * # ^ ? ( $ é", 7)
        + rng.choice(["", "", "|"])
        for _ in range(600)
    }
    rules = [
        (pattern, pattern, rng.choice([ALLOW, BLOCK]), len(pattern))
        for pattern in sorted(patterns)
    ]

    def get_expected_verdict_and_rule(address):
        matches = [
            (priority, verdict, name)
            for name, pattern, verdict, priority in rules
            if match_url_pattern(pattern, address)
        ]
        return max(matches, default=(0, ALLOW, None))[1:]

    pages = create_df(
        spark, "url string", [(f"https://{address}#a",) for address in addresses]
    )
    result_df = filter_urls(
        pages,
        create_df(
            spark,
            RULES_SCHEMA,
            [*rules, ("void", None, BLOCK, 99), ("void", "a", None, 99)],
        ),
    )
    expected = [
        (f"https://{address}#a", *get_expected_verdict_and_rule(address))
        for address in addresses
    ]
    assert len({rule for _, _, rule in expected}) > 30
    assert_same_rows(result_df.select("url", "verdict", "rule"), expected)


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    token_by_pattern = {
        "||shop.example.com/": "shop",
        "||example.com/cart": "example",
        "/ban*ner/": "",
        "ads": "",
    }
    tokens = create_df(
        spark, "token string", [("com",)] * 5 + [("example",)] * 3 + [("shop",)]
    )
    index = index_rules(
        build_pattern_rules(spark, [(BLOCK, pattern) for pattern in token_by_pattern]),
        tokens,
    )
    assert_same_rows(index.select("pattern", "token"), token_by_pattern.items())


def test_url_verdicts_applies_site_policy_and_general_patterns(spark, tmp_path):
    cases = [
        (None, "", "", None, ALLOW),
        ("example.com/en/", "", "", None, ALLOW),
        (
            "HTTP://WWW.Example.COM/en/1?x#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com?a.com/", "example.com", "", None, ALLOW),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, ALLOW),
        ("://net/es/a\nb", "net", "/es/a\nb", "net/es/", BLOCK),
        ("x://É.org/a.net/fr/?u=http://b.net/fr/", "É.org", "/a.net/fr/", None, ALLOW),
        (
            "http://casino-win.example.com/de/",
            "casino-win.example.com",
            "/de/",
            "com/",
            ALLOW,
        ),
        ("http://m.free-bets.example.org", "m.free-bets.example.org", "", None, BLOCK),
        (
            "http://roads.example.org/no-ads.html",
            "roads.example.org",
            "/no-ads.html",
            None,
            ALLOW,
        ),
        ("http://example.org/logout?next=1", "example.org", "/logout", None, BLOCK),
    ] * 2
    write_input_table(
        tmp_path,
        "pages",
        "page_id bigint, url string",
        [(n, case[0]) for n, case in enumerate(cases)],
    )
    result_df = jobs.url_verdicts(spark, str(tmp_path))
    assert_same_rows(result_df, [(n, *case[1:]) for n, case in enumerate(cases)])
    assert_matches_sql(result_df, tmp_path, jobs_sql.URL_VERDICTS)


@pytest.mark.parametrize("patterns", [[], ["/a/*a*a*a*a*z|"]])
def test_handles_long_urls_and_extra_columns_without_udfs_or_cross_joins(
    spark, capsys, patterns
):
    pages = spark.range(2).select(
        concat(lit("http://h/a/"), repeat(lit("a"), 200_000), "id").alias("url")
    )
    rules = build_pattern_rules(spark, [(ALLOW, pattern) for pattern in patterns])
    result_df = filter_urls(
        with_conflicting_columns(pages, "host", "rule", "decision"),
        rules,
        default=BLOCK,
    )
    assert_same_rows(
        result_df.select("host", "rule", "verdict", "decision"),
        [("h", None, BLOCK, "mine")] * 2,
    )
    assert_extra_columns_preserved(result_df)
    result_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
