"""Allow or block URLs by pattern rules, using DataFrame functions only.

Testing every rule's regular expression against every URL would require a cross join. Instead, each rule is indexed
by one token that all its matches must contain, choosing the token that occurs in the fewest URLs. Joining on a URL's
tokens then yields a few candidate rules, and only those are evaluated.

Patterns are matched against the URL's host, path and query. The syntax follows that of common blocklists:

=========  ================================================================================
``||``     at the start: anchors to the beginning of the host or of one of its labels
``|``      at the start or the end: anchors to the beginning or the end of the address
``*``      any text
``#``      any text without ``/`` or ``?``, i.e. within the host or one path segment
``^``      the end, or one character that is neither letter, digit, ``_``, ``-``, ``.`` nor ``%``
=========  ================================================================================
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    isnotnull,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from rillgauge.operators.lookup import LookupTable
from rillgauge.runtime.scratch import materialise

ALLOW, BLOCK = "allow", "block"

# Keywords for gambling, adult, pharmacy, spam and tracking hosts. They only match whole tokens of a host name.
BLOCKED_HOST_KEYWORDS = tuple(
    "ads adserver adult bets betting casino escort gambling pills poker porn slots spam viagra warez xxx".split()
)
# Paths of pages and files that contain no prose.
BLOCKED_PATHS = (
    "/wp-admin/",
    "/wp-login.php^",
    "/cgi-bin/",
    "/checkout^",
    "/logout^",
    ".apk|",
    ".exe|",
    ".torrent|",
)

# Fallback join key for rules without a usable token. It is added to every URL's tokens.
_WILDCARD_TOKEN = ""


def build_pattern_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a rule table from a short list of (verdict, pattern) pairs. Allow rules override block rules."""
    return _create_rules_df(
        spark,
        [
            (pattern, pattern, verdict, int(verdict == ALLOW))
            for verdict, pattern in rules
        ],
    )


def build_site_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a rule table from a short list of (verdict, ``host/path``) pairs.

    Each rule matches its host and all subdomains by path prefix, and the longest rule wins. Site rules take
    priority over all rules from :func:`build_pattern_rules`.
    """
    return _create_rules_df(
        spark, [(site, f"||{site}", verdict, 2 + len(site)) for verdict, site in rules]
    )


def build_blocklist_rules(spark: SparkSession) -> DataFrame:
    """Build rules that block ``BLOCKED_HOST_KEYWORDS`` and ``BLOCKED_PATHS``."""
    templates = ("||{}.", "||{}-", "|#-{}.", "|#-{}-")
    host_patterns = [
        template.format(keyword)
        for keyword in BLOCKED_HOST_KEYWORDS
        for template in templates
    ]
    return build_pattern_rules(
        spark, [(BLOCK, pattern) for pattern in (*host_patterns, *BLOCKED_PATHS)]
    )


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract ``host`` (ASCII lower-cased), ``path`` and ``query``. All are empty if the URL is null or lacks ``://``."""
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
        "query": query,
    }


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``regex`` and its least frequent ``token`` in ``url_tokens``."""
    rule_columns = ["rule", "pattern", "verdict", "priority"]
    valid_rules = rules.select(*rule_columns).filter(
        isnotnull("pattern") & col("verdict").isin(ALLOW, BLOCK)
    )
    # An alphanumeric run is only guaranteed to be a whole URL token if non-wildcards delimit it on both sides.
    tokens = regexp_extract_all(
        "pattern", lit("(?<=[^A-Za-z0-9*#])[A-Za-z0-9]+(?=[^A-Za-z0-9*#])"), 0
    )
    rule_tokens = materialise(
        valid_rules.withColumn("token", explode_outer(tokens)).fillna(
            _WILDCARD_TOKEN, ["token"]
        )
    )
    token_lookup = LookupTable(rule_tokens.select("token").distinct(), ["token"])
    token_counts = (
        token_lookup.attach(url_tokens.select("token"), "left_semi")
        .groupBy("token")
        .count()
    )
    sort_key = struct(zeroifnull("count"), -length("token"), "token")
    return (
        LookupTable(token_counts, ["token"])
        .attach(rule_tokens, "left")
        .groupBy(*rule_columns)
        .agg(min_by("token", sort_key).alias("token"))
        .withColumn("regex", _pattern_to_regex(col("pattern")))
    )


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Match each ``url`` against the rules, adding ``host``, ``path``, the winning ``rule`` and its ``verdict``.

    ``rules`` may be of any size and has the columns ``rule`` (a name), ``pattern``, ``verdict`` and ``priority``.
    The highest priority wins, with null lowest; ties go to block rules, then to the name that sorts last. Rules
    without a pattern or verdict are ignored. If no rule matches, as for a null URL, ``rule`` is null and the verdict
    is ``default``. Duplicate URLs are evaluated once and all their rows are kept. Empty input gives an empty result.
    """
    url_parts = parse_url_parts(col("url"))
    pages_with_address = pages.select(
        struct("*").alias("page"), concat(*url_parts.values()).alias("address")
    )
    tokens = array_union(split("address", "[^A-Za-z0-9]+"), array(lit(_WILDCARD_TOKEN)))
    url_tokens = materialise(
        pages_with_address.select("address").distinct()
    ).withColumn("token", explode(tokens))

    candidates = LookupTable(index_rules(rules, url_tokens), ["token"]).attach(
        url_tokens
    )
    decisions = (
        candidates.filter(regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(struct("priority", "verdict", "rule")).alias("decision"))
    )
    joined_df = LookupTable(decisions, ["address"]).attach(pages_with_address, "left")
    url_parts = parse_url_parts(col("page.url"))
    new_columns = {
        "host": url_parts["host"],
        "path": url_parts["path"],
        "rule": col("decision.rule"),
        "verdict": coalesce("decision.verdict", lit(default)),
    }
    page = col("page")
    for name, value in new_columns.items():
        page = page.withField(name, value)
    return joined_df.select(page.alias("page")).select("page.*")


def _create_rules_df(
    spark: SparkSession, rows: list[tuple[str, str, str, int]]
) -> DataFrame:
    rules_array = array(*(struct(*map(lit, row)) for row in rows))
    array_type = (
        "array<struct<rule: string, pattern: string, verdict: string, priority: int>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(rules_array.cast(array_type)))


def _pattern_to_regex(pattern: Column) -> Column:
    """Translate a rule pattern into a regular expression.

    Text between two ``*`` wildcards is matched lazily in an atomic group. This matches the same URLs as
    unrestricted backtracking, whose running time would be polynomial in the URL's length.
    """
    start_anchor = (
        when(pattern.startswith("||"), r"\A(?:[^/?]*?\.)??")
        .when(pattern.startswith("|"), r"\A")
        .otherwise("")
    )
    body = regexp_replace(pattern, r"\A\|\|?", "")
    end_anchor = when(body.endswith("|"), r"\z").otherwise("")
    escaped = regexp_replace(
        regexp_replace(body, r"\|\z", ""), r"[\p{Punct}&&[^*#^]]", r"\\$0"
    )
    regex = regexp_replace(escaped, r"\*([^*#]*)(?=\*)", "(?>.{0,}?$1)")
    for metachar, replacement in (
        ("^", r"(?:[^\w.%-]|\z)"),
        ("*", ".*"),
        ("#", "[^/?]*"),
    ):
        regex = replace(regex, lit(metachar), lit(replacement))
    return concat(lit("(?s)"), start_anchor, regex, end_anchor)
