"""Classify URLs with pattern rules, using a token index to avoid testing every rule on every URL.

A rule has a `host`, a `path` and a `verdict`. It matches URLs on that host or its subdomains whose
path starts with the rule's path; `*` is a wildcard in both. Each rule is indexed by one token, an
alphanumeric run that every matching URL must contain, choosing the one that is rarest among the
URLs. Joining on a URL's tokens yields candidate rules, and only their regexes are evaluated.
Rules without such a token are indexed by the empty token, which is emitted for every URL.

The longest matching rule takes precedence. Ties prefer `block`, then the last in code point order.
Rules with a null host or verdict are ignored, null paths are treated as empty, and rules are
deduplicated. An empty pages table returns no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.llm.frames import materialize_compacted, with_lookup

RULE_SCHEMA = "host string, path string, verdict string"

_URL = r"://([^/?#]*+)([^?#]*+)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TOKEN = "[A-Za-z0-9]++"
# Skip runs next to a wildcard or at the end of a rule, as they may match only part of a URL token.
_COMPLETE_TOKEN = rf"(?<![A-Za-z0-9*]){_TOKEN}(?=[^*])"


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def host_and_path(url: Column | str) -> list[Column]:
    """Extract the lowercased `host` and the `path`; both are empty if `url` is null or lacks `://`."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL, group) for group in (1, 2)
    )
    return [_lower_ascii(host).alias("host"), path.alias("path")]


def _explode_tokens(pattern: str) -> Column:
    """Explode `host` and `path` into one row per distinct token, plus one for the empty token."""
    tokens = F.regexp_extract_all(F.concat_ws("/", "host", "path"), F.lit(pattern), 0)
    return F.explode(F.array_union(tokens, F.array(F.lit(""))))


def _wildcard_to_regex(pattern_col: str, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern_col, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard_regex)


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Return each `rule` with its `verdict`, its `regex` and its least frequent `token` in `urls`.

    `urls` must have the columns produced by `host_and_path`.
    """
    patterns = rules.dropna(subset=["host", "verdict"]).select(
        _lower_ascii("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    regex = F.format_string(
        r"(?s)\A(?:[^/]*\.)?%s(?![^/])%s",
        _wildcard_to_regex("host", "[^/]*"),
        _wildcard_to_regex("path", ".*"),
    )
    rule_tokens = patterns.select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        regex.alias("regex"),
        _explode_tokens(_COMPLETE_TOKEN).alias("token"),
    )
    rule_tokens = materialize_compacted(rule_tokens, "rule-tokens")
    token_counts = (
        urls.select(_explode_tokens(_TOKEN).alias("token")).groupBy("token").count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    index = (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy("rule", "verdict", "regex")
        .agg(F.min_by("token", sort_key).alias("token"))
    )
    return materialize_compacted(index, "rule-index")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Classify each page's URL, returning `page_id`, `host`, `path`, `rule` and `verdict`.

    If no rule matches, as for a null URL, `rule` is null and the verdict is `default`. Rows are
    deduplicated. Only `page_id` and `url` are read from `pages`.
    """
    urls = pages.select("page_id", *host_and_path("url"))
    candidates = with_lookup(
        urls.withColumn("token", _explode_tokens(_TOKEN)),
        index_rules(rules, urls),
        ["token"],
        "left",
        spread_by=["page_id"],
    )
    # Unlike `rlike`, `regexp_instr` caches the compiled regex until the pattern changes.
    is_match = F.regexp_instr(F.concat("host", "path"), F.col("regex")) > 0
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == "block", "rule", "verdict"
    )
    best_matches = candidates.groupBy(*urls.columns).agg(
        F.max(F.when(is_match, precedence)).alias("best")
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return best_matches.select(*urls.columns, "best.rule", verdict)
