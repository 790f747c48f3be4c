"""URL filtering with pattern rules that are looked up by their rarest literal token.

Every rule names literal tokens that any matching URL must contain. Of these, the token
that is rarest over the given URLs becomes the rule's index key. A URL's own tokens fetch
candidate rules from the index, and only those run their regular expression, so the cost
per URL hardly depends on the number of rules. Rules without any token, such as those for
hosts in other scripts, run on every URL.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
"""Host and path prefixes. A rule fits its host and all subdomains; the longest fitting rule wins."""

BLOCKED_PATTERNS = [
    (r"(?i)/(?:login|signin|signup|register|logout)(?:[/.]|$)", ["login", "signin", "signup", "register", "logout"]),
    (r"(?i)/(?:cart|checkout|basket)(?:[/.]|$)", ["cart", "checkout", "basket"]),
    (r"(?i)\.(?:jpe?g|png|gif|zip|exe|mp4|mp3)$", ["jpg", "jpeg", "png", "gif", "zip", "exe", "mp4", "mp3"]),
    (r"(?i)^(?:[^/]*\.)?(?:casino|porn|xxx|viagra)\.", ["casino", "porn", "xxx", "viagra"]),
]
"""Expressions over host and path for URLs no prefix rule fits, each with the tokens of which a match holds one."""

TOKEN_GAP = "[^a-z0-9]+"
SEPARATOR = "(?:[^A-Za-z0-9_.%-]|$)"
"""What ``^`` stands for in filter lists."""


def _ascii_lower(c: Column) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and for text without ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    return (
        _ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0)),
        F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1),
    )


def rule_table(spark: SparkSession, prefixes=None, blocked_patterns=None) -> DataFrame:
    """Rules as rows: rule, weight, action, pattern, tokens.

    A match of ``pattern`` holds every token of ``tokens``. An expression with alternative
    tokens becomes one row for each. The last token of a prefix may go on in the URL, so it
    counts only if something closes it.
    """
    rows = []
    for rule, action in (PREFIX_RULES if prefixes is None else prefixes).items():
        host, _, path = rule.partition("/")
        pattern = rf"^(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}"
        closed = re.sub("[a-z0-9]+$", "", f"{host}/{path}".lower())
        rows.append((rule, len(rule), action, pattern, [t for t in re.split(TOKEN_GAP, closed) if t]))
    for pattern, any_of in BLOCKED_PATTERNS if blocked_patterns is None else blocked_patterns:
        rows += [(None, 0, "block", pattern, [token]) for token in any_of]
    structs = [
        F.struct(
            F.lit(rule).cast("string").alias("rule"),
            F.lit(weight).alias("weight"),
            F.lit(action).alias("action"),
            F.lit(pattern).alias("pattern"),
            F.array(*map(F.lit, tokens)).alias("tokens"),
        )
        for rule, weight, action, pattern, tokens in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def filter_list(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Rules, as in ``rule_table``, from the lines of a filter list in the format of ad blockers.

    ``||host^``, ``|``, ``^`` and ``*`` have their usual meaning, ``@@`` marks exceptions, which win
    over blocks, and ``/.../`` is a regular expression. ``rule`` is the line. Patterns see host and
    path only. Comments, rules for page elements, and rules with options, which concern what a
    page loads, are left out, as are null and empty lines.
    """
    line = F.trim(line_col)
    expression = F.col("_body").rlike("^/.+/$")
    text = F.regexp_replace("_body", r"^\|(?i:https?://)", "|")
    inner = F.regexp_replace(text, r"^\|\|?|\|$", "")
    pattern = F.replace(F.regexp_replace(inner, r"([\\.+?(){}\[\]$|])", r"\\$1"), F.lit("*"), F.lit(".*"))
    pattern = F.replace(pattern, F.lit("^"), F.lit(SEPARATOR))
    start = F.when(text.startswith("||"), r"^(?:[^/]*\.)?").when(text.startswith("|"), "^").otherwise("")
    end = F.when(text.endswith("|"), "$").otherwise("")
    # A token counts if the pattern itself closes it on both sides, so that it is whole in the URL.
    tokens = F.regexp_extract_all(_ascii_lower(text), F.lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), F.lit(0))
    return (
        lines.select(line.alias("rule"))
        .filter(~F.col("rule").rlike(r"^$|^!|^\[|#[@?$%]*#|\$~?[a-z0-9-]+(?:[=,].*)?$"))
        .withColumn("_allows", F.col("rule").startswith("@@"))
        .withColumn("_body", F.regexp_replace("rule", "^@@", ""))
        .select(
            "rule",
            F.col("_allows").cast("int").alias("weight"),
            F.when(F.col("_allows"), "allow").otherwise("block").alias("action"),
            F.concat(
                F.lit("(?i)"),
                F.when(expression, F.regexp_replace("_body", "^/|/$", "")).otherwise(
                    F.concat(start, pattern, end)
                ),
            ).alias("pattern"),
            F.when(expression, F.array().cast("array<string>")).otherwise(F.array_distinct(tokens)).alias("tokens"),
        )
        .distinct()
    )


def index_by_rarest_token(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """``rules`` with _token, the one of its tokens that the fewest rows of ``url_tokens`` hold."""
    own = rules.select("*", F.explode("tokens").alias("_token"))
    wanted = own.select("_token").distinct()
    counts = url_tokens.join(wanted, "_token").groupBy("_token").agg(F.count(F.lit(1)).alias("_n"))
    return (
        own.join(counts, "_token", "left")
        .groupBy("rule", "weight", "action", "pattern", "tokens")
        .agg(F.min(F.struct(F.coalesce("_n", F.lit(0)), "_token"))["_token"].alias("_token"))
        .select("rule", "weight", "action", "pattern", "_token")
    )


def judge(pages: DataFrame, rules: DataFrame | None = None, url_col: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``rules`` come from ``rule_table``, ``filter_list`` or a union of both, where prefix rules win.
    ``rule`` is the longest fitting prefix rule, else null. ``verdict`` is its action; else
    block if a pattern fits, else allow. Null and malformed URLs fit nothing and are allowed.
    Columns of ``pages`` named like a result column are replaced.
    """
    rules = rule_table(pages.sparkSession) if rules is None else rules
    host, path = host_and_path(F.col(url_col))
    address = F.concat(host, path)
    tokens = F.array_distinct(F.filter(F.split(_ascii_lower(address), TOKEN_GAP), lambda t: t != ""))
    url_tokens = pages.select(F.col(url_col).alias("_url"), address.alias("_address"), F.explode(tokens).alias("_token"))
    candidates = url_tokens.join(index_by_rarest_token(rules, url_tokens), "_token")
    verdict = ["weight", "rule", "action"]
    best = (
        candidates.filter(F.rlike("_address", F.col("pattern")))
        .groupBy("_url")
        .agg(F.max(F.struct(*verdict)).alias("_best"))
    )
    without_token = rules.filter(F.size("tokens") == 0).agg(F.collect_list(F.struct(*verdict, "pattern"))).scalar()
    fitting = F.filter("_without_token", lambda r: F.rlike("_address", r["pattern"]))
    always = F.array_max(F.transform(fitting, lambda r: F.struct(*[r[c].alias(c) for c in verdict])))
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(
        F.struct(*own).alias("_own"), F.col(url_col).alias("_url"), host.alias("host"), path.alias("path"),
        address.alias("_address"), without_token.alias("_without_token"),
    )
    return parsed.join(best, "_url", "left").withColumn("_best", F.greatest("_best", always)).select(
        "_own.*",
        "host",
        "path",
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.action", F.lit("allow")).alias("verdict"),
    )
