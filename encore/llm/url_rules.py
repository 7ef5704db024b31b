"""URL filtering by a rule list, and by rules learned from the URLs it decides.

A listed rule has a host and a path, as in ``example.org/es/``. It fits its host
and all subdomains if the URL's path starts with the rule's; the longest rule
that fits decides. URLs without a fitting rule are judged by association rules:
the URLs that the list decides are labelled examples, FP-growth finds the token
combinations frequent among them, and combinations that nearly always go with
one verdict become rules.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule and verdict.
RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
MIN_SUPPORT = 0.005  # of the labelled URLs
MIN_CONFIDENCE = 0.8
DEFAULT = "allow"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without '://'."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _UPPER.lower()), path


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, _, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}"),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: the host's labels but the last, and the path's words.

    Numbers are left out, since each stands for a single page.
    """
    labels = F.split(F.regexp_replace(host, r"\.?[^.]*$", ""), r"\.")
    words = F.split(F.translate(path, _UPPER, _UPPER.lower()), r"[^a-z]+")
    tokens = F.concat(F.transform(labels, lambda t: F.concat(F.lit("host:"), t)),
                      F.transform(words, lambda t: F.concat(F.lit("path:"), t)))
    return F.array_sort(F.array_distinct(F.filter(tokens, lambda t: ~t.endswith(":"))))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules from ``labelled`` (tokens, verdict): (rule_id, tokens, verdict, confidence, support).

    A rule is dropped if a part of its tokens gives the same verdict with at
    least its confidence. Without labelled rows there are no rules.
    """
    items = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = (model.associationRules.where(F.col("consequent")[0].startswith("verdict:"))
             .where(~F.exists("antecedent", lambda t: t.startswith("verdict:")))
             .select(F.array_sort("antecedent").alias("tokens"),
                     F.substring(F.col("consequent")[0], len("verdict:") + 1, 100).alias("verdict"),
                     "confidence", "support")
             .withColumn("rule_id", F.xxhash64("tokens", "verdict")))
    # A rule is looked up by each set of tokens that lacks one of its own.
    parts = rules.select("rule_id", "verdict", "confidence", F.explode("tokens").alias("t"), "tokens").select(
        "rule_id", "verdict", "confidence", F.array_remove("tokens", F.col("t")).alias("tokens"))
    simpler = parts.alias("p").join(rules.alias("r"), ["tokens", "verdict"]).where(
        "r.confidence >= p.confidence").select(F.col("p.rule_id").alias("rule_id"))
    return rules.join(simpler, "rule_id", "left_anti")


def learned_verdicts(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Verdict of each distinct token set that holds all tokens of a rule: (tokens, learned).

    Rules are found by an inverted index from token to rule. Of several, the
    one with the highest confidence, then support, then id decides.
    """
    index = rules.select("rule_id", "verdict", "confidence", "support",
                         F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    hits = (token_sets.withColumn("token", F.explode("tokens")).join(index, "token")
            .groupBy("tokens", "rule_id", "verdict", "confidence", "support", "needed").count()
            .where("count = needed"))
    return hits.groupBy("tokens").agg(
        F.max_by("verdict", F.struct("confidence", "support", "rule_id")).alias("learned"))


def judge_urls(pages: DataFrame, url: str = "url", rules: list[tuple[str, str]] = RULES,
               min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``pages`` with host, path, rule and verdict (replaced if present).

    rule is the listed rule that decided, else null; then the learned rules
    decide, and 'allow' if none applies. A null URL and one without '://' have
    an empty host and path, and no rule.
    """
    host, path = host_and_path(F.coalesce(F.col(url), F.lit("")))
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    judged = (pages.withColumns({"_host": host, "_path": path})
              .withColumn("_listed", listed_rule(F.col("_host"), F.col("_path"), rules))
              .withColumn("_tokens", url_tokens(F.col("_host"), F.col("_path"))))
    labelled = judged.where("_listed is not null").select(F.col("_tokens").alias("tokens"), "_listed.verdict")
    open_sets = judged.where("_listed is null").select(F.col("_tokens").alias("tokens")).distinct()
    learned = learned_verdicts(open_sets, mine_rules(labelled, min_support, min_confidence))
    return (judged.join(learned.withColumnRenamed("tokens", "_tokens"), "_tokens", "left")
            .select(*kept, F.col("_host").alias("host"), F.col("_path").alias("path"),
                    F.col("_listed.rule").alias("rule"),
                    F.coalesce("_listed.verdict", "learned", F.lit(DEFAULT)).alias("verdict")))
