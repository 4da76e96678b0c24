"""URL filtering with allow/block rule lists of any size, using only DataFrame functions.

Each URL is expanded into the few ``host suffix + directory`` lookup expressions under which a
matching rule could be indexed. These are equi-joined to the rules on short hash prefixes. Candidate
matches are then verified against the full digests, and the longest rule takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.tables import read_corpus
from reelforge.operators.joins import lookup_join
from reelforge.operators.lineage import Materialized, checkpoint

RULE_SCHEMA = "verdict string, host string, path string"

# Used when no rules are supplied.
DEFAULT_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``url`` for each page.

    A rule has a ``verdict``, a ``host`` and a ``path``. It matches URLs on that host or any of its
    subdomains whose path starts with the rule's path. The longest matching rule applies; ties are
    broken by the longer host, then in favour of ``block``. If no rule matches, ``rule`` is null and
    the verdict is ``default``. ``prefix_bytes``, from 1 to 7, is the width of the join key and does
    not affect the result.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate rows and rows with a
    null id are evaluated normally. A rule without a host or verdict is ignored, and one without a
    path matches every path. Extra columns in either input are ignored.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError(f"A hash prefix must have 1 to 7 bytes, got {prefix_bytes}.")
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, n), F.lit(""))
        for n in (1, 2)
    )
    parsed = pages.select(
        F.struct("page_id", "url").alias("page"),
        _lowercase_host(host).alias("host"),
        path.alias("path"),
    )
    index = _build_rule_index(rules, prefix_bytes)
    expanded = parsed.select(
        "page", "path", F.explode(_build_lookup_expressions(index)).alias("expression")
    )
    probes = _hash_expressions(expanded, "digest", prefix_bytes)
    candidates = lookup_join(
        probes, index.rows, "prefix", "inner", lookup_bytes=index.n_bytes
    )
    matches = candidates.filter("digest = rule_digest AND startswith(path, rule_path)")

    rule = F.concat("rule_host", "rule_path").alias("rule")
    precedence = F.struct(
        F.length(rule),
        F.length("rule_host"),
        F.col("verdict") == "block",
        rule,
        "verdict",
    )
    best_matches = matches.groupBy("page").agg(F.max(precedence).alias("winner"))
    return lookup_join(parsed, best_matches, "page").select(
        "page.page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
        "page.url",
    )


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _hash_expressions(df: DataFrame, digest_col: str, prefix_bytes: int) -> DataFrame:
    """Replace ``expression`` with its SHA-256 digest and the digest's ``prefix`` as a bigint."""
    hashed = df.withColumn(digest_col, F.unhex(F.sha2("expression", 256))).drop(
        "expression"
    )
    prefix = F.conv(F.hex(F.substring(digest_col, 1, prefix_bytes)), 16, 10).cast(
        "bigint"
    )
    return hashed.withColumn("prefix", prefix)


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> Materialized:
    """Index each rule by its host and the directory part of its path."""
    valid_rules = rules.filter("host != '' AND verdict IS NOT NULL").select(
        _lowercase_host(F.col("host")).alias("rule_host"),
        F.coalesce("path", F.lit("")).alias("rule_path"),
        "verdict",
    )
    directory = F.regexp_extract("rule_path", "(?s)^.*/", 0)
    keyed_rules = valid_rules.distinct().withColumn(
        "expression", F.concat("rule_host", directory)
    )
    return checkpoint(
        _hash_expressions(keyed_rules, "rule_digest", prefix_bytes),
        n_labels="zeroifnull(max(regexp_count(rule_host, '[.]'))) + 1",
        n_slashes="zeroifnull(max(regexp_count(rule_path, '/')))",
    )


def _build_lookup_expressions(index: Materialized) -> Column:
    """Combine every host suffix with every directory prefix, up to the maximum rule depth."""
    n_labels = F.least(
        F.regexp_count("host", F.lit("[.]")) + 1, F.lit(index.figures["n_labels"])
    )
    n_slashes = F.least(
        F.regexp_count("path", F.lit("/")), F.lit(index.figures["n_slashes"])
    )

    def substring_index(column: str, delimiter: str, count: Column) -> Column:
        return F.call_function(
            "substring_index", F.col(column), F.lit(delimiter), count
        )

    def path_prefix(depth: Column) -> Column:
        return F.when(
            depth > 0, F.concat(substring_index("path", "/", depth), F.lit("/"))
        ).otherwise("")

    def expand_suffix(length: Column) -> Column:
        depths = F.sequence(F.lit(0), n_slashes)
        return F.transform(
            depths,
            lambda depth: F.concat(
                substring_index("host", ".", -length), path_prefix(depth)
            ),
        )

    return F.flatten(F.transform(F.sequence(F.lit(1), n_labels), expand_suffix))


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Allow or block every crawled page by its URL.

    ``rules_path`` points to a Parquet rule table with ``verdict``, ``host`` and ``path`` columns.
    """
    if rules_path is None:
        default_rules = F.array(
            *(F.struct(*map(F.lit, rule)) for rule in DEFAULT_RULES)
        )
        rules = spark.range(0, 1, 1, 1).select(
            F.inline(default_rules).alias("verdict", "host", "path")
        )
    else:
        rules = spark.read.schema(RULE_SCHEMA).parquet(rules_path)
    return apply_url_rules(read_corpus(spark, data_dir, "pages"), rules)
