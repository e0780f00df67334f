"""URL allowlist and blocklist filtering by host and path, in the style of Safe Browsing lists.

Each URL is expanded into candidate *expressions*: a host suffix combined with a path prefix.
Expressions are equi-joined to rules on the first four bytes of their SHA-256, so a rule list of any
size needs only one join. Matches are then verified against the full digest, and the longest rule
takes precedence. Only built-in Spark functions are used.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.functions import col
from billfold.operators.joins import join_lookup
from billfold.operators.sizing import MaterialisedLookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ADDED_COLUMNS = ("host", "path", "rule", "verdict")


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Without ``://``, host and path are empty."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (host, path, verdict) rules. Read large lists from files."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and a ``verdict`` to rows that have a ``url``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if the URL's path
    starts with the rule's path. The longest match takes precedence; ties prefer ``block`` over
    ``allow``, then the longer host. If no rule matches, as for a null URL, ``rule`` is null and the
    verdict is ``default``. Rules without a host or a valid verdict are ignored, and a null path
    matches all paths. All rows are preserved, including duplicates. Existing columns with the same
    names as the added ones are replaced.
    """
    rule_lookup = MaterialisedLookup(_hash_rules(rules, prefix_bytes))
    # An expression can only match if its host label count and path length occur in the rules.
    rule_sizes = rule_lookup.rows.agg(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()
    label_counts, path_lengths = (
        F.lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes
    )

    passthrough_cols = [
        col(name) for name in pages.columns if name.lower() not in _ADDED_COLUMNS
    ]
    parsed_pages = pages.select(
        "url",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
        F.struct(*passthrough_cols).alias("row"),
    )
    # Truncate host and path to the longest in any rule, so equivalent URLs are evaluated once.
    keyed_pages = parsed_pages.withColumns(
        {
            "domain": F.substring_index("host", ".", -max(rule_sizes[0], default=1)),
            "stem": F.substring("path", 1, max(rule_sizes[1], default=0)),
        }
    )
    expressions = _expand_url_expressions(
        keyed_pages.select("domain", "stem").distinct(), label_counts, path_lengths
    )
    expressions = expressions.withColumn(
        "prefix", _digest_prefix(col("expression"), prefix_bytes)
    )
    best_matches = (
        join_lookup(expressions, rule_lookup, ["prefix"], "inner")
        .filter(col("expression") == col("digest"))
        .groupBy("domain", "stem")
        .agg(F.max("precedence").alias("winner"))
    )
    return join_lookup(keyed_pages, best_matches, ["domain", "stem"]).select(
        "row.*",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    host = _ascii_lower(col("host"))
    path = F.coalesce("path", F.lit(""))
    precedence = F.struct(
        (F.length(host) + F.length(path)).alias("length"),
        (col("verdict") == BLOCK).alias("blocks"),
        F.length(host).alias("host_length"),
        F.concat(host, path).alias("rule"),
        "verdict",
    )
    return valid_rules.select(
        _digest_prefix(_digest(host, path), prefix_bytes).alias("prefix"),
        _digest(host, path).alias("digest"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        precedence.alias("precedence"),
    ).distinct()


def _expand_url_expressions(
    url_keys: DataFrame, label_counts: Column, path_lengths: Column
) -> DataFrame:
    """Explode each ``domain`` and ``stem`` pair into one row per ``expression`` digest."""
    labels = F.split("domain", r"\.")
    suffixes = F.transform(
        F.filter(label_counts, lambda count: count <= F.size(labels)),
        lambda count: F.array_join(F.slice(labels, -count, count), "."),
    )
    lengths = F.filter(path_lengths, lambda length: length <= F.length("stem"))
    digest = _digest(col("suffix"), F.left("stem", "length"))
    return (
        url_keys.withColumn("suffix", F.explode(suffixes))
        .withColumn("length", F.explode(lengths))
        .select("domain", "stem", digest.alias("expression"))
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, path), 256))


def _digest_prefix(digest: Column, prefix_bytes: int) -> Column:
    """Convert the digest's leading bytes to a bigint. ``prefix_bytes`` must be at most seven."""
    return F.conv(F.hex(F.substring(digest, 1, prefix_bytes)), 16, 10).cast("bigint")
