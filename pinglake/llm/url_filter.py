"""Allow or block URLs by host and path rules, using only built-in Spark functions.

Each URL is expanded into *expressions*: every host suffix combined with every path prefix. These
are equi-joined to the rules, with a prefix of the SHA-256 digest as the join key. Matches are
verified against the full digest, and the longest matching rule takes precedence.

If the rules are small enough to broadcast, the URLs are read once and shuffled once. They are never
grouped by host or by URL alone, so a site that dominates a crawl does not cause data skew.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    isnull,
    left,
    lit,
    regexp_extract,
    sequence,
    sha2,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from pinglake.distributed.joins import LookupTable
from pinglake.functions.columns import ascii_lower
from pinglake.llm.texts import sanitize_text
from pinglake.workspace import stage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """A table of rules from pairs such as ``("block", "example.org/es/")``."""
    rows = [(*_split_rule(rule), verdict) for verdict, rule in rules]
    return spark.createDataFrame(rows, "host string, path string, verdict string")


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(regexp_extract(sanitize_text(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path: the text after `url_host`, up to ``?`` or ``#``."""
    return regexp_extract(sanitize_text(url), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``url`` for every page.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule wins; ties go to the longer host, then
    to a block rule. If no rule matches, as for a null URL, ``rule`` is null and the verdict is
    ``default``. A rule without a path matches every path; one without a host or a verdict is
    ignored. Duplicate pages are preserved, and other columns are ignored.
    """
    rules = stage(_hash_rules(rules, prefix_bytes))
    # Only distinct host depths and path lengths are collected, regardless of the number of rules.
    host_depths, path_lengths = rules.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()

    def build_expressions(depth: Column) -> Column:
        host_suffix = call_function("substring_index", col("host"), lit("."), -depth)
        return transform(
            _sizes_up_to(path_lengths, F.length("path")),
            lambda length: concat(host_suffix, left("path", length)),
        )

    # Each row also emits a null expression, which matches no rule and is used to count duplicates.
    # Duplicates are counted per source partition, which bounds the size of each group.
    group_keys = ["source", "page_id", "url"]
    url_parts = url_host("url").alias("host"), url_path("url").alias("path")
    expressions = flatten(
        transform(
            _sizes_up_to(host_depths, _count_host_labels("host")), build_expressions
        )
    )
    candidates = (
        pages.select(spark_partition_id().alias("source"), "page_id", "url", *url_parts)
        .select(
            *group_keys,
            explode(array_append(expressions, lit(None))).alias("expression")
        )
        .withColumn("prefix", _digest_prefix(_digest("expression"), prefix_bytes))
    )
    precedence = struct(
        F.length("rule"),
        -col("path_length"),
        col("verdict") == BLOCK,
        "verdict",
        "rule",
    )
    best_match = F.max(when(col("digest") == _digest("expression"), precedence)).alias(
        "winner"
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return (
        LookupTable(rules.drop("labels"), ["prefix"])
        .attach_to(candidates, "left")
        .groupBy(*group_keys)
        .agg(best_match, count_if(isnull("expression")).alias("copies"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("page_id", *url_parts, "winner.rule", verdict, "url")
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = ascii_lower(sanitize_text("host"))
    path = sanitize_text("path")
    # A malformed rule could concatenate to the same expression as a different host and path.
    is_valid = host.rlike(r"\A[^/?#]+\z") & ((path == "") | path.startswith("/"))
    return (
        rules.filter(is_valid & col("verdict").isNotNull())
        .select(
            concat(host, path).alias("rule"),
            _count_host_labels(host).alias("labels"),
            F.length(path).alias("path_length"),
            "verdict",
        )
        .distinct()
        .withColumn("digest", _digest("rule"))
        .withColumn("prefix", _digest_prefix(col("digest"), prefix_bytes))
    )


def _digest(column_name: str) -> Column:
    return unhex(sha2(column_name, 256))


def _digest_prefix(digest: Column, n_bytes: int) -> Column:
    return substring(digest, 1, n_bytes)


def _count_host_labels(host: Column | str) -> Column:
    return F.size(split(host, r"\."))


def _sizes_up_to(sizes: list[int], limit: Column) -> Column:
    return F.filter(lit(sorted(sizes)).cast("array<int>"), lambda size: size <= limit)


def _split_rule(rule: str) -> tuple[str, str]:
    host, slash, path = rule.partition("/")
    return host, slash + path
