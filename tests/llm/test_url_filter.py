import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from pinglake.llm import jobs, jobs_sql
from pinglake.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from pinglake.workspace import stage
from tests.comparison import assert_same_tables
from tests.llm.corpus import sort_rows, table


def pages_table(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string())


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, either_plan):
    long_path = "/de/" + "x/" * 50_000
    cases = [
        (
            "https://A.Example.ORG/en/17?x#y",
            "a.example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        ("https://example.org/en/27", "example.org", "/en/27", "org/", ALLOW),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("https://example.org?/es/", "example.org", "", None, ALLOW),
        ("https://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
        ("://com/de/http://a.org/\n", "com", "/de/http://a.org/\n", "com/de/", BLOCK),
        (
            f"http://{'É.' * 5000}com{long_path}",
            "É." * 5000 + "com",
            long_path,
            "com/de/",
            BLOCK,
        ),
        ("example.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    rows = [*enumerate(cases), *[(None, cases[0])] * 20]
    pages_df = pages_table(spark, [(page_id, case[0]) for page_id, case in rows])
    assert sort_rows(
        apply_url_rules(pages_df, build_rule_table(spark, jobs.URL_RULES)).collect()
    ) == sort_rows((page_id, *case[1:], case[0]) for page_id, case in rows)


def test_hash_prefix_collisions_are_resolved_by_full_digest(spark):
    rng = random.Random(0)

    def random_host_and_path(max_length):
        host = ".".join(rng.choices("abcdef", k=rng.randint(2, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    rules = [(*random_host_and_path(3), rng.choice([ALLOW, BLOCK])) for _ in range(300)]
    urls = [random_host_and_path(5) for _ in range(400)]

    def expected_match(host, path):
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[2:] if matches else ("unknown", None)

    verdicts_df = apply_url_rules(
        pages_table(
            spark, [(n, f"http://{host}{path}") for n, (host, path) in enumerate(urls)]
        ),
        build_rule_table(
            spark, [(verdict, host + path) for host, path, verdict in rules]
        ),
        default="unknown",
        prefix_bytes=1,
    )
    assert sort_rows(verdicts_df["page_id", "verdict", "rule"].collect()) == sort_rows(
        (n, *expected_match(*url)) for n, url in enumerate(urls)
    )


def test_handles_incomplete_rules_and_empty_tables(spark):
    rows = [
        ("A.net", None, BLOCK),
        (None, "/", BLOCK),
        ("b.net", "/", None),
        ("b.n", "et", BLOCK),
    ]
    rules_df = table(
        spark, rows, host=pa.string(), path=pa.string(), verdict=pa.string()
    )
    pages_df = pages_table(
        spark, [(1, "http://a.net"), (2, "http://b.net/"), (3, "file:///")]
    )
    results = sorted(apply_url_rules(pages_df, rules_df).collect())
    assert [row.verdict for row in results] == [BLOCK, ALLOW, ALLOW]
    assert {
        row.verdict for row in apply_url_rules(pages_df, rules_df.limit(0)).collect()
    } == {ALLOW}
    assert apply_url_rules(pages_table(spark, []), rules_df).collect() == []


def test_hot_url_does_not_cause_partition_skew(spark, many_tasks):
    url_expr = "concat('https://a.com/de/', if(id % 3 = 0, 0, id)) AS url"
    pages_df = stage(spark.range(9000).selectExpr("id AS page_id", url_expr))
    verdicts_df = apply_url_rules(pages_df, build_rule_table(spark, jobs.URL_RULES))
    rows = verdicts_df.select("verdict", spark_partition_id()).collect()
    assert [verdict for verdict, _ in rows] == [BLOCK] * 9000
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 900


def test_job_matches_reference_sql(spark, medium_fleet):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_fleet}/pages.parquet").create_view("pages")
        expected = connection.sql(jobs_sql.URL_VERDICTS).to_arrow_table()
    assert_same_tables(jobs.url_verdicts(spark, medium_fleet).toArrow(), expected)
