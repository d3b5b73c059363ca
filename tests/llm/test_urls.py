import random
from collections import Counter

from pyspark.sql.functions import spark_partition_id

from shelfmark.llm.queries import URL_RULES, url_verdicts
from shelfmark.llm.queries_sql import URL_VERDICTS
from shelfmark.llm.url_filter import RULES_SCHEMA, apply_url_rules
from tests.llm import naive
from tests.llm.samples import sort_rows, add_conflicting_columns
from tests.support import run_sql, collect_tuples


def judge(spark, rows, rules=URL_RULES, **options):
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )
    return apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), **options
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = (row.values() for row in run_sql(data_dir, URL_VERDICTS).to_pylist())
    assert sort_rows(collect_tuples(url_verdicts(spark, data_dir))) == sort_rows(
        expected
    )


def test_handles_edge_case_urls_null_ids_and_duplicate_rows(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://example.net",
        "http://example.net?/en/",
        "http://EXAMPLE.Net/en/x#/de/",
        "http://example.net/EN/",
        "http://notexample.net/en/",
        "http://a-b.example.net/en/",
        "http://example-a.net/en/",
        "http://example.net:80/en/",
        "http://example.net./en/",
        "http://net/",
        "http://É.org/fr/\n",
        "http://a.org/?next=http://b.net/",
        "http://" + "a." * 5000 + "example.com/de/" + "x" * 100_000,
    ]
    rows = [*enumerate(urls), (None, urls[6]), (6, urls[6])]
    assert sort_rows(collect_tuples(judge(spark, rows))) == sort_rows(
        (page_id, *naive.classify_url(url, URL_RULES)) for page_id, url in rows
    )


def test_many_nested_rules_match_brute_force(spark):
    rng = random.Random(1)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    rows = [
        (page_id, f"https://{generate_host()}{generate_path()}")
        for page_id in range(3000)
    ]
    assert sort_rows(collect_tuples(judge(spark, rows, rules))) == sort_rows(
        (page_id, *naive.classify_url(url, rules)) for page_id, url in rows
    )


def test_hot_url_does_not_cause_partition_skew(spark):
    verdicts_df = judge(
        spark, [(page_id, "http://hot.example.net/en/") for page_id in range(4000)]
    )
    partition_counts = Counter(
        collect_tuples(verdicts_df.select("rule", spark_partition_id()))
    )
    assert {rule for rule, _ in partition_counts} == {"example.net/en/"}
    assert (
        sum(partition_counts.values()) == 4000 and max(partition_counts.values()) < 1000
    )


def test_handles_malformed_rules_and_empty_tables(spark):
    rows = [(1, "http://a.org"), (2, None)]
    rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "", None),
        ("A.org", None, "allow"),
    ]
    assert sort_rows(collect_tuples(judge(spark, rows, rules, default="block"))) == [
        (1, "a.org", "", "a.org", "allow"),
        (2, "", "", None, "block"),
    ]
    assert [row.verdict for row in judge(spark, rows, []).collect()] == [
        "allow",
        "allow",
    ]
    assert judge(spark, []).isEmpty()
