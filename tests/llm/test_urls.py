import itertools

from reelforge.llm.tables import SCHEMAS
from reelforge.llm.urls import DEFAULT_RULES, RULE_SCHEMA, apply_url_rules, url_verdicts
from reelforge.llm.urls_sql import URL_VERDICTS_SQL
from reelforge.sources.values import create_small_df
from tests.llm.support import with_clashing_columns
from tests.support import assert_matches_sql, assert_rows_equal, without_broadcasts


def make_pages_df(spark, rows):
    pages_df = create_small_df(
        spark, [(page_id, url, None) for page_id, url in rows], SCHEMAS["pages"]
    )
    return with_clashing_columns(pages_df)


def test_sample_matches_sql(spark, sample_dir):
    assert assert_matches_sql(
        url_verdicts(spark, sample_dir), URL_VERDICTS_SQL, sample_dir
    )


def test_edge_case_urls(spark):
    long_path = "/en" + "/x" * 50_000
    expected = [
        (
            1,
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
            "http://A.Example.NET/en/1?q=/",
        ),
        (2, "badexample.net", "/en/", "net/", "block", "http://badexample.net/en/#top"),
        (2, "badexample.net", "/en/", "net/", "block", "http://badexample.net/en/#top"),
        (3, "example.net", "/EN/", "net/", "block", "x://example.net/EN/"),
        (4, "example.net", "", None, "allow", "http://example.net?next=http://a.net/"),
        (5, "Ä.com", "/", None, "allow", "://Ä.COM/"),
        (
            6,
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
            "http://example.net" + long_path,
        ),
        (7, "", "", None, "allow", "example.net/"),
        (8, "", "", None, "allow", ""),
        (9, "", "", None, "allow", None),
        (None, "net", "/", "net/", "block", "http://net/"),
    ]
    rules_df = create_small_df(
        spark, [*DEFAULT_RULES, (None, "com", "/"), ("block", None, "")], RULE_SCHEMA
    )
    assert_rows_equal(
        apply_url_rules(
            make_pages_df(spark, [(row[0], row[-1]) for row in expected]), rules_df
        ),
        expected,
    )


def test_colliding_prefixes_and_precedence_match_brute_force(spark):
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product("abc", repeat=n)
    ]
    paths = ["", "/", "/x", "/x/", "/xy", "/x/y", "/x/y/", "/x/yz/w", "/z/"]
    host_paths = list(itertools.product(hosts, paths))
    rules = [
        (verdict, *host_path)
        for verdict, step in (("allow", 5), ("block", 7))
        for host_path in host_paths[::step]
    ]

    def brute_force_verdict(host, path):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return host, path, *max(matching_rules, default=(0, 0, "review", None))[2:]

    pages_df = make_pages_df(
        spark, enumerate(f"http://{host}{path}" for host, path in host_paths)
    )
    with without_broadcasts(spark):
        rules_df = create_small_df(spark, rules, RULE_SCHEMA)
        result_df = apply_url_rules(
            pages_df, rules_df, default="review", prefix_bytes=1
        )
        assert_rows_equal(
            result_df.select("host", "path", "verdict", "rule"),
            itertools.starmap(brute_force_verdict, host_paths),
        )


def test_handles_empty_pages_and_empty_rules(spark):
    empty_rules_df = create_small_df(spark, [], RULE_SCHEMA)
    assert apply_url_rules(make_pages_df(spark, []), empty_rules_df).count() == 0
    assert (
        apply_url_rules(make_pages_df(spark, [(1, "http://a.net/")]), empty_rules_df)
        .first()
        .verdict
        == "allow"
    )
