import random
import re

import pytest

from dishlane.llm import queries
from dishlane.llm.url_rules import apply_url_rules
from dishlane.operators.frames import create_literal_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, read_table_rows


def judged(spark, pages, rules, **options):
    pages = with_conflicting_columns(
        create_literal_table(spark, pages, "page_id bigint, url string"),
        "host",
        "rule",
        "row",
    )
    return apply_url_rules(
        pages,
        create_literal_table(spark, rules, "host string, path string, verdict string"),
        **options,
    )


def verdicts_by_brute_force(pages, rules, default="allow"):
    for page_id, url in pages:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, path = host_and_path.partition("/")
        host, path = host.encode().lower().decode(), slash + path
        matching_rules = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                verdict,
                rule_host + path_prefix,
            )
            for rule_host, path_prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=(default, None))
        yield page_id, host, path, rule, verdict


def test_edge_case_urls_match_brute_force(spark):
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "http://net",
            "http://net/",
            "http://xnet/",
            "http://.net/",
        ),
        *(
            "HTTP://WWW.Example.NET/en/a?b#c",
            "http://example.net/EN/",
            "http://badexample.net/en/",
            "x://É.ORG/fr/é",
        ),
        *(
            "http://example.net:80/en/",
            "http://example.net./",
            "http://a.com?u=http://b.net/",
            "http://a.net#/x",
        ),
        *(
            "http://example.com/de",
            "http://example.com/de/\n🙂",
            "http://" + "a." * 5000 + "org/fr/" + "x" * 100_000,
        ),
    ]
    pages = [
        *enumerate(urls),
        (None, "http://a.net/"),
        (1, "http://a.net/"),
        (1, "http://a.net/"),
    ]
    assert_rows(
        judged(spark, pages, queries.URL_RULES),
        list(verdicts_by_brute_force(pages, queries.URL_RULES)),
    )


def test_deeply_nested_rules_and_skewed_hosts_match_brute_force(spark, many_partitions):
    rng = random.Random(6)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))

    def generate_path():
        return ("/" + "".join(rng.choices("x/é", k=5)))[: rng.randint(0, 6)]

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    pages = [
        (
            n,
            (
                f"https://{generate_host()}{generate_path()}"
                if n % 3
                else "https://a.b.a/x/"
            ),
        )
        for n in range(3000)
    ]
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("a", "/x/x/x/x", None)]
    assert_rows(
        judged(spark, pages, rules + invalid_rules, default="block"),
        list(verdicts_by_brute_force(pages, rules, "block")),
    )


@pytest.mark.parametrize(
    ("pages", "rules"), [([], queries.URL_RULES), ([(1, "http://a.net/")], [])]
)
def test_empty_tables(spark, pages, rules):
    assert_rows(
        judged(spark, pages, rules), list(verdicts_by_brute_force(pages, rules))
    )


def test_query_matches_brute_force(spark, small_dir):
    pages = [
        (row["page_id"], row["url"]) for row in read_table_rows(small_dir, "pages")
    ]
    assert_rows(
        queries.url_verdicts(spark, small_dir),
        list(verdicts_by_brute_force(pages, queries.URL_RULES)),
    )
