import random

import pytest

from headroom.llm.queries import URL_RULES
from headroom.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from headroom.sources.storage import create_local_table
from tests.llm.corpora import with_conflicting_columns


def run_url_filter(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        create_local_table(spark, enumerate(urls), "page_id bigint, url string")
    )
    rows = (
        apply_url_rules(pages_df, rules, **options)
        .select("page_id", "host", "path", "rule", "verdict")
        .collect()
    )
    return [row[1:] for row in sorted(rows)]


def test_handles_edge_case_urls(spark):
    # All URLs are fictitious.
    expected = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        "http://example.net": ("example.net", "", None, ALLOW),
        "http://example.net?next=/en/": ("example.net", "", None, ALLOW),
        "HTTP://WWW.Example.NET/en/A#b/c": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/en": ("example.net", "/en", "net/", BLOCK),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://É.planet/x://example.com/de/": (
            "É.planet",
            "/x://example.com/de/",
            None,
            ALLOW,
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, ALLOW),
        "://org/fr/\n": ("org", "/fr/\n", "org/fr/", ALLOW),
        "a://"
        + "b." * 50_000
        + "net"
        + "/c" * 50_000: ("b." * 50_000 + "net", "/c" * 50_000, "net/", BLOCK),
    }
    assert (
        run_url_filter(spark, [*expected, *expected], URL_RULES)
        == [*expected.values()] * 2
    )


@pytest.mark.parametrize("max_trie_characters", [10_000, 60])
def test_trie_lookup_matches_brute_force(spark, max_trie_characters):
    rng = random.Random(0)

    def generate_address():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(0, 3)))
        return host, "".join(
            f"/{part}"
            for part in rng.choices(["", "a", "ab", "b"], k=rng.randint(0, 3))
        )

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *address)
        for address in (generate_address() for _ in range(80))
        if any(address)
    ]
    addresses = [generate_address() for _ in range(1_000)]

    def reference_verdict(host, path):
        matches = [
            r
            for r in rules
            if (not r.host or f".{host}".endswith(f".{r.host}"))
            and path.startswith(r.path)
        ]
        best = max(
            matches,
            key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK),
            default=None,
        )
        return (
            (host, path, best.host + best.path, best.verdict)
            if best
            else (host, path, None, BLOCK)
        )

    urls = [f"x://{host}{path}" for host, path in addresses]
    actual = run_url_filter(
        spark, urls, rules, default=BLOCK, max_trie_characters=max_trie_characters
    )
    assert actual == [reference_verdict(*address) for address in addresses]


def test_accepts_empty_inputs_and_rejects_malformed_rules(spark):
    assert run_url_filter(spark, [], URL_RULES) == []
    assert run_url_filter(spark, ["x://a/"], []) == [("a", "/", None, ALLOW)]
    with pytest.raises(ValueError):
        run_url_filter(spark, [], [Rule(BLOCK, "a", "no-slash")])
