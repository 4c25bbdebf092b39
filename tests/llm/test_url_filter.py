"""Test URL rule matching and block propagation through aliases, using synthetic pages."""

import random

from lumenfold.llm.queries import URL_RULES
from lumenfold.llm.url_filter import extract_aliases, apply_url_rules, build_rule_table
from lumenfold.sources.tables import create_small_df
from tests.helpers import get_physical_plan
from tests.llm.samples import assert_rows_equal


def run_url_filter(spark, urls, aliases=(), rules=None):
    return apply_url_rules(
        create_small_df(spark, zip(urls), "url string"),
        rules or build_rule_table(spark, URL_RULES),
        create_small_df(spark, aliases, "source string, target string"),
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://A.Example.COM/en/1?x#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "s://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("s://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("s://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("s://example.com?/en/", "example.com", "", None, "allow"),
        ("s://É.net/fr/\n1", "É.net", "/fr/\n1", "net/fr/", "block"),
        ("s://net/es/s://a.com/", "net", "/es/s://a.com/", "net/es/", "block"),
        ("s://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("a.net/es/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    actual = run_url_filter(spark, [url for url, *_ in expected])
    assert not any(
        name in get_physical_plan(actual) for name in ("Python", "Arrow", "Pandas")
    )
    assert_rows_equal(actual, expected)


def test_allow_wins_ties_and_null_rules_are_ignored(spark):
    rule_rows = [
        ("a.org/", "block"),
        ("a.org/", "allow"),
        ("b.org/", None),
        (None, "block"),
    ]
    rules = create_small_df(spark, rule_rows, "rule string, verdict string")
    actual = run_url_filter(spark, ["s://a.org/", "s://b.org/"], rules=rules)
    assert_rows_equal(
        actual.select("rule", "verdict"), [("a.org/", "allow"), (None, "allow")]
    )


def test_many_rules_on_few_hosts_match_brute_force(spark):
    rng = random.Random(1)
    hosts = ["org", "a.org", "b.a.org", "ab.org"]

    def generate_path(min_length):
        return "/" + "".join(rng.choices("aé/", k=rng.randint(min_length, 11)))

    rule_specs = [
        (rng.choice(hosts), generate_path(6), rng.random() < 0.5) for _ in range(5000)
    ]
    expected = []
    for host, path in (
        (rng.choice([*hosts, "c.b.a.org"]), generate_path(3)) for _ in range(400)
    ):
        matches = [
            (len(domain + prefix), is_allowed, domain + prefix)
            for domain, prefix, is_allowed in rule_specs
            if path.startswith(prefix) and f".{host}".endswith(f".{domain}")
        ]
        _, is_allowed, rule = max(matches, default=(0, True, None))
        expected.append((f"s://{host}{path}", rule, "allow" if is_allowed else "block"))
    assert 100 < sum(rule is not None for _, rule, _ in expected) < 400

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rule_rows = [
        (domain + prefix, "allow" if is_allowed else "block")
        for domain, prefix, is_allowed in rule_specs
    ]
    rules = create_small_df(session, rule_rows, "rule string, verdict string")
    actual = run_url_filter(session, [url for url, *_ in expected], rules=rules)
    assert_rows_equal(actual.select("url", "rule", "verdict"), expected)


def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(spark):
    chain = [f"http://hop.org/{i}" for i in range(20)]
    aliases = [
        *zip(chain, chain[1:]),
        (chain[-1], "http://a.net/es/"),
        (None, chain[0]),
    ]
    aliases += [(f"http://fan.org/{i}", "http://b.net/fr/") for i in range(100)]
    aliases += [
        ("http://c.net/es/", "http://mixed.org/"),
        ("http://mixed.org/", "http://ok.com/"),
    ]
    expected = {
        "https://HOP.org/0#top": "block",
        "http://hop.org/0?other": "allow",
        "http://fan.org/7": "block",
        "http://c.net/es/": "block",
        "http://mixed.org/": "allow",
        "http://ok.com/": "allow",
        None: "allow",
    }
    assert_rows_equal(
        run_url_filter(spark, expected, aliases).select("url", "verdict"),
        expected.items(),
    )


def test_random_alias_graph_matches_reference_connected_components(spark):
    rng = random.Random(0)
    verdicts = {"a.net/es": "block", "a.com/en": "allow", "a.org/en": None}
    sites = rng.choices(list(verdicts), [8, 3, 89], k=400)
    direct_verdicts = {
        f"http://{site}/{i}": verdicts[site] for i, site in enumerate(sites)
    }
    direct_verdicts["http://a.org/" + "long/" * 100_000] = None
    urls = list(direct_verdicts)
    aliases = [rng.sample(urls, 2) for _ in range(190)]
    aliases.append((urls[-1], urls[sites.index("a.net/es")]))
    components = {url: {url} for url in urls}
    for source, target in aliases:
        merged = components[source] | components[target]
        components |= dict.fromkeys(merged, merged)
    blocked_by_alias = {
        url
        for url in urls
        if set(map(direct_verdicts.get, components[url])) == {"block", None}
    }
    assert len(blocked_by_alias) > 20
    expected = [
        (url, direct_verdicts[url] or ("block" if url in blocked_by_alias else "allow"))
        for url in urls
    ]
    assert_rows_equal(
        run_url_filter(spark, urls, aliases).select("url", "verdict"), expected
    )


def test_extracts_and_resolves_alias_links_from_html(spark):
    targets = {
        '<link rel="canonical" href="https://b.org/?x=1&amp;y=2">': "https://b.org/?x=1&y=2",
        "<LINK\nHREF=//b.org/p REL=Canonical>": "http://b.org/p",
        "<link rel='canonical' href='/root'>": "http://a.org/root",
        '<link rel="canonical" href="?q">': "http://a.org/dir/page?q",
        '<meta content="0; URL=\'next\'" http-equiv="refresh">': "http://a.org/dir/next",
        '<!-- <link rel="canonical" href="/old"> -->': None,
        '<link rel="stylesheet" href="/s.css"><meta http-equiv="refresh" content="5">': None,
        None: None,
    }
    rows = [("http://a.org/dir/page?p", html) for html in targets]
    actual = extract_aliases(create_small_df(spark, rows, "url string, html string"))
    assert_rows_equal(actual.select("target"), zip(filter(None, targets.values())))


def test_relative_canonical_link_to_blocked_path_blocks_page(spark):
    rows = [("http://a.net/en/x/1", '<link rel="canonical" href="../../es/./1">')]
    pages = create_small_df(spark, rows, "url string, html string")
    actual = apply_url_rules(
        pages, build_rule_table(spark, URL_RULES), extract_aliases(pages)
    )
    assert_rows_equal(actual.select("rule", "verdict"), [(None, "block")])
