"""URL filter tests. All URLs are fictitious."""

import random

import numpy as np
import pytest

from skymart.llm.jobs import URL_RULES
from skymart.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationSettings,
    Rule,
    host_reputation,
    classify_urls,
)
from skymart.scratch import Workspace
from tests.llm.corpus import add_conflicting_columns
from tests.rows import make_df, sort_nulls_first, collect_sorted_tuples

NO_PROPAGATION = PropagationSettings(steps=0, min_distrust=1)
CASES = [
    (
        "https://A.Example.ORG/en/25?x=/es/#top",
        "a.example.org",
        "/en/25",
        "org/",
        ALLOW,
    ),
    ("https://example.org/en/125", "example.org", "/en/125", "example.org/en/1", BLOCK),
    ("ftp://m.a.example.org/es/", "m.a.example.org", "/es/", "example.org/es/", BLOCK),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("https://example.org?/es/", "example.org", "", None, ALLOW),
    ("https://example.org:8080/es/", "example.org:8080", "/es/", None, ALLOW),
    ("http://com/de/x", "com", "/de/x", "com/de/", BLOCK),
    ("http://telecom/de/x", "telecom", "/de/x", None, ALLOW),
    ("http://É.com/fr/\n?u=http://x.com/de/", "É.com", "/fr/\n", "com/fr/", ALLOW),
    (f"http://{'a.' * 5000}com/de/", f"{'a.' * 5000}com", "/de/", "com/de/", BLOCK),
    ("file:///de/x", "", "/de/x", None, ALLOW),
    ("example.com/de/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def pages(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def test_longest_matching_rule_takes_precedence(spark):
    indexed_cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    rows = [(page_id, case[0], None) for page_id, case in indexed_cases]
    classified_df = classify_urls(pages(spark, rows), URL_RULES, NO_PROPAGATION)
    expected = sort_nulls_first((page_id, *case[1:]) for page_id, case in indexed_cases)
    assert (
        collect_sorted_tuples(
            classified_df, "page_id", "host", "path", "rule", "verdict"
        )
        == expected
    )


def test_block_rule_takes_precedence_at_equal_length(spark):
    rules = [Rule(ALLOW, "a.test", "/"), Rule(BLOCK, "test", "/ab")]
    classified_df = classify_urls(
        pages(spark, [(1, "http://a.test/abc", "")]), rules, NO_PROPAGATION
    )
    assert collect_sorted_tuples(classified_df, "rule", "verdict") == [
        ("test/ab", BLOCK)
    ]


def test_penalises_links_to_but_not_from_blocked_hosts(spark):
    html_by_host = {
        "spam.test": '<a href="https://victim.test/">',
        "farm.test": "<A class=x HREF='HTTP://Spam.test/buy'>" * 5000,
        "feeder.test": "<a href=//farm.test?x>",
        "victim.test": '<a href="/spam.test"> <a data-href="//spam.test"> //spam.test',
        "library.test": '<a href="http://critic.test">',
        "critic.test": '<a href="http://spam.test">',
        "www.farm.test": None,
    }
    rows = [
        (n, f"http://{host}/", html)
        for n, (host, html) in enumerate(html_by_host.items())
    ]
    rules = [Rule(BLOCK, "spam.test"), Rule(ALLOW, "library.test")]
    classified_df = classify_urls(
        pages(spark, rows), rules, PropagationSettings(steps=4)
    )
    blocked = {
        host
        for host, verdict in collect_sorted_tuples(classified_df, "host", "verdict")
        if verdict == BLOCK
    }
    assert blocked == {"spam.test", "farm.test", "feeder.test", "www.farm.test"}


def test_scores_match_power_iteration_on_adjacency_matrix(spark):
    rng = random.Random(4)
    num_hosts = 30
    settings = PropagationSettings(steps=5)
    links = [
        (rng.randrange(num_hosts), int(num_hosts ** rng.random()) - 1)
        for _ in range(90)
    ]
    seeds = np.zeros((num_hosts, 2))
    seeds[[0, 7, 20]] = [(0.0, 1.0), (1.0, 0.0), (0.5, 0.25)]
    matrix = np.zeros((num_hosts, num_hosts))
    for source, target in links:
        matrix[source, target] = source != target

    def propagate_scores(adjacency: np.ndarray, seed: np.ndarray) -> np.ndarray:
        transition = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        powers = (
            np.linalg.matrix_power(settings.damping * transition, n)
            for n in range(settings.steps + 1)
        )
        return (1 - settings.damping) * seed @ sum(powers)

    actual = np.zeros((num_hosts, 2))
    with Workspace(spark, "test") as workspace:
        scores_df = host_reputation(
            make_df(
                spark,
                "source string, target string",
                [map(str, link) for link in links],
            ),
            make_df(
                spark,
                "host string, trust double, distrust double",
                [(str(host), *seeds[host]) for host in (0, 7, 20)],
            ),
            settings,
            workspace,
        )
        for host, trust, distrust in collect_sorted_tuples(scores_df):
            actual[int(host)] = trust, distrust
    assert actual[:, 0] == pytest.approx(propagate_scores(matrix, seeds[:, 0]))
    assert actual[:, 1] == pytest.approx(propagate_scores(matrix.T, seeds[:, 1]))


def test_handles_empty_input_and_empty_rule_list(spark):
    settings = PropagationSettings(steps=1)
    assert (
        collect_sorted_tuples(classify_urls(pages(spark, []), URL_RULES, settings))
        == []
    )
    classified_df = classify_urls(
        pages(spark, [(1, "http://a.test/", "")]), [], settings
    )
    assert collect_sorted_tuples(classified_df) == [
        (1, "a.test", "/", None, ALLOW, 0.0, 0.0)
    ]


@pytest.mark.parametrize("rule", [("maybe", "a.test"), (BLOCK, ""), (BLOCK, "A.test")])
def test_rejects_invalid_rule(rule):
    with pytest.raises(ValueError):
        Rule(*rule)
