import random
from collections import Counter
from itertools import combinations, product
from string import ascii_lowercase

import pyarrow as pa
import pytest

from fleetgauge.llm.queries import URL_RULES
from fleetgauge.llm.url_filter import (
    apply_listed_rules,
    classify_urls,
    create_listed_rules,
    mine_url_rules,
)
from tests.llm.corpus import (
    collect_row_counts,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

# All URLs are synthetic test data.
URL_CASES = [
    (
        "https://a.example.com/en/1?x=/y",
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "HTTP://M.WWW.Example.COM/en/#top",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.com?/en/", "example.com", "", None, None),
    ("https://example.com:80/en/", "example.com:80", "/en/", None, None),
    ("x://net/fr/a://b.com/", "net", "/fr/a://b.com/", "net/fr/", "block"),
    ("https://É.net/es", "É.net", "/es", None, None),
    (
        "https://" + "a." * 5000 + "net/es/\n",
        "a." * 5000 + "net",
        "/es/\n",
        "net/es/",
        "block",
    ),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_pages_df(spark, urls, **columns):
    return spark.createDataFrame(
        pa.table({"url": pa.array(urls, pa.string()), **columns})
    )


@pytest.fixture(scope="module")
def mined(spark):
    """Mine rules from URLs where "free" and "prizes" are blocked together but allowed separately."""
    verdict_by_prefix = {
        "free.test/prizes": "block",
        "free.test/books": "allow",
        "club.test/prizes": "allow",
        "odd.test": None,
    }
    urls = [f"http://{prefix}/{i}" for prefix in verdict_by_prefix for i in range(30)]
    verdicts = [verdict for verdict in verdict_by_prefix.values() for _ in range(30)]
    labelled_df = make_pages_df(
        spark, [*urls, "http://rare.test/", None], verdict=[*verdicts, "block", "block"]
    )
    return mine_url_rules(labelled_df, min_support=0.1)


def test_longest_listed_rule_takes_precedence(spark):
    rows = URL_CASES + URL_CASES[:1] * 300
    classified_df = apply_listed_rules(
        make_pages_df(spark, [row[0] for row in rows]),
        create_listed_rules(spark, URL_RULES),
    )
    assert collect_row_counts(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(rows)


def test_block_rule_takes_precedence_at_equal_length(spark):
    rules = create_listed_rules(
        spark, [("allow", "a.test", "/"), ("block", "A.test", "/")]
    )
    assert collect_row_counts(
        apply_listed_rules(make_pages_df(spark, ["http://a.test/"]), rules), "verdict"
    ) == {("block",): 1}


def test_mining_keeps_minimal_rules_meeting_support_and_confidence(mined):
    assert {
        (" ".join(rule.tokens), rule.verdict, rule.confidence)
        for rule in mined.collect()
    } == {
        ("host:free path:prizes", "block", 1.0),
        ("path:books", "allow", 1.0),
        ("host:club", "allow", 1.0),
    }


def brute_force_rules(examples, min_support, min_confidence):
    """Return the confidence of each qualifying rule by counting all itemsets of up to three tokens."""
    support_counts = Counter(
        (itemset, verdict)
        for tokens, verdict in examples
        for n in (1, 2, 3)
        for itemset in combinations(sorted(tokens), n)
    )
    confidences = {
        (itemset, verdict): count
        / (support_counts[itemset, "allow"] + support_counts[itemset, "block"])
        for (itemset, verdict), count in support_counts.items()
        if count / len(examples) >= min_support
    }
    return {
        (itemset, verdict): confidence
        for (itemset, verdict), confidence in confidences.items()
        if confidence >= min_confidence
        and all(
            confidence > confidences.get((subset, verdict), 0)
            for subset in combinations(itemset, len(itemset) - 1)
        )
    }


@pytest.mark.parametrize("tree_depth", [0, 5, 12])
def test_mining_matches_brute_force_across_tree_depths(spark, tree_depth):
    rng = random.Random(7)
    paths = [rng.sample("abcdefghij", rng.randint(0, 10)) for _ in range(200)]
    verdicts = [
        (
            "block"
            if {*"abc"} <= {*path} or "j" in path or rng.random() < 0.05
            else "allow"
        )
        for path in paths
    ]
    labelled_df = make_pages_df(
        spark, [f"http://1/{'/'.join(path)}" for path in paths], verdict=verdicts
    )
    rules = mine_url_rules(
        labelled_df, min_support=0.1, min_confidence=0.8, tree_depth=tree_depth
    ).collect()
    examples = [
        ([f"path:{word}" for word in path], verdict)
        for path, verdict in zip(paths, verdicts)
    ]
    expected = brute_force_rules(examples, 0.1, 0.8)
    assert {len(tokens) for tokens, _ in expected} == {1, 2, 3}
    assert {
        (tuple(rule.tokens), rule.verdict): rule.confidence for rule in rules
    } == expected


def test_mining_includes_trailing_tokens_of_long_frequent_url(spark):
    filler = "/".join(map("".join, product(ascii_lowercase, repeat=2)))
    verdict_by_path = {
        f"{filler}/free/prizes": "block",
        "free": "allow",
        "prizes": "allow",
    }
    labelled_df = make_pages_df(
        spark,
        [f"http://a.test/{path}" for path in verdict_by_path] * 20,
        verdict=[*verdict_by_path.values()] * 20,
    )
    multi_token_rules = mine_url_rules(labelled_df).filter("size(tokens) > 1").collect()
    assert [(rule.tokens, rule.verdict) for rule in multi_token_rules] == [
        (["path:free", "path:prizes"], "block")
    ]


def test_mined_rules_apply_only_when_no_listed_rule_matches(spark, mined):
    expected = [
        (
            "http://free.org/" + "x/y/z/" * 50 + "Prizes",
            "block",
            "host:free path:prizes",
        ),
        ("http://free.org/prizes/books", "block", "host:free path:prizes"),
        ("http://free.com/prizes", "allow", None),
        ("http://free.org/books", "allow", "path:books"),
        ("http://prizes.org/free", "allow", None),
        (None, "allow", None),
        (None, "allow", None),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [url for url, *_ in expected])
    ).selectExpr("*", "0 AS verdict")
    classified_df = classify_urls(
        pages_df, create_listed_rules(spark, URL_RULES), mined
    )
    assert collect_row_counts(classified_df, "url", "verdict", "mined_rule") == Counter(
        expected
    )
    assert preserves_conflicting_columns(classified_df)
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "NestedLoop" not in plan


def test_handles_empty_input(spark):
    listed_rules = create_listed_rules(spark, URL_RULES)
    empty_df = make_pages_df(spark, [])
    assert (
        classify_urls(
            empty_df,
            listed_rules,
            mine_url_rules(apply_listed_rules(empty_df, listed_rules)),
        ).count()
        == 0
    )
