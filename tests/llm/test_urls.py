"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shardfit.llm.calibration import Calibration
from shardfit.llm.urls import (
    UrlModel,
    fit_url_model,
    classify_urls,
    filter_allowed_urls,
    build_url_rules,
)
from shardfit.operators.lookups import small_table
from tests.llm import brute_force
from tests.llm.corpora import assert_preserves_input, to_multiset
from tests.support.frames import NO_BROADCAST

WORDS = {
    "allow": "news wiki science library press docs".split(),
    "block": "casino pills win4u bonus xxx cheap".split(),
}

RULES = [
    ("test", "/", "allow"),
    ("b.test", "/x", "block"),
    ("a.b.test", "", "allow"),
    ("b.test", "/x/long", "block"),
    ("both.example", "/", "allow"),
    ("both.example", "/", "block"),
    ("both.example", "/", "block"),
]

EDGE_CASE_URLS = [
    None,
    "",
    "b.test/x",
    "://",
    "http://test",
    "http://TEST/?q",
    "http://latest/x",
    "http://B.Test/xy#z",
    "http://b.test/X",
    "http://b.test?/x",
    "http://b.test:80/x",
    "http://a.b.test/x",
    "http://c.a.b.test/x/longer",
    "http://both.example/",
    "http://both.example/",
    "http://É.example/😀\n/?u=http://b.test/x",
    "see?u=ftp://b.test/x",
    f"http://{'a.' * 5000}example/{'long/' * 20_000}",
]


def create_pages_df(spark, urls):
    return small_table(
        spark,
        [(i or None, url) for i, url in enumerate(urls)],
        "page_id long, url string",
    )


def generate_labeled_urls(seed, count, domain="example"):
    """Yield ``(url, verdict)`` pairs. About 20% of words are drawn from the other class so that the classes overlap."""
    rng = random.Random(seed)
    for verdict in rng.choices(list(WORDS), [3, 1], k=count):
        word_labels = rng.choices(
            list(WORDS), [4, 1] if verdict == "allow" else [1, 4], k=4
        )
        host, *path = (rng.choice(WORDS[label]) for label in word_labels)
        yield f"https://{host}.{domain}/{'/'.join(path)}/{rng.randrange(10**4)}", verdict


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "joined"])
def test_rules_and_scores_match_brute_force_on_edge_cases(spark, configure, settings):
    configure(settings)
    extra_columns = dict.fromkeys(
        ["host", "VERDICT", "row", "text", "gram", "odd.name"], lit("extra")
    )
    pages_df = (
        create_pages_df(spark, EDGE_CASE_URLS).withColumns(extra_columns).repartition(3)
    )
    invalid_rules = [
        (None, "/", "block"),
        ("example", "/", "maybe"),
        ("example", "/", None),
    ]
    result_df = classify_urls(
        pages_df,
        small_table(
            spark, RULES + invalid_rules, "host string, path string, verdict string"
        ),
        order=3,
    )
    rows = result_df.collect()
    expected = {url: brute_force.match_url_rule(url, RULES) for url in EDGE_CASE_URLS}
    assert to_multiset(
        (row.url, row.host, row.path, row.rule, row.rule and row.verdict)
        for row in rows
    ) == to_multiset((url, *expected[url]) for url in EDGE_CASE_URLS)
    urls_by_class = [
        {url for url in EDGE_CASE_URLS if expected[url][3] == verdict}
        for verdict in ("allow", "block")
    ]
    unmatched_rows = [row for row in rows if row.rule is None]
    expected_scores = brute_force.markov_scores(
        *urls_by_class, [row.url or "" for row in unmatched_rows], 3
    )
    assert [row.score for row in unmatched_rows] == pytest.approx(
        expected_scores, abs=1e-8
    )
    assert all(
        row.verdict == ("block" if row.probability > 0.5 else "allow")
        for row in unmatched_rows
    )
    assert_preserves_input(
        result_df, pages_df, "host", "path", "rule", "verdict", "score", "probability"
    )


def test_unseen_urls_get_accurate_and_calibrated_probabilities(spark):
    model = fit_url_model(
        small_table(
            spark, list(generate_labeled_urls(1, 4000)), "url string, verdict string"
        )
    )
    urls, verdicts = zip(*generate_labeled_urls(2, 2000))
    rows = model.rate(
        small_table(spark, list(enumerate(urls)), "url_id long, url string")
    ).collect()
    probabilities, is_blocked = np.array(
        [(row.probability, verdicts[row.url_id] == "block") for row in rows]
    ).T
    assert np.mean((probabilities > 0.5) == is_blocked) > 0.87
    for quintile in np.array_split(np.argsort(probabilities), 5):
        assert probabilities[quintile].mean() == pytest.approx(
            is_blocked[quintile].mean(), abs=0.05
        )


def test_model_trained_on_rule_labels_generalizes_to_unseen_hosts(spark):
    hosts = {"allow": "good.test", "block": "bad.test"}
    matched_urls = [
        f"http://{hosts[label]}/{word}/{k}"
        for label in WORDS
        for word in WORDS[label]
        for k in range(9)
    ]
    unseen_urls = [
        f"http://other.example/{word}/{word}"
        for label in WORDS
        for word in WORDS[label]
    ]
    pages_df = create_pages_df(spark, matched_urls + unseen_urls).withColumn(
        "verdict", lit("extra")
    )
    allowed_df = filter_allowed_urls(
        pages_df, build_url_rules(spark, allow=["good.test"], block=["bad.test/"])
    )
    assert to_multiset(allowed_df.collect()) == to_multiset(
        row for row in pages_df.collect() if row.url.split("/")[3] in WORDS["allow"]
    )


def test_saved_model_classifies_new_urls_and_rules_take_precedence(spark, tmp_path):
    labeled_urls = list(generate_labeled_urls(1, 300))
    fitted = fit_url_model(
        small_table(spark, labeled_urls, "url string, verdict string"), order=3
    )
    fitted.save(f"{tmp_path}/model")
    loaded = UrlModel.load(spark, f"{tmp_path}/model")
    urls = [
        "https://news.example/wiki/docs/press/1",
        "https://casino.example/pills/bonus/xxx/2",
        "https://news.test/",
    ]
    rows = (
        classify_urls(
            create_pages_df(spark, urls),
            build_url_rules(spark, block=["test"]),
            model=loaded,
        )
        .sort("page_id")
        .collect()
    )
    urls_by_class = [
        {url for url, verdict in labeled_urls if verdict == label} for label in WORDS
    ]
    assert loaded.calibration == fitted.calibration != Calibration()
    assert [row.verdict for row in rows] == ["allow", "block", "block"]
    assert [row.score for row in rows[:2]] == pytest.approx(
        brute_force.markov_scores(*urls_by_class, urls[:2], 3), abs=1e-8
    )


def test_calibration_recovers_parameters_and_handles_separable_classes(spark):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    rows = zip(
        scores.tolist(), (rng.logistic(size=len(scores)) < 3 * scores - 1).tolist()
    )
    scores_df = small_table(spark, list(rows), "score double, positive boolean")
    score_col = col("score")
    fitted = Calibration.of(scores_df, score_col, col("positive"))
    assert (fitted.slope, fitted.shift) == pytest.approx((3, -1), abs=0.1)
    assert 20 < Calibration.of(scores_df, score_col, score_col > 0).slope < 1e4
    assert Calibration.of(scores_df, score_col, lit(True)) == Calibration()


def test_blocklist_without_allowlist_allows_unmatched_urls(spark):
    result_df = classify_urls(
        create_pages_df(spark, ["http://a.test/", "http://b.test/"]),
        build_url_rules(spark, block=["b.test"]),
    )
    expected = [(None, "allow", None), ("b.test", "block", None)]
    assert to_multiset(
        result_df.select("rule", "verdict", "score").collect()
    ) == to_multiset(expected)


def test_empty_inputs(spark):
    assert (
        classify_urls(create_pages_df(spark, []), build_url_rules(spark)).collect()
        == []
    )
