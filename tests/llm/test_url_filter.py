import random

import numpy as np
import pytest

from orderlake.llm import queries, statements
from orderlake.llm.boosting import fit_trees
from orderlake.llm.corpus import URL_RULES
from orderlake.llm.url_filter import fit_url_model, classify_urls, label_urls
from tests.llm.corpora import sort_nulls_last, create_pages_df
from tests.support import assert_same_rows, create_df, collect_sorted_tuples


def test_trees_learn_feature_interaction_and_sql_margins_match_numpy(spark):
    features = np.random.default_rng(0).uniform(size=(1200, 2))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = fit_trees(features[:1000], labels[:1000])
    margins = trees.margins(features[1000:])
    assert np.mean((margins > 0) == labels[1000:]) > 0.95
    margins_df = create_df(
        spark, features[1000:].tolist(), "x double, y double"
    ).select(trees.margin_column(["x", "y"]))
    assert [margin for (margin,) in margins_df.collect()] == pytest.approx(margins)


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    cases = {
        "HTTP://WWW.Example.ORG/es/x?a=/b": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "x://example.org/en/15#y": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "x://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "x://example.org?u=x://com/de/": ("example.org", "", None, "allow"),
        "://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        "x://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "x://a.net/" + "9" * 200_000: ("a.net", "/" + "9" * 200_000, None, "allow"),
        **dict.fromkeys([None, "", "example.org/es/"], ("", "", None, "allow")),
    }
    untrained_model = fit_url_model(label_urls(create_pages_df(spark, []), URL_RULES))
    classified_df = classify_urls(
        create_pages_df(spark, [(None, url) for url in cases] * 2),
        URL_RULES,
        untrained_model,
    )
    assert collect_sorted_tuples(
        classified_df, "host", "path", "rule", "verdict"
    ) == sort_nulls_last(list(cases.values()) * 2)
    tie_break_df = classify_urls(
        create_pages_df(spark, [(1, "x://a.b/cd")]),
        {"a.b/": "allow", "b/cd": "block"},
        untrained_model,
    )
    assert collect_sorted_tuples(tie_break_df, "rule", "verdict") == [("b/cd", "block")]
    assert (
        collect_sorted_tuples(
            classify_urls(create_pages_df(spark, []), {}, untrained_model)
        )
        == []
    )


def test_model_generalizes_to_unseen_urls(spark):
    rng = random.Random(0)

    def generate_url(blocked: bool) -> str:
        name = "".join(
            rng.choices("abcdefgh" + "0123456789" * blocked, k=rng.randint(5, 12))
        )
        query = "&".join(["k=v"] * rng.randint(blocked, 1 + 3 * blocked))
        return f"https://{name}.{rng.choice(['test', 'invalid' if blocked else 'example'])}/news?{query}"

    rows = [
        (generate_url(page_id % 3 == 0), page_id % 3 == 0) for page_id in range(900)
    ]
    model = fit_url_model(
        create_df(spark, [*rows[:600], (None, None)], "url string, blocked boolean")
    )
    held_out_df = create_pages_df(
        spark, [(page_id, rows[page_id][0]) for page_id in range(600, 900)]
    )
    verdicts = collect_sorted_tuples(
        classify_urls(held_out_df, {}, model), "page_id", "verdict"
    )
    assert (
        np.mean(
            [(verdict == "block") == rows[page_id][1] for page_id, verdict in verdicts]
        )
        > 0.95
    )


def test_sample_rules_match_reference_sql(spark, sample_dir, sample_sql):
    classified_df = queries.url_verdicts(spark, sample_dir)
    assert_same_rows(
        classified_df.select("page_id", "host", "path", "rule"),
        sample_sql(statements.MATCHING_URL_RULES_SQL),
    )
    assert set(collect_sorted_tuples(classified_df.dropna(), "rule", "verdict")) <= set(
        URL_RULES.items()
    )
