import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm.corpus import DOMAIN_WEIGHTS, Corpus
from orderlake.llm.mixing import fit_domain_classifier, mix_domains
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_nulls_last,
    generate_text,
)
from tests.support import collect_dicts, create_df, collect_sorted_tuples

ALPHABETS = {"early": "abcdefghijk", "late": "ijklmnopqrs"}


def fit_domain_model(spark, rows):
    return fit_domain_classifier(create_df(spark, rows, "text string, domain string"))


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (generate_text(seed, 40, alphabet), domain)
        for domain, alphabet in ALPHABETS.items()
        for seed in range(40)
    ]
    return fit_domain_model(spark, [*rows, ("unlabelled", None)])


def sum_tokens_by_domain(rows: list[dict], weight_col: str) -> np.ndarray:
    return sum(
        row[weight_col] * row["n_tokens"] * np.array(row["posteriors"]) for row in rows
    )


def test_posteriors_distinguish_single_domain_and_mixed_texts(classifier):
    early_text, late_text = (
        generate_text(99, 200, alphabet) for alphabet in ALPHABETS.values()
    )
    early_score, late_score, mixed_score = classifier.posteriors(
        pa.array([early_text, late_text, f"{early_text} {late_text}"])
    )[:, 0]
    assert late_score < 0.02 < mixed_score < 0.98 < early_score


@pytest.mark.parametrize("max_rate", [1, 4])
def test_sampling_rates_and_sampled_copies_meet_token_targets(
    spark, classifier, max_rate
):
    early_alphabet, late_alphabet = ALPHABETS.values()
    late_word_counts = [0, 0, 0, 0, 17, 20, 23, 40] * 200
    texts = [
        f"{generate_text(seed, 40 - count, early_alphabet)} {generate_text(seed, count, late_alphabet)}"
        for seed, count in enumerate(late_word_counts)
    ]
    weights = {"early": 1, "late": 3, "absent": 9}
    mixture = mix_domains(
        create_documents_df(spark, enumerate(texts)), classifier, weights, max_rate
    )
    rows = collect_dicts(mixture.rates)
    targets = np.array(list(mixture.target_tokens.values()))
    assert targets[1] == pytest.approx(3 * targets[0]) and all(
        0 <= row["rate"] <= max_rate for row in rows
    )
    assert sum_tokens_by_domain(rows, "rate") == pytest.approx(
        targets, abs=0.002 * targets.sum()
    )
    assert sum_tokens_by_domain(rows, "n_copies") == pytest.approx(
        targets, abs=0.05 * targets.sum()
    )


def test_infeasible_targets_warn_and_return_closest_mixture(spark, classifier):
    documents_df = create_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 40, alphabet))
            for doc_id, alphabet in enumerate(ALPHABETS.values())
        ],
    )
    with pytest.warns(UserWarning, match="misses a target"):
        mixture = mix_domains(
            documents_df, classifier, {"early": 1, "late": 4}, total_tokens=100
        )
    assert [
        rate for _, rate in collect_sorted_tuples(mixture.rates, "doc_id", "rate")
    ] == pytest.approx([0.5, 1], abs=0.02)


def test_edge_case_rows_get_valid_sampling_rates(spark, classifier):
    rates_df = mix_domains(
        create_documents_df(spark, EDGE_CASE_ROWS),
        classifier,
        {"early": 1, "late": 1},
        tolerance=0.5,
    ).rates
    actual = collect_sorted_tuples(
        rates_df.selectExpr(
            "doc_id", "n_tokens", "rate BETWEEN 0 AND 1 AND n_copies IN (0, 1) AS sound"
        )
    )
    assert actual == sort_nulls_last(
        (doc_id, len((text or "").encode().split()), True)
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_no_labels_keeps_all_rows_and_empty_input_returns_no_rows(spark, classifier):
    untrained_mixture = mix_domains(
        create_documents_df(spark, [(1, "text")]),
        fit_domain_model(spark, []),
        {"early": 1},
    )
    assert collect_sorted_tuples(untrained_mixture.rates, "domain", "n_copies") == [
        (None, 1)
    ]
    assert (
        collect_sorted_tuples(
            mix_domains(create_documents_df(spark, []), classifier, {"early": 1}).rates
        )
        == []
    )


def test_sample_mixture_meets_target_weights_on_ground_truth_labels(spark, data_root):
    corpus = Corpus(spark, data_root / "sf0.1")
    labelled_df = corpus.table("documents").join(corpus.table("labels"), "doc_id")
    ground_truth_df = labelled_df.selectExpr(
        "doc_id", "if(quality = 1, lang, 'low_quality') AS truth"
    )
    rates_df = corpus.mixture(corpus.table("documents"), max_rows=1000).rates.join(
        ground_truth_df, "doc_id"
    )
    tokens_pdf = rates_df.selectExpr(
        "truth", "domain", "rate * n_tokens AS tokens"
    ).toPandas()
    assert (tokens_pdf.truth == tokens_pdf.domain).mean() > 0.93
    assert (
        tokens_pdf.groupby("truth").tokens.sum() / tokens_pdf.tokens.sum()
    ).to_dict() == pytest.approx(DOMAIN_WEIGHTS, abs=0.04)
