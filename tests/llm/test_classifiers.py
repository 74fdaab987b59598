"""Test the toxicity classifier chain and the language ID network on held-out data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from matinee.llm import toxicity
from matinee.llm.documents import sample_training_texts
from matinee.llm.jobs import read_table
from matinee.llm.language_id import (
    ByteNetwork,
    NetworkSettings,
    train_network,
    with_language,
)
from matinee.llm.toxicity import (
    ChainSettings,
    filter_below_threshold,
    train_chain,
    with_probabilities,
)
from matinee.sources.inputs import create_literal_df
from tests.llm.samples import documents, sort_null_safe, edge_case_rows, random_words


def test_training_sample_is_deduplicated_and_within_row_and_size_limits(spark):
    df = spark.range(2_000).selectExpr(
        "repeat(string(id % 500), 10) as text", "id as label"
    )
    assert sample_training_texts(df, 40, 10**6).count() == 40
    sample = sample_training_texts(df, 400, 1_000).collect()
    assert (
        970 < sum(len(row.text) for row in sample) <= 1_000
        and min(row.label for row in sample) >= 1_500
    )


def test_chain_detects_held_out_toxic_documents(spark, small_dir):
    docs, labels = (
        read_table(spark, small_dir.replace("sf0.01", "sf0.1"), name)
        for name in ("documents", "labels")
    )
    train_labels, test_labels = (
        labels.filter(f"doc_id % 4 {op} 0") for op in ("!=", "=")
    )
    chain = train_chain(
        docs, train_labels.withColumn("junk", expr("quality = 0")), ["junk", "toxic"]
    )
    scored_df = with_probabilities(docs.join(test_labels, "doc_id"), chain)
    positive_rates = dict(
        scored_df.groupBy("toxic")
        .agg(expr("avg(int(toxic_probability >= 0.5))"))
        .collect()
    )
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.01


def fit_two_categories(texts, first_labels, second_labels):
    features = pa.chunked_array(
        toxicity._extract_feature_sets(pa.array(map(" ".join, texts)))
    )
    return toxicity._fit_classifiers(
        features,
        [np.array(first_labels, float), np.array(second_labels, float)],
        ChainSettings(),
    )


def test_sparsely_labelled_category_learns_from_previous_classifier():
    # "0slur" to "40slur" are synthetic placeholders for insults.
    texts = [random_words(n, 20) + [f"{n // 2 % 41}slur"] * (n % 2) for n in range(800)]
    insult_labels = [n % 2 for n in range(800)]
    classifiers = fit_two_categories(
        texts, insult_labels, insult_labels[:40] + [np.nan] * 760
    )
    probabilities = toxicity.ClassifierChain(("insult", "toxic"), classifiers).predict(
        pa.array(["a 39slur", "a word"])
    )
    assert probabilities[0, 1] > 0.8 and probabilities[1, 1] < 0.2


def test_overfit_classifier_gets_low_weight_in_chain():
    # Each token appears in five rows of a single fold, so it predicts training labels but not out-of-fold labels.
    token_keys = [(n % 5, n // 25) for n in range(1_000)]
    random_labels = [random.Random(str(key)).randrange(2) for key in token_keys]
    first, second = fit_two_categories(
        [[f"{fold}m{group}"] for fold, group in token_keys],
        random_labels,
        random_labels,
    )
    assert len(first.features) > 50 and abs(second.earlier_weights[0]) < 1


def test_chain_handles_edge_case_rows_and_labels(spark):
    # The insult is synthetic test data.
    rows = [(n, random_words(n, 30) + ["numbskull"] * (n % 2)) for n in range(60)]
    docs = documents(
        spark,
        [*rows, *edge_case_rows(), (99, [*random_words(1, 60_000, 3), "NUMBSKULL!"])],
        clashing=True,
    )
    labels = [
        *((n, n % 2) for n in range(60)),
        (1, 1),
        (3, 0),
        (None, 1),
        (500, 1),
        (901, 0),
        (904, None),
    ]
    labels = create_literal_df(spark, labels, "doc_id long, toxic int")
    filtered_df = filter_below_threshold(
        docs, train_chain(docs, labels, ["toxic"]), "toxic"
    )
    assert sort_null_safe(filtered_df.collect()) == sort_null_safe(
        docs.filter("coalesce(doc_id % 2 = 0 or doc_id > 900, true)").collect()
    )
    assert (
        filter_below_threshold(
            docs, train_chain(docs, labels.limit(0), ["toxic"]), "toxic"
        ).count()
        == docs.count()
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(6)
    network = ByteNetwork(["a", "b", "c"], NetworkSettings(window=12, n_filters=3), rng)
    network.weights = [weights.astype(float) for weights in network.weights]
    windows = rng.integers(256, size=(12, 5))
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        loss_before = compute_loss()
        step = 1e-7 * rng.standard_normal(weights.shape)
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_network_uses_byte_sequences_and_scores_full_text(spark):
    # Two synthetic languages with the same letters in a different order.
    def generate_text(syllables, seed, n_words):
        return " ".join(
            "".join(random.Random(f"{seed} {n}").choices(syllables, k=3))
            for n in range(n_words)
        )

    syllables = {"fore": ["abc", "déf", "gh"], "back": ["cba", "féd", "hg"]}
    rows = [
        (generate_text(lang_syllables, seed, 20), lang)
        for lang, lang_syllables in syllables.items()
        for seed in range(10)
    ]
    rows += [(None, "none"), ("123", "digits"), ("abc", None)]
    labelled_df = create_literal_df(spark, rows, "text string, lang string")
    network = train_network(labelled_df, NetworkSettings(n_steps=100))
    mixed_text = generate_text(syllables["fore"], 0, 500) + generate_text(
        syllables["back"], 0, 5_000
    )
    docs = documents(
        spark, [(1, "ghabc déf"), (2, mixed_text), *edge_case_rows()], clashing=True
    )
    predictions = {
        row.doc_id: (row.lang_pred, row.score)
        for row in with_language(docs, network).collect()
    }
    assert predictions[1][0] == "fore" and predictions[2] == (
        "back",
        pytest.approx(10 / 11, abs=0.02),
    )
    assert {predictions[doc_id] for doc_id in (901, 902, 903, 904)} == {("und", 0)}
    assert all(
        predictions[doc_id][0] in syllables and 0.5 <= predictions[doc_id][1] <= 1
        for doc_id in (905, 906, 907)
    )
    assert {
        row.lang_pred
        for row in with_language(docs, train_network(labelled_df.limit(0))).collect()
    } == {"und"}
