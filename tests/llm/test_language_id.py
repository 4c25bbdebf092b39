"""Tests for language identification: GRU gradients and accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lumenfold.llm import queries
from lumenfold.llm.batches import TextBuffer
from lumenfold.llm.gru import PAD, ByteGru
from lumenfold.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from lumenfold.sources.tables import read_table, create_small_df
from tests.helpers import read_pandas, to_sorted_pandas
from tests.llm.samples import assert_rows_equal, create_documents_df

WINDOWS = np.array([[1, 2, 3, 1, 2], [3, 3, 2, PAD, PAD]])


@pytest.fixture
def network():
    weights = ByteGru.random(n_units=3, n_labels=2, random=np.random.default_rng(0))
    return ByteGru(*(param.astype(float) for param in weights))


def test_backpropagation_matches_finite_differences(network):
    labels = np.array([1, 0])

    def compute_loss():
        return -np.log(
            network.probabilities(WINDOWS)[:, labels, [0, 1]][WINDOWS.T != PAD]
        ).mean()

    gradient = network.gradient(WINDOWS, labels)
    weights_and_grads = [
        (network.embedding[:, :, :4], gradient.embedding),
        *zip(network[1:], gradient[1:]),
    ]
    for weights, grads in weights_and_grads:
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grads[index], abs=1e-5
            )


def test_gru_is_bidirectional_and_ignores_padding(network):
    unpadded_probs = network.probabilities(WINDOWS[1:, :3])
    assert np.allclose(network.probabilities(WINDOWS[1:])[:3], unpadded_probs)
    assert not np.allclose(
        network.probabilities(np.array([[3, 3, 9]]))[0], unpadded_probs[0]
    )
    assert not np.allclose(
        network.probabilities(np.array([[9, 3, 2]]))[2], unpadded_probs[2]
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = to_sorted_pandas(queries.document_languages(spark, medium_dir))
    predictions = predictions.merge(
        read_pandas(medium_dir, "documents"), "right", "doc_id"
    )
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in predictions.doc_id
    ]
    assert predictions.score.between(0, 1).all()
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.95


def reference_probabilities(network, content):
    """Return each label's mean probability from a bidirectional pass without windowing."""

    def compute_logits(direction, symbols):
        state = np.zeros(network.recurrent.shape[-1])
        for symbol in symbols:
            input_proj = network.embedding[:, direction, symbol]
            hidden_proj = state @ network.recurrent[:, direction]
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield network.output[direction] @ state

    exp_logits = np.exp(
        np.add(
            list(compute_logits(0, content)),
            list(compute_logits(1, content[::-1]))[::-1],
        )
    )
    return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).mean(axis=0)


def test_windowed_inference_matches_full_sequence_reference(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    model = fit_language_model(docs, n_steps=60, min_block_share=0)
    texts = [
        text.encode()
        for text in read_pandas(sample_dir, "documents").text
        if len(text) > 600
    ]
    short_texts = [text[: 1 + 9 * i] for i, text in enumerate(texts[:15])]
    long_texts = texts[:15]
    expected = [
        reference_probabilities(model.network, text)
        for text in short_texts + long_texts
    ]
    actual = model.probabilities(TextBuffer.of(pa.array(short_texts + long_texts)))
    assert np.allclose(actual[:15], expected[:15], atol=1e-4)
    assert list(actual.argmax(axis=1)) == list(np.argmax(expected, axis=1))


def test_duplicate_texts_do_not_affect_training(spark):
    docs = spark.range(100_040).selectExpr(
        "concat('text ', least(id, 40)) AS text", "if(id < 20, 'en', 'de') AS lang"
    )
    baseline_model, model_with_duplicates = (
        fit_language_model(docs.limit(n), n_steps=2) for n in (41, 100_040)
    )
    assert model_with_duplicates.languages == ("de", "en")
    assert np.array_equal(
        baseline_model.network.output, model_with_duplicates.network.output
    )


def test_training_excludes_held_out_labels(spark, sample_dir):
    split_label = F.expr("if(crc32(string(doc_id)) % 3 = 1, 'held out', 'seen')")
    docs = read_table(spark, sample_dir, "documents").withColumn("lang", split_label)
    assert queries.train_language_model(docs).languages == ("seen",)


def test_predictions_use_full_text_and_match_after_reload(spark, sample_dir, tmp_path):
    model = fit_language_model(read_table(spark, sample_dir, "documents"), n_steps=40)
    texts = read_pandas(sample_dir, "documents").groupby("lang").text.sum()
    mixed_texts = [
        texts.en[:10_000] + texts.de * 5,
        texts.de[:500] + texts.fr + texts.de[:500],
    ]
    model.save(spark, f"{tmp_path}/model.json")
    loaded_model = LanguageModel.load(spark, f"{tmp_path}/model.json")
    docs = create_documents_df(
        spark, enumerate([*mixed_texts, None, "", "12 + 3 😀"]), 1
    )
    predictions = to_sorted_pandas(identify_languages(docs, loaded_model), "doc_id")
    assert list(predictions.lang_pred) == ["de", "fr", "und", "und", "und"]
    assert np.allclose(
        predictions.score,
        [*model.predict(TextBuffer.of(pa.array(mixed_texts)))[1], 0, 0, 0],
    )


def test_unseen_scripts_do_not_contribute_to_scores(spark, sample_dir, tmp_path):
    model = fit_language_model(read_table(spark, sample_dir, "documents"), n_steps=40)
    model.save(spark, f"{tmp_path}/model.json")
    model = LanguageModel.load(spark, f"{tmp_path}/model.json")
    english_text = (
        read_pandas(sample_dir, "documents").groupby("lang").text.sum().en[:2000]
    )
    unseen_script_texts = [
        "Сегодня утром мы гуляли",
        "今天早上我们走了很久",
        "مشينا طويلا هذا الصباح",
    ]
    texts = [*unseen_script_texts, english_text, english_text + "世界" * 500]
    languages, scores = model.predict(TextBuffer.of(pa.array(texts)))
    assert scores[:3].max() < 0.15 and languages[3:] == ["en", "en"]
    assert scores[4] == pytest.approx(0.4 * scores[3], abs=0.02)
    # The first text deliberately ends in a truncated UTF-8 sequence.
    _, probs_after_truncated = model.probabilities(
        TextBuffer.of(pa.array([b"a\xe4", b"the"]))
    )
    assert np.allclose(
        probs_after_truncated,
        model.probabilities(TextBuffer.of(pa.array(["the"]))),
        atol=1e-6,
    )


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0.0)), ("xx", ("xx", 1.0))])
def test_model_with_zero_or_one_language(spark, lang, expected):
    docs = create_small_df(
        spark, [("世界", lang), ("42", "yy")], "text string, lang string"
    )
    predictions = identify_languages(docs, fit_language_model(docs)).select(
        "lang_pred", "score"
    )
    assert_rows_equal(predictions, [expected, ("und", 0.0)])
