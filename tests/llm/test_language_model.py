"""The language model against plain counting, a plain step-by-step network and numeric gradients, on texts made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.llm import gated_network, language_model
from reelstat.llm.gated_network import Network
from reelstat.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, words string, score string, row string"
TRAINING = "doc_id % 5 != 0"


def made_up_texts(number):
    """Texts in two made-up languages whose words never mix."""
    rng = random.Random(11)
    parts = [["an", "the", "re", "ti", "on", "sh"], ["ü", "ung", "keit", "ver", "ß", "zu"]]
    words = lambda kind, size: ["".join(rng.choices(parts[kind], k=rng.choice([1, 1, 1, 2, 3]))) for _ in range(size)]
    texts = [None, "", " \t\n", "Word", "WORD word word", "AÉ aÉ aé"]
    return texts + [rng.choice([" ", "\n"]).join(words(at % 2, rng.randint(1, 120))) for at in range(number)]


def documents(spark, texts):
    return spark.createDataFrame([(number, text, "x", "y", "z") for number, text in enumerate(texts)], SCHEMA)


def tokens_of(text):
    lower = "".join(sign.lower() if "A" <= sign <= "Z" else sign for sign in text or "")
    for sign in "\t\n\x0b\x0c\r":
        lower = lower.replace(sign, " ")
    return [word for word in lower.split(" ") if word] + [None]


@pytest.mark.parametrize("known_words, count_limit", [(1 << 16, 400_000), (1030, 50)])
def test_counts_equal_plain_ones_and_learning_pays(spark, monkeypatch, known_words, count_limit):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", known_words)
    monkeypatch.setattr(language_model, "COUNTED_WORDS", count_limit)
    monkeypatch.setattr(language_model, "BATCH_TOKENS", 5_000)
    texts = made_up_texts(900)
    docs = documents(spark, texts).unionByName(documents(spark, texts).where("doc_id = 9"))
    counts = Counter(token for number, text in [*enumerate(texts), (9, texts[9])] if number % 5 for token in tokens_of(text))
    total = sum(counts.values())
    got = language_model.log_likelihoods(docs, F.expr(TRAINING), Scratch(spark, "test")).collect()
    assert len(got) == len(texts) + 1
    gains = []
    for row in got:
        tokens = tokens_of(texts[row["doc_id"]])
        base = sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(counts[token] > 0 for token in tokens), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
        if row["doc_id"] % 5 == 0:
            gains.append(row["score"] - row["base_score"])
    assert sum(gains) > 0


def test_all_next_words_share_one_probability(spark):
    texts = made_up_texts(300)
    counts = language_model.word_counts(documents(spark, texts)).cache()
    vocabulary = language_model.learn_vocabulary(counts)
    network = Network.initial(language_model.FREQUENT_WORDS + language_model.ENDING_CLASSES, language_model.UNITS, vocabulary.class_bias, vocabulary.slot_bias, 1)
    network = gated_network.train(network, [vocabulary.encode(language_model.words_of(text)) for text in texts], vocabulary.coding, 0.01)
    known = [np.array([code], np.int32) for code in range(len(vocabulary.codes))]
    shares = np.exp(gated_network.score_texts(network, known, vocabulary.coding)) * 10 ** vocabulary.within[: len(known)]
    unseen = [np.array([len(known) + number], np.int32) for number in range(language_model.ENDING_CLASSES)]
    rest = np.exp(gated_network.score_texts(network, unseen, vocabulary.coding)) / vocabulary.masses
    assert 0.99 < shares.sum() + rest.sum() < 1.0001


def test_no_token_is_predicted_among_all_outputs_at_once(spark):
    vocabulary = language_model.learn_vocabulary(language_model.word_counts(documents(spark, made_up_texts(50))))
    outputs = len(vocabulary.class_bias) + vocabulary.slot_bias.shape[1]
    assert (vocabulary.coding[:, 2] >= 0).all() and outputs < 100
    places = vocabulary.coding[-language_model.ENDING_CLASSES :, 1:]
    assert len(np.unique(places, axis=0)) == language_model.ENDING_CLASSES


def test_words_to_be_joined_come_once_for_each_text(spark, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", 3)
    docs = documents(spark, ["Rare a rare a\x0brare b", None, " a\tb  rare", "a a a a b b b"])
    vocabulary = language_model.learn_vocabulary(language_model.word_counts(docs.where("doc_id = 3")))
    network = Network.initial(language_model.FREQUENT_WORDS + language_model.ENDING_CLASSES, 4, vocabulary.class_bias, vocabulary.slot_bias, 1)
    rows = language_model.score_tokens(docs, vocabulary, network).orderBy("doc_id").collect()
    assert [(row["n_tokens"], row["n_known"], [bytes(word) for word in row["words"]], row["here"]) for row in rows] == [
        (7, 4, [b"rare"], [3]),
        (1, 1, [], []),
        (4, 3, [b"rare"], [1]),
        (8, 8, [], []),
    ]


def small_network(rng):
    coding = np.array([[code, code % 3, code % 4 if code % 3 < 2 else -1] for code in range(9)], np.int32)
    network = Network.initial(9, 5, rng.standard_normal(3), rng.standard_normal((2, gated_network.SLOTS)), 2)
    network.class_weights += rng.standard_normal(network.class_weights.shape)
    network.slot_weights += rng.standard_normal(network.slot_weights.shape)
    return network, coding


def test_scores_equal_a_plain_network_over_the_whole_text():
    rng = np.random.default_rng(3)
    network, coding = small_network(rng)
    texts = [rng.integers(0, 9, size).astype(np.int32) for size in [1, 2, 31, 32, 33, 400, *rng.integers(1, 90, 40)]]
    sigmoid = lambda value: 1 / (1 + np.exp(-value))
    share = lambda logits, at: np.log(np.exp(logits)[at] / np.exp(logits).sum())
    for text, score in zip(texts, gated_network.score_texts(network, texts, coding)):
        state, expected = np.zeros(5), 0.0
        for code in text:
            symbol, group, slot = coding[code]
            expected += share(state @ network.class_weights + network.class_bias, group)
            if slot >= 0:
                expected += share(state @ network.slot_weights[group] + network.slot_bias[group], slot)
            given, own = np.split(network.symbols[symbol], 3), np.split(state @ network.recurrent, 3)
            update, reset = sigmoid(given[0] + own[0]), sigmoid(given[1] + own[1])
            state = (1 - update) * np.tanh(given[2] + reset * own[2]) + update * state
        assert score == pytest.approx(expected, rel=1e-4)


def test_gradients_equal_differences_of_the_loss():
    rng = np.random.default_rng(4)
    network, coding = small_network(rng)
    network = Network(*(weight.astype(np.float64) for weight in network.weights()))
    part, anew = rng.integers(0, 9, (6, 3)), rng.random((6, 3)) < 0.3
    loss = lambda: gated_network.gradients(network, np.full((3, 5), 0.3), part, anew, coding)[2]
    found = gated_network.gradients(network, np.full((3, 5), 0.3), part, anew, coding)[0]
    for weight, gradient in zip(network.weights(), found):
        for at in rng.choice(weight.size, 12):
            place = np.unravel_index(at, weight.shape)
            kept, step = weight[place], 1e-3
            weight[place] = kept + step
            higher = loss()
            weight[place] = kept - step
            slope = (higher - loss()) / (2 * step)
            weight[place] = kept
            assert gradient[place] == pytest.approx(slope, abs=2e-4)


def test_training_counts_the_last_steps_of_every_lane():
    network, coding = small_network(np.random.default_rng(3))
    texts = [np.array([0] * 33 + [8] * 7, np.int32), np.full(39, 1, np.int32), np.full(38, 2, np.int32)]
    learned = gated_network.train(network, texts, coding, 0.01)
    assert set(np.flatnonzero((learned.symbols != network.symbols).any(axis=1))) == {0, 1, 2, 8}


def test_very_long_texts_are_learned_from_to_their_end(spark):
    docs = documents(spark, ["so it goes " * 56_000 + "until the very last word"])
    vocabulary = language_model.learn_vocabulary(language_model.word_counts(docs))
    symbols = language_model.FREQUENT_WORDS + language_model.ENDING_CLASSES
    start = Network.initial(symbols, language_model.UNITS, vocabulary.class_bias, vocabulary.slot_bias, language_model.SEED)
    learned = language_model.learn_network(docs, vocabulary)
    changed = (learned.symbols != start.symbols).any(axis=1)
    assert all(changed[vocabulary.codes[word]] for word in b"so it goes until the very last word".split())


def test_without_training_documents_every_word_is_unknown(spark):
    docs = documents(spark, [None, "some words"])
    rows = language_model.log_likelihoods(docs, F.lit(False), Scratch(spark, "test")).orderBy("doc_id").collect()
    assert [(row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) for row in rows] == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]
    assert all(math.isfinite(row["score"]) for row in rows)
    assert language_model.log_likelihoods(docs.where(F.lit(False)), F.expr(TRAINING), Scratch(spark, "test")).count() == 0
