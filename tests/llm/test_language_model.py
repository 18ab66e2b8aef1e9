"""Test HMM forward-backward against state path enumeration, and the unigram baseline against token counts."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import TEXT_SCHEMA, lowercase_ascii, generate_prose, extract_words
from tests.support import frame, collect_rows
from trackmill.llm import language_model
from trackmill.llm.arrays import Ragged, lengths_to_offsets
from trackmill.llm.hmm import HiddenMarkovModel
from trackmill.llm.language_model import score_with_language_model
from trackmill.llm.queries import language_model_scores


def make_random_model():
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def test_likelihoods_and_expected_counts_match_brute_force():
    model = make_random_model()
    sequences = [[1, 2], [0], [3, 3, 1, 0, 2], [], [2, 0]]
    log_likelihoods = []
    counts = np.zeros((1 + 3 + 4, 3))
    params = np.vstack([model.initial, model.transitions, model.emissions])
    for symbols in sequences:
        paths = list(itertools.product(range(3), repeat=len(symbols)))
        param_indices = [
            [*zip([0, *np.add(path, 1)], path), *zip(np.add(symbols, 4), path)]
            for path in paths
        ]
        path_probs = [
            math.prod(params[index] for index in indices) for indices in param_indices
        ]
        log_likelihoods.append(math.log10(sum(path_probs)))
        for indices, prob in zip(param_indices, path_probs):
            for index in indices:
                counts[index] += prob / sum(path_probs)
    packed = Ragged(
        np.concatenate(sequences).astype(int),
        lengths_to_offsets(list(map(len, sequences))),
    )
    assert model.log10_likelihoods(packed) == pytest.approx(log_likelihoods)
    assert model.expected_counts(packed) == pytest.approx(counts)


@pytest.mark.parametrize("max_listed", [30, language_model.MAX_LISTED_WORDS])
def test_baseline_matches_unigram_counts_regardless_of_vocabulary_limit(
    corpus, monkeypatch, max_listed
):
    monkeypatch.setattr(language_model, "MAX_LISTED_WORDS", max_listed)
    tokens = {
        doc["doc_id"]: [*extract_words(lowercase_ascii(doc["text"])), None]
        for doc in corpus["documents"]
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + len(counts) + 1
    for row in corpus.run(language_model_scores):
        doc_tokens = tokens.pop(row["doc_id"])
        assert -math.inf < row.pop("score") < 0
        assert row == {
            "doc_id": row["doc_id"],
            "held_out": row["doc_id"] in held_out,
            "n_tokens": len(doc_tokens),
            "n_known": sum(token in counts for token in doc_tokens),
            "train_tokens": counts.total(),
            "base_score": pytest.approx(
                sum(
                    math.log10((counts[token] + 1) / smoothed_total)
                    for token in doc_tokens
                ),
                rel=1e-11,
            ),
        }
    assert not tokens


def test_model_outperforms_baseline_on_held_out_text(sample):
    held_out = [row for row in sample.run(language_model_scores) if row["held_out"]]
    gain = sum(row["score"] - row["base_score"] for row in held_out) / sum(
        row["n_tokens"] for row in held_out
    )
    assert gain > 0.2


def test_frequent_language_switching_lowers_score(spark):
    languages = ["ta ne ri", "ul om ik"]
    words_a, words_b = (
        generate_prose(99, 30, syllables).split() for syllables in languages
    )
    eval_rows = [
        (-1, " ".join(words_a + words_b)),
        (-2, " ".join(itertools.chain(*zip(words_a, words_b)))),
    ]
    docs_df = frame(
        spark,
        [(i, generate_prose(i, 150, languages[i % 2])) for i in range(80)] + eval_rows,
        TEXT_SCHEMA,
    )
    scored = {
        row["doc_id"]: row
        for row in collect_rows(
            score_with_language_model(docs_df, F.col("doc_id") >= 0)
        )
    }
    assert scored[-1]["base_score"] == pytest.approx(scored[-2]["base_score"])
    assert scored[-1]["score"] > scored[-2]["score"] + 5


@pytest.mark.parametrize("max_listed", [30, language_model.MAX_LISTED_WORDS])
def test_rare_words_carry_language_signal_but_unseen_words_do_not(
    spark, monkeypatch, max_listed
):
    monkeypatch.setattr(language_model, "MAX_LISTED_WORDS", max_listed)
    texts = [generate_prose(i, 150, ["ta ne ri", "ul om ik"][i % 2]) for i in range(80)]
    words_a, words_b = (
        [word for word, _ in Counter(" ".join(texts[i::2]).split()).most_common()[-30:]]
        for i in (0, 1)
    )
    eval_texts = [
        " ".join(words_a + words_b),
        " ".join(itertools.chain(*zip(words_a, words_b))),
        "ta taxxta ne",
        "ta ?? ne",
    ]
    docs_df = frame(
        spark, list(enumerate(eval_texts + texts, -len(eval_texts))), TEXT_SCHEMA
    )
    scored_df = score_with_language_model(
        docs_df, F.col("doc_id") >= 0, n_symbols=16
    ).filter("doc_id < 0")
    grouped_score, interleaved_score, similar_oov_score, dissimilar_oov_score = (
        row.score for row in sorted(scored_df.collect())
    )
    assert grouped_score > interleaved_score + 5
    assert similar_oov_score == pytest.approx(dissimilar_oov_score)


def test_token_probabilities_sum_to_one(spark):
    train_rows = [(None, "a a a b b c d e"), (None, "a a a b b c d e"), (None, "f")]
    eval_rows = list(enumerate(["", *"abcdef", "unseen"]))
    docs_df = frame(spark, train_rows + eval_rows, TEXT_SCHEMA).selectExpr(
        "*", "0 AS is_training"
    )
    scored = collect_rows(
        score_with_language_model(
            docs_df, F.isnull("doc_id"), n_states=1, n_symbols=4, n_iterations=1
        )
    )
    assert len(scored) == len(train_rows + eval_rows)
    probs = {
        row["doc_id"]: 10 ** row["score"] for row in scored if row["doc_id"] is not None
    }
    eos_prob = probs.pop(0)
    assert eos_prob + sum(probs.values()) / eos_prob == pytest.approx(1)


def test_empty_training_set_yields_no_known_tokens(spark, empty_corpus):
    assert empty_corpus.run(language_model_scores) == []
    (row,) = collect_rows(
        score_with_language_model(
            frame(spark, [(1, "a b")], TEXT_SCHEMA), F.lit(False), n_iterations=1
        )
    )
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (
        0,
        0,
        0,
    ) and row["score"] < 0
