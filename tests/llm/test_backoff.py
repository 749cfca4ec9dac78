"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
from collections import Counter
from random import Random

import pytest

from hirescope.llm.backoff import (
    NgramModel,
    PartitionSettings,
    score,
    score_leave_one_out,
    train,
)
from tests.llm.corpus import (
    make_documents_df,
    id_order,
    make_edge_case_rows,
    split_words,
)

SMALL_SHARD_SIZING = PartitionSettings(block_bytes=900, grams_per_shard=5000, waves=2)


def count_ngrams(text, order):
    words = split_words((text or "").lower())
    spans = ((i, i + n) for n in range(1, order + 1) for i in range(len(words) - n + 1))
    return Counter(tuple(words[start:end]) for start, end in spans) + Counter(
        {(): len(words)}
    )


def log_score(text, get_count, order):
    def backoff_score(ngram):
        if not ngram:
            return 1 / max(get_count(()), 1)
        return (
            get_count(ngram) / get_count(ngram[:-1])
            if get_count(ngram)
            else 0.4 * backoff_score(ngram[1:])
        )

    words = tuple(split_words((text or "").lower()))
    return sum(
        math.log(backoff_score(words[max(n + 1 - order, 0) : n + 1]))
        for n in range(len(words))
    )


def generate_random_text(seed):
    rng = Random(seed)
    vocabulary = ["a", "A", "b", "c", "d", "e", "f", f"only{seed}", f"rare{seed // 2}"]
    return " ".join(rng.choices(vocabulary, k=rng.randint(0, 40)))


def assert_scores(actual, expected):
    actual = sorted((id_order(row.doc_id), row.log_score) for row in actual.collect())
    expected = sorted((id_order(doc_id), value) for doc_id, value in expected)
    assert [doc_id for doc_id, _ in actual] == [doc_id for doc_id, _ in expected]
    assert [value for _, value in actual] == pytest.approx(
        [v for _, v in expected], rel=1e-9
    )


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_reference(spark, order):
    rows = [*make_edge_case_rows(), *((n, generate_random_text(n)) for n in range(60))]
    corpus_counts = Counter()
    for _, text in rows:
        corpus_counts.update(count_ngrams(text, order))

    def reference_score(text):
        doc_counts = count_ngrams(text, order)
        return log_score(
            text, lambda ngram: corpus_counts[ngram] - doc_counts[ngram], order
        )

    scores_df = score_leave_one_out(
        make_documents_df(spark, rows), order=order, sizing=SMALL_SHARD_SIZING
    )
    assert_scores(scores_df, [(doc_id, reference_score(text)) for doc_id, text in rows])


def test_reloaded_model_matches_hand_computed_scores(spark, tmp_path):
    corpus_df = make_documents_df(
        spark, [(1, "the cat sat"), (2, "the cat ran"), (3, "a dog sat")]
    )
    train(corpus_df, sizing=SMALL_SHARD_SIZING).save(str(tmp_path / "model"))
    model = NgramModel.load(spark, str(tmp_path / "model"))
    docs_df = make_documents_df(
        spark, [(1, "The cat sat"), (2, "a cat sat"), (3, "the yak"), (4, None)]
    )
    actual = sorted(score(docs_df, model, sizing=SMALL_SHARD_SIZING).collect())

    expected_scores = [
        2 / 9 * 1 * 1 / 2,
        1 / 9 * (0.4 * 2 / 9) * (0.4 / 2),
        2 / 9 * (0.4**2 / 9),
        1,
    ]
    assert [math.exp(row.log_score) for row in actual] == pytest.approx(expected_scores)
    assert [(row.n_backed_off, row.n_unknown) for row in actual] == [
        (0, 0),
        (2, 0),
        (1, 1),
        (0, 0),
    ]
    assert (actual[0].perplexity, actual[3].perplexity) == (
        pytest.approx(9 ** (1 / 3)),
        None,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_or_blank_corpus(spark, rows):
    scores_df = score_leave_one_out(
        make_documents_df(spark, rows), sizing=PartitionSettings(waves=1)
    )
    assert_scores(scores_df, [(doc_id, 0) for doc_id, _ in rows])
