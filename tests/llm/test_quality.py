"""Test quality metrics against a pure-Python reference, and policies on synthetic low-quality text."""

from collections import Counter
from random import Random

from hirescope.llm import quality
from hirescope.llm.quality import (
    BASE_POLICY,
    STANDARD_POLICY,
    STRICT_POLICY,
    build_rule_mask,
)
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)

CLEAN_TEXT = generate_text(1, 120)
CLEAN_LINES = CLEAN_TEXT.split("\n")
# Each text is constructed to fail only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": " ".join(CLEAN_LINES * 2),
    "symbols": CLEAN_TEXT.replace(" ", "# ", 13),
    "repeated_lines": CLEAN_TEXT
    + "".join(f"\nrefrain\nverse{n}" * (1 + (n == 0)) for n in range(12)),
    "odd_word_length": CLEAN_TEXT.replace(" ", "lengthened "),
    "few_words_with_letters": CLEAN_TEXT + "".join(f" {n}" for n in range(1000, 1040)),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_list": "\n".join(f" • {line}" for line in CLEAN_LINES),
    "teasers": CLEAN_TEXT.replace("\n", "... \n", 2).replace("n\n", "n…\n") + "...",
    "broken_encoding": CLEAN_TEXT.replace("é", "�"),
    "too_long": generate_text(2, 100_001),
}


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = Random(3)
    fragments = [
        "a",
        "b",
        "A",
        "😀",
        "#",
        "<>",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        " ",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(300)]
    rows += [
        *make_edge_case_rows(),
        (400, "a a a a"),
        (401, "a b c x a b c"),
        (402, "a b"),
    ]
    ledger_df = quality.build_ledger(make_documents_df(spark, rows))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = collect_row_counts(ledger_df, *columns)
    assert actual == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert {(400, 4, 4, 0, 0, 4), (401, 7, 7, 0, 0, 6), (9001, 0, 0, 0, 0, 0)} <= set(
        actual
    )


def test_policies_and_ablations_need_only_the_stored_ledger(spark, tmp_path):
    two_minor_failures_text = LOW_QUALITY_TEXTS["bullet_list"].replace("\n", "…\n")
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        CLEAN_TEXT,
        generate_text(1, 50),
        two_minor_failures_text,
    ]
    quality.build_ledger(make_documents_df(spark, enumerate(texts))).write.parquet(
        str(tmp_path / "ledger")
    )
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    expected_masks = [
        *(build_rule_mask([name]) for name in LOW_QUALITY_TEXTS),
        0,
        0,
        build_rule_mask(["bullet_list", "teasers"]),
    ]
    assert sorted(collect_row_counts(ledger_df, "doc_id", "failure_bits")) == list(
        enumerate(expected_masks)
    )

    def get_accepted_ids(policy):
        return {
            n
            for (n,) in collect_row_counts(
                quality.apply_policy(ledger_df, policy).filter("kept"), "doc_id"
            )
        }

    assert get_accepted_ids(BASE_POLICY) == set(range(2, 14))
    assert get_accepted_ids(STRICT_POLICY) == {11, 12}
    assert get_accepted_ids(STANDARD_POLICY) == {3, 4, 7, 8, 10, 11, 12}
    ablations = {
        (row.policy_version, row.rule): row
        for row in quality.compute_rule_ablations(ledger_df).collect()
    }
    assert ablations[3, "too_short"][2:] == (7, 1, 1, 49, 1)
    assert ablations[3, "teasers"][2:] == (7, 2, 1, 130, build_rule_mask(["teasers"]))
    assert ablations[1, "shouting"].regained_docs == 0


def test_filter_preserves_accepted_rows_and_computes_metrics_once_in_jvm(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    accepted_df = quality.drop_rejected(docs_df)
    assert collect_row_counts(accepted_df) == {
        row: n
        for row, n in collect_row_counts(docs_df).items()
        if len(split_words(row[1])) >= 50
    }
    plan = accepted_df._jdf.queryExecution().optimizedPlan().toJSON()
    assert plan.count("expressions.SortArray") == 1
    assert "Python" not in plan


def test_handles_empty_input(spark):
    assert quality.compute_rule_ablations(
        quality.build_ledger(make_documents_df(spark, []))
    ).isEmpty()
