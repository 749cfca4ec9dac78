"""Quality rules as a ledger of failure bits, in built-in functions only.

Texts are measured once. The ledger keeps the measurements and one bit per failed rule, and a
policy is just masks over those bits. Policies can so be changed, compared and taken apart without
reading a text again.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.documents import (
    WHITESPACE,
    alias_passthrough_columns,
    document_id,
    document_text,
    restore_passthrough_columns,
)


@dataclass(frozen=True)
class Rule:
    """A condition on the measurements. Stored ledgers rely on a bit never changing its meaning."""

    bit: int
    name: str
    fails_when: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "odd_word_length", "word_chars < 3 * n_words or word_chars > 10 * n_words"),
    Rule(5, "few_words_with_letters", "100 * n_letter_words < 80 * n_words"),
    Rule(6, "shouting", "100 * n_capitals > 50 * word_chars"),
    Rule(7, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(8, "teasers", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(9, "broken_encoding", "100 * n_replacements > word_chars"),
    Rule(10, "too_long", "n_words > 100000"),
)


def build_rule_mask(names: Iterable[str]) -> int:
    """The bits of the named rules."""
    bits = {rule.name: rule.bit for rule in RULES}
    return sum({1 << bits[name] for name in names})


@dataclass(frozen=True)
class Policy:
    """Keeps a document that fails no `fatal` rule and at most `tolerance` of the `minor` ones."""

    version: int
    fatal: int
    minor: int = 0
    tolerance: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """The verdict on a document's failure bits."""
        minor_failures = F.bit_count(failure_bits.bitwiseAND(self.minor))
        return (failure_bits.bitwiseAND(self.fatal) == 0) & (
            minor_failures <= self.tolerance
        )

    def without(self, mask: int) -> "Policy":
        """The same policy, blind to some rules."""
        return replace(self, fatal=self.fatal & ~mask, minor=self.minor & ~mask)


BASE_POLICY = Policy(1, fatal=build_rule_mask(["too_short", "repeated_phrases"]))
STRICT_POLICY = Policy(2, fatal=build_rule_mask(rule.name for rule in RULES))
# Sound prose trips a single minor rule now and then, with a refrain, a list or long compounds.
STANDARD_POLICY = Policy(
    3,
    fatal=BASE_POLICY.fatal
    | build_rule_mask(
        ["symbols", "few_words_with_letters", "shouting", "broken_encoding"]
    ),
    minor=build_rule_mask(
        ["repeated_lines", "odd_word_length", "bullet_list", "teasers", "too_long"]
    ),
    tolerance=1,
)
POLICIES = (BASE_POLICY, STRICT_POLICY, STANDARD_POLICY)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Per row: `doc_id`, the measurements of its whole text and its `failure_bits`.

    There is no shuffle. A null or empty text measures 0 throughout and fails only `too_short`.
    Repeated rows and null ids each get their own row, no rows give none, and other columns are
    ignored. Store the result to judge it more than once.
    """
    return _with_quality_metrics(docs, document_id())


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """The ledger with the verdict `kept` and the `policy_version` that gave it."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(F.col("failure_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def drop_rejected(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """The rows that the policy keeps, unchanged and repeats included. No text is shuffled."""
    judged = apply_policy(
        _with_quality_metrics(docs, *alias_passthrough_columns(docs)), policy
    )
    return judged.filter("kept").select(restore_passthrough_columns(docs))


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Per policy and rule: how many documents fail it, and what dropping the rule would regain.

    The ledger is first reduced to one row per combination of bits. An empty one gives no rows.
    """
    bits = F.col("failure_bits")
    cases = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name).alias("rule"),
            (bits.bitwiseAND(1 << rule.bit) != 0).alias("failed"),
            policy.keeps(bits).alias("kept"),
            (policy.without(1 << rule.bit).keeps(bits) & ~policy.keeps(bits)).alias(
                "regained"
            ),
        )
        for policy in policies
        for rule in RULES
    ]

    def total(amount: str, where: str) -> Column:
        return F.sum(F.when(F.col(where), F.col(amount)).otherwise(0))

    return (
        ledger.groupBy("failure_bits")
        .agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"))
        .select("*", F.inline(F.array(*cases)))
        .groupBy("policy_version", "rule")
        .agg(
            total("docs", "kept").alias("kept_docs"),
            total("docs", "failed").alias("failed_docs"),
            total("docs", "regained").alias("regained_docs"),
            total("words", "regained").alias("regained_words"),
            F.bit_and(F.when(F.col("failed"), bits)).alias("always_fails_with"),
        )
    )


def _with_quality_metrics(docs: DataFrame, *columns: Column) -> DataFrame:
    # No filter is pushed through a generator, so later steps cannot cause a second measuring.
    measurements = F.inline(
        F.transform(F.array(document_text()), _compute_text_metrics)
    )
    measured = docs.select(*columns, measurements)
    failures = (
        F.shiftleft(F.expr(rule.fails_when).cast("bigint"), rule.bit) for rule in RULES
    )
    return measured.withColumn(
        "failure_bits", reduce(lambda a, b: a.bitwiseOR(b), failures)
    )


def _compute_text_metrics(text: Column) -> Column:
    def matching(items: Column, pattern: str) -> Column:
        return F.size(F.filter(items, lambda item: item.rlike(pattern)))

    def measure(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_trigrams(words),
            "n_lines": F.size(lines),
            "n_letter_words": matching(words, r"\p{L}"),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_bullet_lines": matching(lines, r"\A\s*+[-*•‣◦]\s"),
            "n_ellipsis_lines": matching(lines, r"[.…](?<=\.\.\.|…)\s*+\z"),
            "n_replacements": F.size(F.split(text, "�")) - 1,
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in values.items())
        )

    spaced = text
    for blank in WHITESPACE.replace(" ", ""):
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    all_words = F.array_remove(F.split(spaced, " "), "")
    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(worded_lines, lambda lines: measure(words, lines)),
    )


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """How many words lie in a window of three that occurs twice or more.

    Sorting puts equal windows side by side, so the cost is n log n even for huge texts.
    """

    def window(third: Column, at: Column) -> Column:
        phrase = F.concat_ws(" ", F.get(words, at), F.get(words, at + 1), third)
        return F.struct(phrase.alias("phrase"), at.alias("at"))

    def repeated(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda own, place: (own["phrase"] == F.get(ordered, place - 1)["phrase"])
            | (own["phrase"] == F.get(ordered, place + 1)["phrase"]),
        )

    windows = F.sort_array(F.transform(F.slice(words, 3, F.size(words)), window))
    covered = F.transform(
        _evaluate_once(windows, repeated)["at"], lambda at: F.array(at, at + 1, at + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Name a value for `use`, so that it is worked out once however often it is mentioned."""
    return F.transform(F.array(value), use)[0]
