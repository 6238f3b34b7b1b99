"""Heuristic quality rules that vote on a text or abstain, weighted by their estimated accuracy.

Requiring a text to pass every rule compounds the rules' errors. With weighted voting, many positive
votes outweigh a single negative one, and a rule that often disagrees with the rest gets a low weight.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovecast.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from grovecast.llm.quality_signals import quality_signals
from grovecast.sources.tables import create_small_dataframe
from grovecast.storage import store


@dataclass(frozen=True)
class Rule:
    """A labelling function based on ``measure``, a SQL expression over the quality signals.

    Votes good within the ``usual`` range and bad outside the ``tolerated`` range, and abstains in
    between. Both ranges are inclusive. It also abstains on texts with fewer than ``min_words``
    words, where ratios are unreliable.
    """

    name: str
    measure: str
    usual: tuple[float, float]
    tolerated: tuple[float, float]
    min_words: int

    def vote(self) -> Column:
        """Return the rule's vote on a row with the columns of ``quality_signals``."""
        value = F.expr(self.measure)
        return (
            F.when(F.col("n_words") < self.min_words, ABSTAIN)
            .when(value.between(*self.usual), GOOD)
            .when(value.between(*self.tolerated), ABSTAIN)
            .otherwise(BAD)
        )


# Intended for prose with space-delimited words. No rule depends on a language's vocabulary.
RULES = (
    Rule("symbols", "n_symbols / n_words", (0, 0.05), (0, 0.1), 2),
    Rule("marks", "n_marked_words / n_words", (0, 0.05), (0, 0.2), 2),
    Rule("capitals", "n_capital_words / n_words", (0, 0.15), (0, 0.4), 4),
    Rule("letters", "n_letter_words / n_words", (0.85, 1), (0.7, 1), 10),
    Rule("plain_words", "n_plain_words / n_words", (0.8, 1), (0.6, 1), 10),
    Rule("word_length", "word_chars / n_words", (3, 10), (2, 15), 1),
    Rule("stutter", "n_stutters / n_words", (0, 0.05), (0, 0.25), 5),
    Rule("sentences", "n_sentence_ends / n_words", (0.02, 0.3), (0.005, 0.6), 20),
    Rule("line_ends", "n_ended_lines / n_lines", (0.8, 1), (0.3, 1), 20),
    Rule("top_word", "n_top_word / n_words", (0, 0.12), (0, 0.25), 20),
    Rule(
        "variety",
        "log(n_words, n_distinct_words)",
        (0.85, math.inf),
        (0.75, math.inf),
        20,
    ),
    Rule("repeats", "n_repeat_words / n_words", (0, 0.1), (0, 0.5), 50),
    Rule("repeated_lines", "n_dup_lines / n_lines", (0, 0.2), (0, 0.4), 20),
)


def evaluate_rule_votes(rules: Sequence[Rule]) -> Column:
    """Return the rules' votes, in order, on a row with the columns of ``quality_signals``."""
    return F.array(*[rule.vote() for rule in rules]).cast("array<tinyint>")


def with_signals(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and one column per quality signal."""
    return docs.select(*keep_cols, quality_signals().alias("signals")).select(
        *keep_cols, "signals.*"
    )


def quality_posterior(model: LabelModel, rules: Sequence[Rule]) -> Column:
    """Return the probability of good quality given the signals, or 0 if the text has no words."""
    return F.when(
        F.col("n_words") > 0, model.posterior(evaluate_rule_votes(rules))
    ).otherwise(0.0)


def classify_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the signals, failed rules (``objections``), ``quality`` and ``kept``.

    ``quality`` is the posterior probability that a text is good, using rule accuracies estimated
    from all input documents. A document is kept if its quality is at least ``threshold``. Every
    input row produces one output row, and duplicates are counted each time. A null, empty or blank
    text has quality 0; if all rules abstain, quality is the corpus's fraction of good texts. Texts
    are read once, without truncation.
    """
    signals_df = store(with_signals(docs, "doc_id"), "quality-signals")
    model = LabelModel.fit(signals_df, evaluate_rule_votes(rules), len(rules))
    failed_rules = F.array_compact(
        F.array(*[F.when(r.vote() == BAD, r.name) for r in rules])
    )
    scored_df = signals_df.withColumns(
        {"objections": failed_rules, "quality": quality_posterior(model, rules)}
    )
    return scored_df.withColumn("kept", F.col("quality") >= threshold)


def estimate_rule_accuracies(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return each ``rule`` with its estimated accuracy on good and on bad documents."""
    model = LabelModel.fit(with_signals(docs), evaluate_rule_votes(rules), len(rules))
    accuracies = model.accuracy_on_good.tolist(), model.accuracy_on_bad.tolist()
    return create_small_dataframe(
        docs.sparkSession,
        zip([rule.name for rule in rules], *accuracies),
        "rule string, accuracy_on_good double, accuracy_on_bad double",
    )
