"""Rule-based quality filtering as a short-circuit cascade, using only built-in Spark functions.

A document is rejected if any rule rejects it, so rule order affects the cost but never the result.
The cascade profiles every rule on a sample and runs those with the most rejections per second
first. The filter is a single expression per row and needs no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.corpus import doc_id, text_or_empty
from freshet.llm.expressions import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 8
SAMPLE_ROWS = 2_000

Measures = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    """A document rejection rule. ``rejects`` looks up the :data:`MEASURES` it needs by name."""

    name: str
    rejects: Callable[[Measures], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its rejection rate and cost on the sampled rows that reach it."""

    rule: Rule
    rejection_rate: float
    nanoseconds: float


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(items: Column) -> Column:
    """Count the elements that duplicate an earlier one."""
    return let(items, lambda array: F.size(array) - F.size(F.array_distinct(array)))


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by sliding windows (n-grams) that occur more than once.

    Sorting the windows is skipped when their hashes are all distinct, as they are in most texts.
    """
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)

    def get_window(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS))

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_window = F.get(windows, index - 1)
            next_window = F.get(windows, index + 1)
            return window["words"].isin(prev_window["words"], next_window["words"])

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(duplicate_starts, index - 1), F.lit(WINDOW_WORDS)
            )

        return F.aggregate(
            F.transform(duplicate_starts, count_new_words),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(get_window(start)))
    windows = F.transform(
        starts, lambda i: F.struct(get_window(i).alias("words"), i.alias("start"))
    )
    return F.when(
        (F.size(words) > WINDOW_WORDS) & (_count_duplicates(hashes) > 0),
        let(let(F.sort_array(windows), find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _count_consecutive_repeats(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, index: word == F.get(words, index - 1)))


def _make_match_counter(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, _: F.regexp_count(text, F.lit(pattern))


#: Counts available to rules and reports, as functions of a text and its words.
MEASURES: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda _, words: F.size(words),
    "word_chars": lambda _, words: F.length(F.concat_ws("", words)),
    "n_symbols": _make_match_counter(r"[#*$%&|<>]"),
    "n_lines": lambda text, _: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, _: _count_duplicates(_non_blank_lines(text)),
    "n_repeat_words": lambda _, words: _count_repeated_window_words(words),
    "n_echoed_words": lambda _, words: _count_consecutive_repeats(words),
    "n_capital_runs": _make_match_counter(r"\p{Lu}{2,}+"),
    "n_lettered_words": _make_match_counter(r"\p{L}[^\x20\x09-\x0D]*+"),
}

BASE_RULES = (
    Rule("too_short", lambda measure: measure("n_words") < 20),
    Rule(
        "repeated_passages",
        lambda measure: 100 * measure("n_repeat_words") > 30 * measure("n_words"),
    ),
)
RULES = (
    *BASE_RULES,
    Rule(
        "symbols", lambda measure: 100 * measure("n_symbols") > 10 * measure("n_words")
    ),
    Rule(
        "repeated_lines",
        lambda measure: 100 * measure("n_dup_lines") > 50 * measure("n_lines"),
    ),
    Rule(
        "echoed_words",
        lambda measure: 100 * measure("n_echoed_words") > 30 * measure("n_words"),
    ),
    Rule(
        "capitals",
        lambda measure: 100 * measure("n_capital_runs") > 40 * measure("n_words"),
    ),
    Rule(
        "few_letters",
        lambda measure: 100 * measure("n_lettered_words") < 60 * measure("n_words"),
    ),
    Rule(
        "word_length",
        lambda measure: ~F.try_divide(
            measure("word_chars"), measure("n_words")
        ).between(2, 15),
    ),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    known: Sequence[str] = (),
) -> list[CascadeStep]:
    """Order ``rules`` by rejections per unit cost, profiled on about ``sample_rows`` documents.

    Each step picks the best rule for the documents that pass the earlier ones, so redundant rules
    run later. Rules that reject none of the remaining documents come last, cheapest first.
    The ``known`` measures are precomputed and don't count towards a rule's cost.
    """

    def nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def time_rule(rule: Rule, measure: Measures) -> Column:
        rejects = _rejects(rule, measure).alias("rejects")
        return F.struct(nano_time().alias("began"), rejects, nano_time().alias("ended"))

    trials = F.col("trials")
    elapsed_ns = [
        F.sum(trials[i]["ended"] - trials[i]["began"]) for i in range(len(rules))
    ]
    outcomes = (
        docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
        .select(
            _with_measures(
                known,
                lambda measure: F.array(*[time_rule(rule, measure) for rule in rules]),
            )
        )
        .toDF("trials")
        .groupBy(trials["rejects"].alias("rejects"))
        .agg(F.count("*"), F.array(*elapsed_ns))
        .collect()
    )
    return order_rules(rules, outcomes)


def order_rules(
    rules: Sequence[Rule], outcomes: Sequence[tuple[Sequence[bool], int, Sequence[int]]]
) -> list[CascadeStep]:
    """Order rules greedily. Each outcome is (verdict per rule, document count, time per rule)."""

    def build_step(index: int, remaining: Sequence[tuple]) -> CascadeStep:
        timed_outcomes = remaining or outcomes
        n_docs = max(sum(count for _, count, _ in timed_outcomes), 1)
        n_rejected = sum(count for verdicts, count, _ in remaining if verdicts[index])
        elapsed_ns = sum(times[index] for _, _, times in timed_outcomes)
        return CascadeStep(
            rules[index], n_rejected / n_docs, max(elapsed_ns / n_docs, 1.0)
        )

    def get_priority(step: CascadeStep) -> tuple[float, float]:
        return step.rejection_rate / step.nanoseconds, -step.nanoseconds

    steps, pending_indices, remaining = [], list(range(len(rules))), outcomes
    while pending_indices:
        best = max(
            pending_indices,
            key=lambda index: get_priority(build_step(index, remaining)),
        )
        steps.append(build_step(best, remaining))
        pending_indices.remove(best)
        remaining = [outcome for outcome in remaining if not outcome[0][best]]
    return steps


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that pass all ``rules``, keeping every column. Requires at least one rule.

    Each row is evaluated on its full text alone, so duplicate rows get the same result and ids are
    ignored. Null text is treated as empty, so it is too short. A null rule result does not reject.
    """
    cascade = plan_cascade(docs, rules, sample_rows)
    return docs.where(
        _with_measures((), lambda measure: _passes_cascade(cascade, measure))
    )


def evaluate_quality_rules(
    docs: DataFrame,
    measure_names: Sequence[str],
    rules: Sequence[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, the :data:`MEASURES` in ``measure_names`` and a ``kept`` flag.

    ``kept`` matches :func:`apply_quality_rules`. All measures are 0 for null or empty text.
    """
    cascade = plan_cascade(docs, rules, sample_rows, known=measure_names)

    def build_result(measure: Measures) -> Column:
        measure_cols = [measure(name).alias(name) for name in measure_names]
        return F.array(
            F.struct(*measure_cols, _passes_cascade(cascade, measure).alias("kept"))
        )

    return docs.select(
        doc_id(), F.inline_outer(_with_measures(measure_names, build_result))
    )


def any_rejects(rules: Sequence[Rule], measure: Measures) -> Column:
    """Return whether any rule rejects, evaluating in order and stopping at the first rejection."""
    return reduce(or_, [_rejects(rule, measure) for rule in rules])


def _rejects(rule: Rule, measure: Measures) -> Column:
    return F.coalesce(rule.rejects(measure), F.lit(False))


def _passes_cascade(cascade: Sequence[CascadeStep], measure: Measures) -> Column:
    return ~any_rejects([step.rule for step in cascade], measure)


def _with_measures(known: Sequence[str], body: Callable[[Measures], Column]) -> Column:
    """Call ``body`` with a lookup function for the row's measures.

    The words and the ``known`` measures are computed once; other measures are computed on each use.
    """

    def with_words(text: Column, words: Column) -> Column:
        def compute(name: str) -> Column:
            return MEASURES[name](text, words).cast("long")

        def with_known(values: Column) -> Column:
            return body(
                lambda name: (
                    values[known.index(name)] if name in known else compute(name)
                )
            )

        return let(F.array(*map(compute, known)), with_known)

    def with_text(text: Column) -> Column:
        return let(
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            partial(with_words, text),
        )

    return let(text_or_empty(), with_text)
