"""Tests for text quality metrics against brute force, and for rule ordering and short-circuiting."""

import re
from collections import Counter

from pyspark.sql import functions as F

from freshet.llm.quality_rules import (
    RULES,
    Rule,
    any_rejects,
    evaluate_quality_rules,
    apply_quality_rules,
    order_rules,
    plan_cascade,
)
from tests.llm.documents import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_tuples

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORDS = generate_text(1, 100).split()
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:19]),
    "repeated_passages": " ".join(WORDS + WORDS[:18]),
    "symbols": "$$ ".join(WORDS),
    "repeated_lines": "\n".join(word for n in range(2, 9) for word in WORDS[:40:n] * 2),
    "echoed_words": " ".join(f"{word} {word}" for word in WORDS),
    "capitals": " ".join(WORDS).upper(),
    "few_letters": " ".join(map(str, range(1000, 1100))),
    "word_length": " ".join(word * 5 for word in WORDS),
}


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        "x " * 8,
        "x " * 9,
        "a\n\n \n \na\r\na\nb<>",
        "y " * 20_000,
    ]
    rows = EDGE_CASE_DOCUMENTS + list(enumerate(texts))
    actual_df = evaluate_quality_rules(
        create_documents_df(spark, rows), METRIC_COLUMNS
    ).drop("kept")
    assert_same_rows(
        actual_df,
        [(doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows],
    )


def test_filters_low_quality_rows_without_shuffle_or_python_udf(spark):
    clean_rows = [
        (1, " ".join(WORDS[:20])),
        (None, generate_text(2, 300)),
        *[(3, generate_text(3, 50))] * 2,
    ]
    docs_df = create_documents_df(
        spark,
        [*clean_rows, (4, None), (5, ""), *enumerate(LOW_QUALITY_TEXTS.values(), 10)],
    )
    filtered_df = apply_quality_rules(docs_df)
    assert_same_rows(filtered_df, with_conflicting_columns(clean_rows))
    plan = get_executed_plan(filtered_df)
    assert (
        plan.count("Exchange") == get_executed_plan(docs_df).count("Exchange")
        and "Python" not in plan
    )


def test_each_rule_rejects_its_low_quality_example(spark):
    metric_names = (
        "n_lines",
        "n_echoed_words",
        "n_capital_runs",
        "n_lettered_words",
        *METRIC_COLUMNS,
    )
    metrics_df = evaluate_quality_rules(
        create_documents_df(spark, enumerate(LOW_QUALITY_TEXTS.values())), metric_names
    ).orderBy("doc_id")
    rejections = collect_tuples(
        metrics_df.select(*[rule.rejects(F.col) for rule in RULES])
    )
    assert [rule.name for rule in RULES] == list(LOW_QUALITY_TEXTS)
    assert all(row[i] for i, row in enumerate(rejections))


def test_orders_rules_by_rejections_per_cost_on_remaining_rows():
    rules = [Rule(name, None) for name in ("costly", "idle", "cheap", "echo", "idler")]
    costs = [100, 5, 1, 2, 3]
    outcome_counts = {(1, 0, 1, 1, 0): 40, (1, 0, 0, 0, 0): 20, (0, 0, 0, 0, 0): 40}
    steps = order_rules(
        rules,
        [
            (outcome, n, [n * cost for cost in costs])
            for outcome, n in outcome_counts.items()
        ],
    )
    assert [step.rule.name for step in steps] == [
        "cheap",
        "costly",
        "echo",
        "idler",
        "idle",
    ]
    assert (steps[1].rejection_rate, steps[1].nanoseconds) == (20 / 60, 100)


def test_orders_rules_with_equal_rejection_rates_by_measured_cost(spark):
    slow_rule = Rule("slow", lambda metric: metric("n_repeat_words") > 0)
    quick_rule = Rule("quick", lambda metric: metric("n_words") > 0)
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 3000) * 2) for n in range(20)]
    )
    first, second = plan_cascade(docs_df, [slow_rule, quick_rule])
    assert (first.rule, first.rejection_rate) == (quick_rule, 1)
    assert second.nanoseconds > first.nanoseconds


def test_rejection_short_circuits_later_rules(spark):
    rules = [
        Rule("all", lambda metric: metric("id") >= 0),
        Rule("trap", lambda metric: 1 / metric("id") > 0),
    ]
    assert collect_tuples(spark.range(1).select(any_rejects(rules, F.col))) == [(True,)]
