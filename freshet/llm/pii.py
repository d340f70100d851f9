"""Detect and mask PII with weak supervision, using only built-in Spark functions.

A single pass counts the labelers' votes on all candidate spans in a corpus. These counts are used
to fit the labelers' reliabilities and a span classifier per PII kind. Applying the classifier is
one expression per row and needs no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.corpus import doc_id, text_or_empty
from freshet.llm.expressions import element_or_zero, let, prefix_scan
from freshet.llm.pii_labelers import PII_KINDS, SIGNALS, VOTES, find_candidate_spans
from freshet.llm.weak_supervision import fit_classifier, fit_label_model

THRESHOLD = 0.5


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic classifier with an intercept, signal weights and labeler reliabilities per kind."""

    weights: Mapping[str, list[float]]
    reliabilities: Mapping[str, Mapping[str, float]]

    def spans(self, text: Column, threshold: float = THRESHOLD) -> Column:
        """Return the PII spans in ``text``, ordered by start and then by kind.

        Each span is a struct of ``kind``, ``start``, ``end``, ``is_base`` and ``probability``. Base
        spans are always included, with probability 1. Other spans must meet ``threshold`` and are
        dropped if they are nested in an earlier span.
        """
        weights = F.lit([self.weights[kind.name] for kind in PII_KINDS])

        def score_span(span: Column) -> Column:
            features = F.shiftleft(span["signals"], 1) + 1
            terms = F.transform(
                weights[span["kind"]], lambda w, bit: w * F.getbit(features, bit)
            )
            log_odds = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
            is_base = F.lit([kind.base for kind in PII_KINDS])[span["kind"]]
            well_formed = F.getbit(span["signals"], F.lit(SIGNALS.index("well_formed")))
            probability = F.when(is_base, well_formed).otherwise(
                1 / (1 + F.exp(-log_odds))
            )
            return F.struct(
                F.lit([kind.name for kind in PII_KINDS])[span["kind"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
                is_base.alias("is_base"),
                probability.alias("probability"),
            )

        scored = F.transform(F.sort_array(find_candidate_spans(text)), score_span)
        accepted = F.filter(scored, lambda span: span["probability"] >= threshold)
        return let(accepted, _drop_nested_spans)


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train a span classifier from the labelers' votes on every candidate span in ``docs``.

    The collected counts have at most one row per kind and signal combination, regardless of corpus
    size. A kind with no candidates keeps its labelers' priors.
    """
    signal_counts = (
        docs.select(F.inline_outer(find_candidate_spans(text_or_empty())))
        .groupBy("kind", "signals")
        .count()
        .collect()
    )
    weights, reliabilities = {}, {}
    for kind_id, kind in enumerate(PII_KINDS):
        rows = sorted(
            (row["signals"], row["count"])
            for row in signal_counts
            if row["kind"] == kind_id
        )
        patterns, counts = np.array(rows, np.int64).reshape(-1, 2).T
        signals = patterns[:, None] >> np.arange(len(SIGNALS)) & 1
        model = fit_label_model(signals[:, : len(VOTES)], counts, kind.votes)
        weights[kind.name] = fit_classifier(signals, counts, model).tolist()
        reliabilities[kind.name] = dict(zip(VOTES, model.reliabilities.tolist()))
    return SpanClassifier(weights, reliabilities)


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id`` and all PII ``spans``; see :meth:`SpanClassifier.spans`.

    If no ``classifier`` is given, one is trained on ``docs``. Null and empty texts have no spans.
    Duplicate rows and rows with a null id each produce an output row.
    """
    spans = (classifier or train_span_classifier(docs)).spans(
        text_or_empty(), threshold
    )
    return docs.select(doc_id(), spans.alias("spans"))


def mask_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace each PII span with a tag such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans share the first span's tag. Texts with no spans, including nulls, are left
    unchanged. Otherwise behaves like :func:`find_personal_data`.
    """
    text = F.col("text")

    def replace_spans(spans: Column, max_ends: Column, chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            prev_end = element_or_zero(max_ends, index - 1)
            tag = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = slice_text(F.array_max(max_ends), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    def mask_text(spans: Column) -> Column:
        def split_and_replace(max_ends: Column) -> Column:
            return let(
                F.split(text, ""), lambda chars: replace_spans(spans, max_ends, chars)
            )

        return F.when(
            F.size(spans) > 0, let(_running_max_end(spans), split_and_replace)
        ).otherwise(text)

    spans = (classifier or train_span_classifier(docs)).spans(
        text_or_empty(), threshold
    )
    return docs.withColumn("text", let(spans, mask_text))


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span["is_base"]
            | (span["end"] > element_or_zero(max_ends, i - 1)),
        )

    return let(_running_max_end(spans), filter_spans)


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the spans' end offsets."""
    return prefix_scan(spans["end"], F.greatest)
