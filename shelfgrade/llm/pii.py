"""PII detection and masking with a weakly supervised span classifier.

All text processing uses native Spark expressions, and document text is never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from shelfgrade.functions.arrays import bind_once, evaluate_once
from shelfgrade.llm import pii_labelers as labelers
from shelfgrade.llm.documents import text_or_empty
from shelfgrade.llm.spans import (
    find_matches,
    merge_span_arrays,
    mask_spans,
    preceding_max_ends,
    make_span,
)
from shelfgrade.llm.weak_supervision import WeakClassifier, fit_weak_classifier

DEFAULT_THRESHOLD = 0.65


def train_span_classifier(documents: DataFrame) -> WeakClassifier:
    """Train a classifier on the labeling functions' votes for every candidate span.

    Rows are not deduplicated. PII kinds with no candidates are not learned.
    """
    candidates = documents.select(inline(_find_candidates()))
    return fit_weak_classifier(
        candidates.select(col("kind").alias("group"), "votes", "traits")
    )


def find_personal_data(
    documents: DataFrame,
    classifier: WeakClassifier,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add a ``spans`` column sorted by start, then kind. Rows are independent, and null text yields no spans.

    Valid email addresses, IP addresses, card numbers and international phone numbers are always included.
    Other candidates are included if their probability reaches ``threshold`` and no earlier span contains them.
    """
    return documents.withColumn(
        "spans", evaluate_once(_detect_spans(classifier, threshold))
    )


def mask_personal_data(
    documents: DataFrame,
    classifier: WeakClassifier,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Replace the spans detected by `find_personal_data` with placeholders such as ``[EMAIL]``.

    Updates ``n_chars`` if present. Rows without spans, including those with null text, are unchanged.
    """

    def mask_text(spans: Column) -> Column:
        masked_text = mask_spans(col("text").cast("string"), spans)
        return struct(masked_text.alias("value"), (size(spans) > 0).alias("changed"))

    updates = {"text": col("text.value")}
    if "n_chars" in documents.columns:
        length = F.length("text.value").cast(documents.schema["n_chars"].dataType)
        updates["n_chars"] = when(col("text.changed"), length).otherwise(col("n_chars"))
    return documents.withColumn(
        "text",
        evaluate_once(bind_once(_detect_spans(classifier, threshold), mask_text)),
    ).withColumns(updates)


def _find_candidates() -> Column:
    kinds = labelers.BASE_KINDS + labelers.LEARNED_KINDS
    prefilters = list(dict.fromkeys(kind.needs for kind in kinds))
    return bind_once(
        array(*map(text_or_empty().rlike, prefilters)),
        lambda matched: merge_span_arrays(
            [
                when(
                    matched[prefilters.index(kind.needs)],
                    _find_candidates_of_kind(kind),
                )
                for kind in kinds
            ]
        ),
    )


def _find_candidates_of_kind(kind: labelers.PiiKind) -> Column:
    def build_candidate(match: Column) -> Column:
        validation_result = (
            labelers.is_valid(kind, match)
            if kind.decisive
            else lit(None).cast("boolean")
        )
        return struct(
            lit(kind.name).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            validation_result.alias("verdict"),
            labelers.votes(kind, match).alias("votes"),
            labelers.traits(match).alias("traits"),
        )

    return transform(
        find_matches(text_or_empty(), kind.pattern, labelers.CONTEXT_LENGTH),
        build_candidate,
    )


def _detect_spans(classifier: WeakClassifier, threshold: float) -> Column:
    def is_pii(candidate: Column) -> Column:
        probability = classifier.probability(
            candidate["kind"], candidate["votes"], candidate["traits"]
        )
        return coalesce(candidate["verdict"], probability >= threshold)

    def drop_nested_spans(spans: Column) -> Column:
        return bind_once(
            preceding_max_ends(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: coalesce(span["verdict"], span["end"] > max_ends[i]),
            ),
        )

    return transform(
        bind_once(F.filter(_find_candidates(), is_pii), drop_nested_spans),
        lambda span: make_span(span.kind, span),
    )
