"""Quality filtering with interpretable threshold rules learned from labeled documents."""

import logging
import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from shelfgrade.functions.arrays import bind_once
from shelfgrade.llm.batches import (
    MEGABYTE,
    offsets_to_parent_indices,
    slice_by_bytes,
    split_words,
)
from shelfgrade.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from shelfgrade.llm.documents import text_bytes
from shelfgrade.workspace import materialize

logger = logging.getLogger(__name__)

# Applied before any learned rules, to reject text that is too short or mostly repetitive.
BASE_RULES = (
    Rule((Condition("n_words", "<", 50),)),
    Rule((Condition("repeat_share", ">", 0.5),)),
)

# The ASCII characters counted by each statistic.
_COUNTED_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
    "n_stops": b".?",
}
_NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_REPEAT_WORDS = 3
STATISTICS = (
    "n_words",
    "n_repeat_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    *_COUNTED_CHARACTERS,
)


def text_statistics() -> Column:
    """Return a struct of `STATISTICS` over the full ``text``. All fields are 0 for null, empty or blank text.

    Words are split on ASCII whitespace and lines on line feeds. Blank lines are ignored.
    ``n_repeat_words`` counts the words covered by a trigram that occurs more than once in the text.
    """

    @arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        counts = np.vstack(
            [
                _compute_statistics(texts[batch])
                for batch in slice_by_bytes(texts, MEGABYTE // 4)
            ]
        )
        return pa.StructArray.from_arrays(list(counts.T), STATISTICS)

    # Mark the UDF nondeterministic so that Catalyst does not re-evaluate it for a filter on the result.
    return statistics_udf.asNondeterministic()(text_bytes())


def quality_features(statistics: Column) -> dict[str, Column]:
    """Return the feature columns available to rules. Ratios with a zero denominator are 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / greatest(statistics[denominator], lit(1))

    return {
        "n_words": statistics["n_words"],
        "word_length": ratio("word_chars", "n_words"),
        "line_length": ratio("n_words", "n_lines"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "stops_per_word": ratio("n_stops", "n_words"),
    }


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> list[Rule]:
    """Learn rejection rules that extend `BASE_RULES` from ``(doc_id, quality)`` labels, where 0 is low quality.

    Samples up to ``max_examples`` labeled documents by id hash. Null labels and unknown ids are ignored, and
    a document with multiple labels gets the lowest. Returns no rules if there are no low-quality examples.
    """
    doc_labels = materialize(
        labels.where(isnotnull("quality"))
        .groupBy("doc_id")
        .agg((F.min(col("quality").cast("int")) == 0).alias("is_bad"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    # Pre-sample to about twice the limit so that each task does not send max_examples rows to a single task.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    presampled_labels = doc_labels.where(
        sample_key * doc_labels.count() <= 2 * max_examples + 100
    )
    sampled_labels = materialize(
        presampled_labels.orderBy(sample_key, "doc_id").limit(max_examples)
    )
    labeled_docs = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    features = quality_features(col("statistics"))
    examples = (
        labeled_docs.withColumn("statistics", text_statistics())
        .where(isnull(first_matching_rule(BASE_RULES, features)))
        .select(
            "doc_id", "is_bad", *(value.alias(name) for name, value in features.items())
        )
        .orderBy(sample_key, "doc_id", *features)
        .limit(max_examples)
        .toArrow()
        .to_pandas()
    )
    rules = learn_rules(examples[list(features)], examples["is_bad"].to_numpy(bool))
    logger.info(
        "Learned from %d documents to reject: %s",
        len(examples),
        "; ".join(map(str, rules)),
    )
    return rules


def evaluate_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``statistics`` struct and the ``base_failed``, ``rejected_by`` and ``kept`` columns without a shuffle.

    ``rejected_by`` describes the first matching rule, checking `BASE_RULES` before ``rules``. Rows are
    evaluated independently, and null or empty text is rejected as too short.
    """
    features = quality_features(col("statistics"))
    rejected_by = first_matching_rule([*BASE_RULES, *rules], features)
    return documents.withColumn("statistics", text_statistics()).withColumns(
        {
            "base_failed": isnotnull(first_matching_rule(BASE_RULES, features)),
            "rejected_by": rejected_by,
            "kept": isnull(rejected_by),
        }
    )


def drop_low_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as ``kept``, with their columns unchanged."""

    def passes_rules(statistics: Column) -> Column:
        return isnull(
            first_matching_rule([*BASE_RULES, *rules], quality_features(statistics))
        )

    return documents.where(bind_once(text_statistics(), passes_rules))


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    return np.hstack(
        [_count_words(texts), [_count_characters(text) for text in texts.to_pylist()]]
    )


def _count_characters(text: bytes) -> list[int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    char_counts = (
        len(text) - len(text.translate(None, chars))
        for chars in _COUNTED_CHARACTERS.values()
    )
    return [
        len(text.translate(None, _NON_WORD_BYTES)),
        len(lines),
        len(lines) - len(set(lines)),
        *char_counts,
    ]


def _count_words(texts: pa.Array) -> np.ndarray:
    words, offsets = split_words(texts)
    word_ids = words.dictionary_encode().indices.to_numpy()
    text_indices = offsets_to_parent_indices(offsets)
    # Assign ids to each text's distinct unigrams, then extend them to bigrams and trigrams.
    ngram_ids, _ = pd.factorize(text_indices * len(words) + word_ids)
    for shift in range(1, _REPEAT_WORDS):
        ngram_ids, _ = pd.factorize(ngram_ids[:-1] * len(words) + word_ids[shift:])
    starts = np.flatnonzero(
        text_indices[: len(ngram_ids)] == text_indices[_REPEAT_WORDS - 1 :]
    )
    starts = starts[np.bincount(ngram_ids[starts])[ngram_ids[starts]] > 1]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[starts[:, None] + np.arange(_REPEAT_WORDS)] = True
    return np.column_stack(
        [np.diff(offsets), np.bincount(text_indices[is_repeated], minlength=len(texts))]
    )
