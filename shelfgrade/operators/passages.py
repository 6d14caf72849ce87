"""Score parts of a book: its body, chapters, sentences and sampled passages.

All transformations operate within the row that holds the ``text``, so none requires a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    ceil,
    col,
    flatten,
    floor,
    get,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from shelfgrade.functions import layout, scores
from shelfgrade.functions.arrays import (
    bind_once,
    last_element,
    evaluate_once,
    array_sum,
)
from shelfgrade.functions.text import (
    sentence_count,
    sentence_lengths,
    split_sentences,
    split_words,
    word_count,
)
from shelfgrade.operators.scoring import add_scores
from shelfgrade.operators.syllables import SyllableCounter

LONG_SENTENCE_WORDS = 30


def explode_sentences(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``sentence``, with a 1-based ``sentence_no``."""
    return _explode_with_position(
        texts, split_sentences("text"), "sentence_no", "sentence"
    )


def score_part(texts: DataFrame, part: Column, syllables: SyllableCounter) -> DataFrame:
    """Replace ``text`` with the scores of ``part`` and the full text's ``full_grade_level``."""
    # Count both together so that the tokens they share are processed only once.
    with_counts = _compute_segment_counts(texts, array(part, "text"), syllables)
    part_counts, full_counts = (
        {name: col("counts")[i][name] for name in scores.COUNT_COLUMNS} for i in (0, 1)
    )
    scored = add_scores(with_counts.withColumns(part_counts))
    return scored.withColumn(
        "full_grade_level", scores.grade_level(*full_counts.values())
    ).drop("counts")


def score_bodies(texts: DataFrame, syllables: SyllableCounter) -> DataFrame:
    """Score the text between the licence markers, and report which ``markers`` were found."""
    parts = col("parts")
    with_parts = texts.withColumn(
        "parts", evaluate_once(layout.split_at_markers("text"))
    )
    with_markers = with_parts.withColumn("markers", layout.marker_status(parts))
    return score_part(with_markers, parts["body"], syllables).drop("parts")


def score_with_body(texts: DataFrame, syllables: SyllableCounter) -> DataFrame:
    """Replace ``text`` with its full-text scores and the `score_bodies` grade as ``body_grade_level``."""
    body_texts = texts.withColumns(
        {"whole": col("text"), "text": layout.split_at_markers("text")["body"]}
    )
    scored = score_part(body_texts, col("whole"), syllables).drop("whole")
    return scored.withColumnRenamed("full_grade_level", "body_grade_level")


def count_chapters(texts: DataFrame, syllables: SyllableCounter) -> DataFrame:
    """Replace ``text`` with ``counts``, an array of sentence, word and syllable counts per chapter of its body."""
    return _compute_segment_counts(
        texts, layout.split_chapters(layout.split_at_markers("text")["body"]), syllables
    )


def score_chapters(chapter_counts: DataFrame) -> DataFrame:
    """Return one scored row per chapter from `count_chapters`, with a 1-based ``chapter_no``."""
    chapters = _explode_with_position(
        chapter_counts, col("counts"), "chapter_no", "chapter"
    )
    return add_scores(chapters.select("*", "chapter.*").drop("counts", "chapter"))


def hardest_passage(
    texts: DataFrame, syllables: SyllableCounter, sentences: int = 10
) -> DataFrame:
    """Find the sliding window of sentences with the highest grade in each text. Ties go to the earliest."""
    window_size = least(size("words"), lit(sentences))

    def sum_window(start: Column) -> list[Column]:
        sums = (
            array_sum(F.slice(count_col, start, window_size))
            for count_col in ("words", "syllables")
        )
        return [window_size.cast("long"), *sums]

    window_starts = sequence(lit(1), size("words") - window_size + 1)
    grades = transform(
        window_starts, lambda start: scores.grade_level(*sum_window(start))
    )
    hardest_counts = sum_window(col("first_sentence").cast("int"))
    with_sentences = texts.withColumn(
        "pieces", evaluate_once(split_sentences("text"))
    ).drop("text")
    return (
        syllables.count(with_sentences, "pieces", "syllables")
        .withColumn("words", evaluate_once(transform("pieces", word_count)))
        .withColumn("grades", evaluate_once(grades))
        .withColumn(
            "first_sentence",
            evaluate_once(array_position("grades", array_max("grades"))),
        )
        .withColumns(dict(zip(scores.COUNT_COLUMNS, hardest_counts, strict=True)))
        .withColumn("grade_level", array_max("grades"))
        .drop("pieces", "words", "syllables", "grades")
    )


def measure_sentences(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``lengths``: the word count of each sentence, in ascending order."""
    return texts.withColumn(
        "lengths", evaluate_once(sort_array(sentence_lengths("text")))
    ).drop("text")


def sentence_profile(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with sentence length statistics; ``sentences`` is 0 for a blank text."""
    lengths = col("lengths")
    count = size(lengths).cast("long")

    def get_decile(decile: int) -> Column:
        return get(lengths, (ceil(count * decile / 10) - 1).cast("int"))

    long_sentences = F.filter(lengths, lambda length: length > LONG_SENTENCE_WORDS)
    profile = {
        "sentences": count,
        "mean_words": try_divide(array_sum(lengths), count),
        "median_words": get_decile(5),
        "p90_words": get_decile(9),
        "max_words": last_element(lengths),
        "long_sentences": size(long_sentences).cast("long"),
    }
    return measure_sentences(texts).withColumns(profile).drop("lengths")


def sampled_grade(
    texts: DataFrame,
    syllables: SyllableCounter,
    sample_size: int = 25,
    passage_words: int = 100,
) -> DataFrame:
    """Estimate each text's grade by counting syllables in a stratified sample of passages.

    The passages are split into ``sample_size`` equal strata, and one is sampled from each.
    Sentence and word counts are cheap, so they cover the full text. A short text is used in full,
    so its estimate is exact.
    """
    num_passages = col("passages")
    num_samples = col("sampled_passages")

    def sample_passage(tokens: Column, stratum: Column) -> Column:
        start, end = (
            floor(index * num_passages / num_samples)
            for index in (stratum, stratum + 1)
        )
        passage_index = start + pmod(xxhash64(stratum, num_passages), end - start)
        return F.slice(
            tokens, (passage_index * passage_words + 1).cast("int"), passage_words
        )

    def build_sample(tokens: Column) -> Column:
        strata = sequence(lit(0), num_samples - 1)
        return array_join(
            flatten(transform(strata, lambda stratum: sample_passage(tokens, stratum))),
            " ",
        )

    sample = when(
        num_passages > num_samples, bind_once(split_words("text"), build_sample)
    ).otherwise(col("text"))
    sampled = (
        texts.withColumn("word_count", evaluate_once(word_count("text")))
        .withColumn("sentence_count", evaluate_once(sentence_count("text")))
        .withColumn("passages", ceil(col("word_count") / passage_words))
        .withColumn("sampled_passages", least(num_passages, lit(sample_size)))
        .withColumn("text", evaluate_once(sample))
    )
    sample_word_count = when(num_passages > num_samples, word_count("text")).otherwise(
        col("word_count")
    )
    estimate = scores.sampled_grade_level(*scores.counts(), sample_word_count)
    with_counts = syllables.count(sampled, "text", "syllables_count")
    return with_counts.withColumn("estimated_grade", estimate).drop(
        "text", *scores.COUNT_COLUMNS
    )


def _compute_segment_counts(
    texts: DataFrame, segments: Column, syllables: SyllableCounter
) -> DataFrame:
    """Replace ``text`` with ``counts``: the sentence, word and syllable counts of each of its ``segments``."""

    def build_counts(segment: Column, syllable_count: Column) -> Column:
        return struct(
            sentence_count(segment).alias("sentence_count"),
            word_count(segment).alias("word_count"),
            syllable_count.alias("syllables_count"),
        )

    with_counts = syllables.count(
        texts.withColumn("pieces", evaluate_once(segments)).drop("text"),
        "pieces",
        "counts",
    )
    return with_counts.withColumn(
        "counts", evaluate_once(zip_with("pieces", "counts", build_counts))
    ).drop("pieces")


def _explode_with_position(
    texts: DataFrame, segments: Column, position_col: str, value_col: str
) -> DataFrame:
    exploded = texts.select(
        "*", posexplode(segments).alias(position_col, value_col)
    ).drop("text")
    return exploded.withColumn(position_col, col(position_col).cast("long") + 1)
