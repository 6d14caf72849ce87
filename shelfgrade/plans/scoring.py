"""The main readability scoring job and its variants."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from shelfgrade.functions.paths import id_from_path, store_key
from shelfgrade.functions.scores import COUNT_COLUMNS, SCORE_COLUMNS
from shelfgrade.operators import changes, passages, scoring
from shelfgrade.operators.catalog import (
    ENGLISH,
    MINI_CATALOG_ROWS,
    append_catalog,
    build_catalog_dimension,
    filter_language,
    build_mini_catalog,
)
from shelfgrade.operators.cataloguing import get_variant_only_texts
from shelfgrade.operators.copies import (
    get_catalog_copies,
    compute_book_metrics,
    missing_texts,
    build_text_inventory,
)
from shelfgrade.operators.metadata import book_records
from shelfgrade.operators.syllables import SyllableCounter, VowelGroups
from shelfgrade.plans.corpus import Corpus
from shelfgrade.plans.store import (
    build_mirror_catalog,
    publish_corpus,
    replace_stale_texts,
)
from shelfgrade.sources import results, storage, tsv
from shelfgrade.sources.archive import Archive
from shelfgrade.sources.schemas import SCORES_SCHEMA
from shelfgrade.sources.storage import write_table
from shelfgrade.sources.versioned import VersionedTable
from shelfgrade.workspace import materialize, new_scratch_path, run_concurrently

MODES = ("full", "mini")
# Writer name that `score_corpus` records when it commits results.
SCORING_RUN = "scoring run"

_SCORED_TEXTS_SCHEMA = f"book_id bigint, location string, object_key string, uploaded_at timestamp, {SCORES_SCHEMA}"


def write_results(
    raw_catalog: DataFrame,
    texts: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    output_root: str,
    writer: str,
) -> DataFrame:
    """Overwrite the result tables and ``missing_texts``, commit them as ``writer``, and return the scores.

    ``score_fn`` takes the copies of the English books and returns one scored row per book. ``texts`` is
    either the stored texts or their inventory.
    """

    def write_scores() -> DataFrame:
        return results.write_scores(
            score_fn(get_catalog_copies(filter_language(raw_catalog))), output_root
        )

    def write_catalog() -> None:
        catalog = results.write_catalog(
            build_catalog_dimension(raw_catalog), output_root
        )
        write_table(missing_texts(catalog, texts), f"{output_root}/missing_texts")

    scores, _ = run_concurrently(raw_catalog.sparkSession, write_scores, write_catalog)
    results.commit_results(raw_catalog.sparkSession, output_root, writer)
    return scores


def score_new_texts(
    texts: DataFrame, syllables: SyllableCounter, folder: str, copies: DataFrame
) -> DataFrame:
    """Score books incrementally, with a full recompute on the first run or when the dictionary changes.

    Scores from previous runs are persisted under ``folder``.
    """
    score_table = VersionedTable(
        texts.sparkSession, f"{folder}/{syllables.fingerprint()}", _SCORED_TEXTS_SCHEMA
    )
    if score_table.last_version() < 0:
        return score_table.write(
            scoring.score_books(copies, storage.spread(texts), syllables)
        )
    return score_table.write(
        scoring.update_scores(score_table.latest(), copies, texts, syllables)
    )


def score_corpus(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    mode: str = "full",
    catalog: str | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """Count the sentences, words and syllables of every English book, and write both readability scores.

    In ``mini`` mode only the books in the mini catalog are scored, and output goes to a ``mini``
    subdirectory so it cannot be mistaken for the full results. ``catalog`` is the path of a catalog to
    use instead of the archive's, and ``null_value`` is the string that represents null in a TSV catalog.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    corpus = Corpus(spark, input_root)
    output_root = output_root or new_scratch_path(spark, "results")
    raw_catalog, texts = corpus.catalog(catalog, null_value), corpus.stored()
    if mode == "mini":
        output_root = f"{output_root}/mini"
        tsv.write_catalog_tsv(
            build_mini_catalog(raw_catalog), f"{output_root}/catalog_mini.tsv"
        )
        raw_catalog = tsv.read_catalog_tsv(spark, f"{output_root}/catalog_mini.tsv")
        # Collect the few keys as literals so predicate pushdown can skip most of the store.
        keys = [
            key
            for (key,) in raw_catalog.select(store_key("_url")).take(MINI_CATALOG_ROWS)
        ]
        texts = texts.filter(col("object_key").isin(keys))
    return write_results(
        raw_catalog,
        texts,
        lambda copies: scoring.score_books(copies, texts, corpus.syllables),
        output_root,
        SCORING_RUN,
    )


def score_live_store(
    spark: SparkSession,
    input_root: str,
    store_root: str | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Publish new and changed texts, then score the updated store without compacting it.

    The archive and mirror catalogs are combined into the store's ``catalog.tsv``, so any job that reads
    texts can then use ``store_root`` as its input. Returns the output of `score_store`.
    """
    archive = Archive(spark, input_root)
    output_root = output_root or new_scratch_path(spark, "results")
    store_root = store_root or f"{output_root}/store"
    store = archive.store(store_root)
    mirror_files = archive.read("mirror_files", addressed=True)
    mirror_catalog = build_mirror_catalog(archive)
    replace_stale_texts(mirror_files, store)
    publish_corpus(mirror_catalog, mirror_files, store)
    # Materialize first, because the archive's catalog may be the file being overwritten.
    combined = materialize(
        append_catalog(
            archive.read("raw_catalog", required=False), mirror_catalog
        ).distinct()
    )
    tsv.write_catalog_tsv(combined, f"{store_root}/catalog.tsv")
    return score_store(spark, store_root, output_root)


def score_store(spark: SparkSession, store_root: str, output_root: str) -> DataFrame:
    """Write a store's results and return the scores with each text's key, ``origin`` and body grade level."""
    corpus = Corpus(spark, store_root)
    texts = corpus.own_store().read(addressed=True)
    score_fn = partial(passages.score_with_body, syllables=corpus.syllables)
    # The store's catalog is TSV, so materialize it to avoid reparsing on every use.
    corpus.english = materialize(corpus.english.drop("author_wiki", "weblink"))
    inventory = build_text_inventory(texts)
    books = materialize(
        compute_book_metrics(
            corpus.copies(), storage.spread(texts), score_fn, inventory
        )
    )
    write_results(
        corpus.english, inventory, lambda _: books, output_root, "live store run"
    )
    return books.select(
        col("book_id").cast("string").alias("id"),
        "object_key",
        "origin",
        *SCORE_COLUMNS,
        "body_grade_level",
    )


def score_mini_catalog(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Smoke-test the scoring job on the first 20 rows of the catalog."""
    return score_corpus(spark, input_root, output_root, mode="mini")


def rescore_changed_books(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Merge changed and deleted texts into the score table instead of rescoring the whole corpus.

    The table is versioned under ``rescored/reading_difficulty``. The first run initializes it with the
    scores of the unchanged store. Returns every book with its ``change`` relative to that baseline.
    """
    corpus = Corpus(spark, input_root)
    output_root = output_root or new_scratch_path(spark, "results")
    score_table = VersionedTable(
        spark, f"{output_root}/rescored/reading_difficulty", results.SCORE_ROWS_SCHEMA
    )
    if score_table.last_version() < 0:
        score_table.write(results.to_score_rows(corpus.books()))
    texts, arrivals = (
        corpus.read(name, addressed=True) for name in ("book_texts", "text_arrivals")
    )
    rescored = changes.rescore_affected_books(
        results.from_score_rows(score_table.latest()),
        corpus.copies(),
        texts,
        arrivals,
        corpus.syllables,
    )
    merged = score_table.write(
        changes.merge_scores(score_table.latest(), results.to_score_rows(rescored))
    )
    return changes.diff_scores(score_table.version(0), merged)


def revision_score_drift(spark: SparkSession, input_root: str) -> DataFrame:
    """Compare each text revision's word count and grade level with those of the previous revision."""
    corpus = Corpus(spark, input_root)
    return changes.compute_revision_drift(
        corpus.spread("text_arrivals"), corpus.syllables
    )


def join_text_counts(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Write sentence, word and syllable counts to separate tables, then join them on the text's key."""
    corpus = Corpus(spark, input_root)
    output_root = output_root or new_scratch_path(spark, "counts")
    join_keys = ["object_key", "id"]
    texts = (
        corpus.spread("book_texts")
        .withColumn("id", id_from_path("name"))
        .select(*join_keys, "text")
    )
    counts = materialize(
        scoring.count_texts(texts.filter(isnotnull("text")), corpus.syllables)
    )
    write_tasks = (
        partial(write_table, counts.select(*join_keys, name), f"{output_root}/{name}")
        for name in COUNT_COLUMNS
    )
    return scoring.join_counts(*run_concurrently(spark, *write_tasks), join_keys)


def score_documents(spark: SparkSession, input_root: str) -> DataFrame:
    """Score the English rows of a generic documents table, counting vowel groups as syllables."""
    english_docs = (
        Corpus(spark, input_root).spread("documents").filter(col("lang") == ENGLISH)
    )
    return scoring.score_texts(english_docs.select("doc_id", "text"), VowelGroups())


def score_variant_only_books(spark: SparkSession, input_root: str) -> DataFrame:
    """Score the English books excluded from the catalog because they exist only as encoding variants."""
    corpus = Corpus(spark, input_root)
    english_records = filter_language(book_records(corpus.spread("rdf_files")))
    texts = get_variant_only_texts(
        corpus.read("mirror_files", addressed=True), english_records
    )
    return scoring.score_texts(texts, corpus.syllables)


def score_standard_flesch(spark: SparkSession, input_root: str) -> DataFrame:
    """Compute standard Flesch scores, which ignore line wrapping and are comparable with other tools."""
    books = Corpus(spark, input_root).scored(scoring.score_standard)
    return books.select(
        "book_id", *COUNT_COLUMNS, "grade_level", "reading_ease_standard"
    )


def compare_syllable_methods(spark: SparkSession, input_root: str) -> DataFrame:
    """Compare each book's grade level under hyphenation-based and vowel-group syllable counting."""
    books = Corpus(spark, input_root).scored(scoring.compare_with_vowel_groups)
    return books.select(
        "book_id",
        "word_count",
        "pattern_syllables",
        "vowel_syllables",
        "differing_tokens",
        "pattern_grade",
        "vowel_grade",
    )
