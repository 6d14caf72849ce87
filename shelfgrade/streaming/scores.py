"""Incrementally update score tables as texts arrive."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfgrade.functions.paths import copy_sort_key
from shelfgrade.operators.changes import (
    failed_arrivals,
    is_valid_change,
    latest_changes,
)
from shelfgrade.operators.copies import build_text_inventory
from shelfgrade.operators.scoring import score_books, score_texts
from shelfgrade.plans.corpus import Corpus
from shelfgrade.plans.scoring import score_new_texts, write_results
from shelfgrade.scaling.joins import filter_by_join
from shelfgrade.scaling.picking import first_per_key
from shelfgrade.sources.results import (
    SCORE_ROWS_SCHEMA,
    read_results,
    get_results_writer,
    to_score_rows,
    from_score_rows,
)
from shelfgrade.sources.schemas import SCORES_SCHEMA, TABLE_SCHEMAS
from shelfgrade.sources.storage import spread
from shelfgrade.sources.versioned import VersionedTable
from shelfgrade.streaming.runner import (
    MergedTable,
    run_available_now,
    get_stream_folder,
)
from shelfgrade.workspace import materialize, new_scratch_path

_FILE_SCORES_SCHEMA = f"location string, arrival_id bigint, modified timestamp, action string, {SCORES_SCHEMA}"
_FAILED_ARRIVALS_SCHEMA = f"{TABLE_SCHEMAS['text_arrivals']}, reason string"


def stream_refresh_scores(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Score the texts added to the store since the last run, and return all book scores.

    A plain table of texts is read as a file stream. A store root is tracked by its committed
    revisions instead, which also include updates and deletes.
    """
    corpus = Corpus(spark, input_root)
    output_root = output_root or new_scratch_path(spark, "results")
    if not corpus.is_store():
        return refresh_scores(
            corpus.stream("book_texts", addressed=True), corpus, output_root
        )
    texts = corpus.read("book_texts", addressed=True)
    stream_dir = get_stream_folder(spark, output_root, "book_scores")
    score_fn = partial(
        score_new_texts, texts, corpus.syllables, f"{stream_dir}/scored_texts"
    )
    return write_results(
        corpus.read("raw_catalog"), texts, score_fn, output_root, "score stream"
    )


def refresh_scores(texts: DataFrame, corpus: Corpus, output_root: str) -> DataFrame:
    """Update the result tables from a stream of stored texts, using the same layout as a scoring run.

    A preferred copy that arrives later replaces a book's score. Each text is looked up in the
    corpus catalog only once, on arrival, so the catalog must be published first.
    """
    spark = corpus.spark
    stream_dir = get_stream_folder(corpus.spark, output_root, "book_scores")
    select_preferred_copies = partial(
        first_per_key, keys=["id"], order=[copy_sort_key("location")]
    )
    table = MergedTable(
        spark,
        f"{stream_dir}/scores",
        SCORE_ROWS_SCHEMA,
        resolve=select_preferred_copies,
    )

    @cache
    def load_catalog_copies() -> DataFrame:
        """Load the catalog's copies lazily, once per run, so nothing is read if there is no new data."""
        return materialize(corpus.copies())

    def process_batch(new_texts: DataFrame, batch_id: int) -> None:
        # Every action on a micro-batch reads the full texts, even if it selects only the keys.
        inventory = build_text_inventory(new_texts, one_pass=True)
        copies = materialize(
            filter_by_join(
                load_catalog_copies(), inventory.select("object_key"), "object_key"
            )
        )
        table.upsert(
            to_score_rows(
                score_books(copies, spread(new_texts), corpus.syllables, inventory)
            ),
            batch_id,
        )

    run_available_now(texts, stream_dir, process_batch, table)
    book_scores = from_score_rows(table.merge())
    writer_id = f"score stream to batch {table.last_version()}"
    if get_results_writer(spark, output_root) != writer_id:
        stored_texts = corpus.read("book_texts", required=False)
        write_results(
            corpus.read("raw_catalog"),
            stored_texts,
            lambda _: book_scores,
            output_root,
            writer_id,
        )
    return read_results(spark, output_root).scores


def stream_latest_scores(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Maintain the current score of each text file from puts and deletes that may be late or duplicated.

    A delete stays in ``file_scores`` as a tombstone, so an older put cannot restore the file.
    Arrivals that cannot be applied are quarantined in ``failed_arrivals``.
    """
    corpus = Corpus(spark, input_root)
    stream_dir = get_stream_folder(spark, output_root, "latest_scores")
    table = MergedTable(
        spark, f"{stream_dir}/file_scores", _FILE_SCORES_SCHEMA, resolve=latest_changes
    )
    quarantine = VersionedTable(
        spark, f"{stream_dir}/failed_arrivals", _FAILED_ARRIVALS_SCHEMA
    )

    def process_batch(arrivals: DataFrame, batch_id: int) -> None:
        quarantine.write(failed_arrivals(arrivals), batch_id)
        table.upsert(
            score_texts(spread(arrivals).filter(is_valid_change()), corpus.syllables),
            batch_id,
        )

    run_available_now(corpus.stream("text_arrivals"), stream_dir, process_batch, table)
    return table.merge().filter(col("action") == "put").drop("action")
