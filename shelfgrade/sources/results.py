"""The result tables of a scoring run: the dimension ``catalog`` and the facts in ``reading_difficulty``.

They are plain Parquet folders, which a run overwrites and then seals together. The seal lists their files,
so tables that a stop left half written, or that come from different runs, are refused on reading.
"""

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfgrade.sources import storage
from shelfgrade.sources.schemas import SCORES_SCHEMA
from shelfgrade.sources.storage import qualify_path, conform_to_schema, write_table
from shelfgrade.workspace import materialize, run_concurrently

CATALOG_SCHEMA = (
    "book_title string, author string, language string, book_id string, location string"
)
# ``location`` identifies which copy of a book was scored. It is stored in the ``scored_copies`` table.
SCORE_ROWS_SCHEMA = f"id string, {SCORES_SCHEMA}, location string"

_COMMIT_MARKER = "_RESULTS"
_RESULT_TABLES = ("catalog", "reading_difficulty", "scored_copies")


class IncompleteResultsError(RuntimeError):
    """The result tables are missing, partially written, or from different runs."""


class Results(NamedTuple):
    """The dimension table and the fact table of one run."""

    catalog: DataFrame
    scores: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return both tables, keyed by directory name."""
        return {"catalog": self.catalog, "reading_difficulty": self.scores}


def write_catalog(catalog_df: DataFrame, root: str) -> DataFrame:
    """Overwrite the ``catalog`` table under ``root`` and read it back."""
    return write_table(conform_to_schema(catalog_df, CATALOG_SCHEMA), f"{root}/catalog")


def to_score_rows(books_df: DataFrame) -> DataFrame:
    """Scored books with the columns of ``reading_difficulty``, and their location."""
    return conform_to_schema(
        books_df.withColumn("id", col("book_id").cast("string")), SCORE_ROWS_SCHEMA
    )


def from_score_rows(scores_df: DataFrame) -> DataFrame:
    """Replace the string ``id`` with a numeric ``book_id``, reversing `to_score_rows`."""
    return scores_df.withColumn("book_id", col("id").cast("long")).drop("id")


def write_scores(books_df: DataFrame, root: str) -> DataFrame:
    """Overwrite ``reading_difficulty`` and ``scored_copies`` below ``root``; return the first as read back."""
    score_rows_df = materialize(to_score_rows(books_df))
    scores_df, _ = run_concurrently(
        books_df.sparkSession,
        lambda: write_table(
            score_rows_df.drop("location"), f"{root}/reading_difficulty"
        ),
        lambda: write_table(
            score_rows_df.select("id", "location"), f"{root}/scored_copies"
        ),
    )
    return scores_df


def commit_results(spark: SparkSession, root: str, writer_id: str) -> None:
    """Write the commit marker for the current tables under ``root``, recording which run wrote them."""
    storage.write_marker(
        spark,
        f"{root}/{_COMMIT_MARKER}",
        f"{_hash_file_names(spark, root)} {writer_id}",
    )


def get_results_writer(spark: SparkSession, root: str) -> str | None:
    """Return the run that committed the tables under ``root``, or None if uncommitted or modified since."""
    digest, _, writer_id = storage.read_marker(
        spark, f"{root}/{_COMMIT_MARKER}"
    ).partition(" ")
    return writer_id if digest and digest == _hash_file_names(spark, root) else None


def has_results(spark: SparkSession, root: str) -> bool:
    """Return whether any result table exists under ``root``, even if partially written."""
    return any(storage.exists(spark, f"{root}/{name}") for name in _RESULT_TABLES)


def read_results(spark: SparkSession, root: str) -> Results:
    """Read the committed catalog and scores under ``root``, using the schemas stored in the files."""
    if get_results_writer(spark, root) is None:
        raise IncompleteResultsError(
            f"{root} holds no complete results of one run; run the scoring again"
        )
    return Results(
        spark.read.parquet(f"{root}/catalog"),
        spark.read.parquet(f"{root}/reading_difficulty"),
    )


def with_score_locations(scores_df: DataFrame, root: str) -> DataFrame:
    """Turn the rows of ``reading_difficulty`` below ``root`` into books with the ``location`` scored."""
    return from_score_rows(
        scores_df.join(_read_scored_copies(scores_df.sparkSession, root), "id")
    )


def register_result_views(spark: SparkSession, root: str) -> Results:
    """Register the catalog, scores and ``scored_copies`` as temp views, and return the first two."""
    tables = read_results(spark, root).by_name()
    for name, df in {
        **tables,
        "scored_copies": _read_scored_copies(spark, root),
    }.items():
        df.createOrReplaceTempView(name)
    return Results(*map(spark.table, tables))


def create_external_tables(spark: SparkSession, root: str, database: str) -> None:
    """Register both tables in a metastore database for other sessions and query engines.

    The tables are external, so they reflect later runs and dropping them does not delete any files.
    """
    for name, df in read_results(spark, root).by_name().items():
        table_name = f"{database}.{name}"
        path = qualify_path(spark, f"{root}/{name}")
        if spark.catalog.tableExists(table_name):
            spark.catalog.refreshTable(table_name)
        else:
            spark.catalog.createTable(table_name, path, "parquet", df.schema)
        if set(spark.table(table_name).inputFiles()) != set(df.inputFiles()):
            raise ValueError(f"{table_name} exists already, but not at {path}")


def _read_scored_copies(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("id string, location string").parquet(
        f"{root}/scored_copies"
    )


def _hash_file_names(spark: SparkSession, root: str) -> str:
    """Hash the result file names. Every write generates new names, so they identify the content."""
    paths = storage.glob_paths(
        spark, f"{root}/{{{','.join(_RESULT_TABLES)}}}/*.parquet"
    )
    names = sorted("/".join(path.split("/")[-2:]) for path in paths)
    return hashlib.sha256("\n".join(names).encode()).hexdigest()
