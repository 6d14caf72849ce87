"""The end-to-end weekly pipeline, from downloaded files to scores."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index

from shelfgrade.functions.records import DOWNLOAD_SITE
from shelfgrade.operators.metadata import book_records
from shelfgrade.plans.cataloguing import write_raw_catalog
from shelfgrade.plans.corpus import Corpus
from shelfgrade.plans.metadata import load_merged_tree, update_tree
from shelfgrade.plans.scoring import score_new_texts, write_results
from shelfgrade.plans.store import publish_corpus
from shelfgrade.sources import storage, tsv
from shelfgrade.sources.results import read_results
from shelfgrade.workspace import new_scratch_path

logger = logging.getLogger(__name__)


def weekly_refresh(
    spark: SparkSession,
    input_root: str,
    store_root: str | None = None,
    output_root: str | None = None,
    site: str = DOWNLOAD_SITE,
) -> DataFrame:
    """Unpack the metadata, catalog the mirror, publish the catalog and new texts, and score the books.

    Stages exchange data through persisted tables, and each writes a completion marker under ``runs``.
    An interrupted run resumes on the next call; otherwise a new run starts. Runs are incremental and
    only unpack, parse, copy and score new data. The summary of run N is written to
    ``runs/N/summary``.
    """
    output_root = output_root or new_scratch_path(spark, "results")
    store_root = store_root or f"{output_root}/store"
    run_number = len(storage.glob_paths(spark, f"{output_root}/runs/*/report"))
    run = WeeklyRun(
        Corpus(spark, input_root), store_root, output_root, run_number, site
    )
    stages = {
        "metadata": run.unpack_metadata,
        "catalog": run.publish_catalog,
        "texts": run.publish_texts,
        "scores": run.score,
        "report": run.report,
    }
    for name, stage in stages.items():
        marker_path = f"{output_root}/runs/{run_number}/{name}"
        if not storage.exists(spark, marker_path):
            logger.info("Run %d: starting stage %s", run_number, name)
            stage()
            storage.write_marker(spark, marker_path)
    return read_results(spark, output_root).scores


@dataclass(frozen=True)
class WeeklyRun:
    """The stages of the weekly run, in order. Each is idempotent, so a scheduler can safely retry it."""

    inputs: Corpus
    store_root: str
    output_root: str
    number: int
    site: str = DOWNLOAD_SITE

    def unpack_metadata(self) -> None:
        """Update the merged metadata tree and record the unreadable bundles."""
        update_tree(self.inputs, self.output_root)

    def publish_catalog(self) -> None:
        """Overwrite the store's catalog and record the rejected files alongside it."""
        records = load_merged_tree(self.inputs.spark, self.output_root).parsed(
            f"book records for {self.site}",
            lambda files: book_records(storage.spread(files), site=self.site),
        )
        write_raw_catalog(self.inputs.read("mirror_files"), records, self.store_root)

    def publish_texts(self) -> None:
        """Add the catalogued texts that are missing from the store."""
        store = self.inputs.store(self.store_root)
        publish_corpus(
            self._published_catalog(),
            self.inputs.read("mirror_files", addressed=True),
            store,
        )

    def score(self) -> None:
        """Write the result tables from the published catalog and texts."""
        texts = self.inputs.store(self.store_root).read(addressed=True)
        score_fn = partial(
            score_new_texts,
            texts,
            self.inputs.syllables,
            f"{self.output_root}/scored_texts",
        )
        write_results(
            self._published_catalog(),
            texts,
            score_fn,
            self.output_root,
            f"weekly run {self.number}",
        )

    def report(self) -> None:
        """Write the run summary: counts of scored books and of rejected rows by reason."""
        roots = {
            "unreadable_bundles": self.output_root,
            "rejects": self.store_root,
            "missing_texts": self.output_root,
            "reading_difficulty": self.output_root,
        }
        reader = self.inputs.spark.read.schema("reason string")
        tables = (
            reader.parquet(f"{roots[name]}/{name}").withColumn("table", lit(name))
            for name in roots
        )
        reason_category = substring_index("reason", ":", 1).alias("reason")
        summary = storage.union_all(tables).groupBy("table", reason_category).count()
        storage.write_table(summary, f"{self.output_root}/runs/{self.number}/summary")

    def _published_catalog(self) -> DataFrame:
        return tsv.read_catalog_tsv(
            self.inputs.spark, f"{self.store_root}/catalog.tsv", null_value=""
        )
