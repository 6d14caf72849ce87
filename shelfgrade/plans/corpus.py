"""Access to the English books of an archive, the input to most jobs."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from shelfgrade.operators.catalog import filter_language, project_catalog
from shelfgrade.operators.copies import (
    MetricsTransform,
    get_catalog_copies,
    select_text_column,
    compute_book_metrics,
    select_texts,
)
from shelfgrade.operators.reports import build_book_report
from shelfgrade.operators.scoring import score_texts
from shelfgrade.operators.syllables import Hyphenator, SyllableCounter, VowelGroups
from shelfgrade.sources.archive import Archive
from shelfgrade.sources.results import (
    Results,
    has_results,
    with_score_locations,
    read_results,
)

SYLLABLES_SETTING = "spark.shelfgrade.syllables"


class Corpus(Archive):
    """An archive that combines its catalog, stored texts and hyphenation dictionary.

    The root may also point to the output of a scoring run. Jobs that need only scores and titles then
    read those tables instead of recomputing them from the texts.
    """

    @cached_property
    def syllables(self) -> SyllableCounter:
        """The syllable counter: the archive's hyphenation dictionary, or vowel groups if set in the Spark config."""
        method = self.spark.conf.get(SYLLABLES_SETTING, "patterns")
        if method == "vowel_groups":
            return VowelGroups()
        if method != "patterns":
            raise ValueError(
                f"{SYLLABLES_SETTING} must be patterns or vowel_groups, not {method!r}"
            )
        if not self.has("hyphen_patterns"):
            hint = f"add them, or set {SYLLABLES_SETTING}=vowel_groups"
            raise FileNotFoundError(f"{self.root} has no hyphenation patterns; {hint}")
        return Hyphenator(
            self.read("hyphen_patterns"), self.read("hyphen_exceptions", required=False)
        )

    @cached_property
    def english(self) -> DataFrame:
        """The English rows of the raw catalog."""
        return filter_language(self.read("raw_catalog"))

    @cached_property
    def results(self) -> Results | None:
        """The result tables if the root is the output of a scoring run and has no texts, otherwise None."""
        if self.has("book_texts") or not has_results(self.spark, self.root):
            return None
        return read_results(self.spark, self.root)

    def copies(self) -> DataFrame:
        """Return the candidate storage locations of each English book."""
        return get_catalog_copies(self.english)

    def stored(self) -> DataFrame:
        """Return all stored texts, ready for copy selection and metric computation."""
        return self.spread("book_texts", addressed=True)

    def texts(self) -> DataFrame:
        """Return the ``book_id`` and preferred ``text`` of each English book."""
        return select_texts(self.copies(), self.stored())

    def bare_texts(self) -> DataFrame:
        """Return only the ``text`` column of `texts`, which avoids shuffling it for much larger catalogs."""
        return select_text_column(self.copies(), self.stored())

    def measured(self, metrics_fn: MetricsTransform) -> DataFrame:
        """Return one row per English book, with the metrics that ``metrics_fn`` computes from its text."""
        return compute_book_metrics(self.copies(), self.stored(), metrics_fn)

    def scored(
        self, score_fn: Callable[[DataFrame, SyllableCounter], DataFrame]
    ) -> DataFrame:
        """Like `measured`, for a transform that also takes the syllable counter."""
        return self.measured(lambda texts: score_fn(texts, self.syllables))

    def books(self) -> DataFrame:
        """Return each English book with its counts and scores."""
        return (
            with_score_locations(self.results.scores, self.root)
            if self.results
            else self.scored(score_texts)
        )

    def titled(self, books: DataFrame) -> DataFrame:
        """Add ``book_title`` and ``author`` to per-book metrics."""
        return build_book_report(
            self.results.catalog if self.results else project_catalog(self.english),
            books,
        )

    def report(self) -> DataFrame:
        """Return each English book with its title, author, counts and scores."""
        return self.titled(self.books())
