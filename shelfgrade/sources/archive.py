"""Locate and read the input tables of a book archive under a root directory."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfgrade.functions.encoding import decode_utf8
from shelfgrade.functions.paths import MIRROR_PREFIX, store_key
from shelfgrade.scaling.addresses import schema_with_optional_row_id, with_row_ids
from shelfgrade.sources import folders, storage, tex, tsv
from shelfgrade.sources.schemas import TABLE_SCHEMAS
from shelfgrade.sources.store import TextStore

BATCH_BYTES_SETTING = "spark.shelfgrade.streamBatchBytes"
DEFAULT_BATCH_BYTES = 256 * 1024**3

_ARCHIVE_LINK_FILE = "_ARCHIVE"
_TEXTS_TABLE = "book_texts"


def _read_mirror_files(spark: SparkSession, path: str) -> DataFrame:
    return folders.read_files(spark, path, MIRROR_PREFIX)


def _read_book_texts(spark: SparkSession, path: str) -> DataFrame:
    store_cols = {"object_key": store_key("path"), "uploaded_at": col("modified")}
    return folders.read_texts(spark, path).withColumns(store_cols)


def _read_feed_archives(spark: SparkSession, path: str) -> DataFrame:
    renames = {"path": "archive_path", "modified": "fetched_at"}
    return folders.read_files(spark, path).withColumnsRenamed(renames)


def _read_catalog_batches(spark: SparkSession, path: str) -> DataFrame:
    files_df = folders.read_files(spark, path).withColumn(
        "content", decode_utf8(col("content"))
    )
    return files_df.withColumnsRenamed(
        {"path": "batch_path", "modified": "received_at"}
    )


class _RawSource(NamedTuple):
    """The raw file or directory used as a fallback for a Parquet table, and its reader."""

    entry: str
    read: Callable[[SparkSession, str], DataFrame]


_RAW_SOURCES = {
    "source_listing": _RawSource("upstream", folders.list_files),
    "mirror_files": _RawSource("books", _read_mirror_files),
    "book_texts": _RawSource("books", _read_book_texts),
    "rdf_files": _RawSource("metadata", folders.read_rdf_files),
    "feed_archives": _RawSource("feeds", _read_feed_archives),
    "raw_catalog": _RawSource("catalog.tsv", tsv.read_catalog_tsv),
    "catalog_batches": _RawSource("catalog_batches", _read_catalog_batches),
    "hyphen_patterns": _RawSource("patterns.txt", tex.read_patterns),
    "hyphen_exceptions": _RawSource("exceptions.txt", tex.read_exceptions),
}


class Archive:
    """The inputs under ``root``, each stored as a Parquet table ``NAME.parquet`` or as raw files.

    A store root is also an archive. Its ``book_texts`` are the published texts, and any other missing
    input falls back to the archive that last published to it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._plain: dict[str, DataFrame] = {}

    def table_path(self, name: str) -> str:
        """Return the path of the named Parquet table, which may be a single file or a directory."""
        return f"{self.root}/{name}.parquet"

    def has_table(self, name: str) -> bool:
        """Return whether the input exists as a Parquet table directly under this root."""
        return storage.exists(self.spark, self.table_path(name))

    def is_store(self) -> bool:
        """Return whether texts have been published under this root."""
        return storage.exists(self.spark, f"{self.root}/{_ARCHIVE_LINK_FILE}")

    def locate(self, name: str) -> str | None:
        """Resolve the path of an input's table, file or directory, falling back to the linked archive."""
        if self.has_table(name):
            return self.table_path(name)
        raw_source = _RAW_SOURCES.get(name)
        if raw_source and storage.exists(self.spark, f"{self.root}/{raw_source.entry}"):
            return f"{self.root}/{raw_source.entry}"
        linked = self._linked()
        return linked and linked.locate(name)

    def has(self, name: str) -> bool:
        """Return whether the input exists in any format."""
        return self.locate(name) is not None or (
            name == _TEXTS_TABLE and self.is_store()
        )

    def read(
        self, name: str, required: bool = True, addressed: bool = False
    ) -> DataFrame:
        """Read an input with its declared schema. A missing optional input yields an empty DataFrame.

        Set ``addressed`` to include row IDs, so any number of rows can be selected without a shuffle.
        """
        if name == _TEXTS_TABLE and self.is_store():
            df = self.own_store().read(addressed)
        elif (path := self.locate(name)) is None:
            if required:
                alternative = (
                    f" or {_RAW_SOURCES[name].entry}" if name in _RAW_SOURCES else ""
                )
                raise FileNotFoundError(
                    f"{self.root} has no {name}.parquet{alternative}"
                )
            return storage.empty_table(self.spark, TABLE_SCHEMAS[name])
        elif path.endswith(".parquet"):
            return self._scan(name, path, addressed)
        else:
            # Recursive file listing is expensive, so reuse the DataFrame.
            df = self._plain[name] = self._plain.get(name) or _RAW_SOURCES[name].read(
                self.spark, path
            )
        return storage.conform_to_schema(
            df,
            (
                schema_with_optional_row_id(df, TABLE_SCHEMAS[name])
                if addressed
                else TABLE_SCHEMAS[name]
            ),
        )

    def spread(
        self, name: str, required: bool = True, addressed: bool = False
    ) -> DataFrame:
        """Read an input and distribute it across all cores for expensive per-row processing."""
        return storage.spread(self.read(name, required, addressed))

    def catalog(
        self, path: str | None = None, null_value: str | None = None
    ) -> DataFrame:
        """Read the raw catalog from ``path`` or the archive. ``null_value`` is the TSV null marker."""
        path = path or self.locate("raw_catalog")
        if path is None:
            return self.read("raw_catalog")
        if path.endswith(".parquet"):
            return self._scan("raw_catalog", path)
        return tsv.read_catalog_tsv(self.spark, path, null_value)

    def store(self, store_root: str) -> TextStore:
        """Open the store at ``store_root`` and link it to this archive for its base texts."""
        target = Archive(self.spark, store_root)
        target._link_to(self)
        return target.own_store()

    def own_store(self) -> TextStore:
        """Open the store at this root. Base texts come from its own table, or else the linked archive."""
        if self.has_table(_TEXTS_TABLE):
            return TextStore(
                self.spark,
                self.root,
                self._scan(_TEXTS_TABLE, self.table_path(_TEXTS_TABLE), True),
            )
        linked = self._linked()
        has_texts = linked and (linked.has_table(_TEXTS_TABLE) or linked.is_store())
        return TextStore(
            self.spark,
            self.root,
            linked.read(_TEXTS_TABLE, addressed=True) if has_texts else None,
        )

    def start_from(self, texts_df: DataFrame, source: "Archive") -> None:
        """Initialize a store at this root with a copy of ``texts_df`` and link it to ``source``."""
        sorted_df = storage.conform_to_schema(
            texts_df, TABLE_SCHEMAS[_TEXTS_TABLE]
        ).sortWithinPartitions("object_key")
        sorted_df.write.parquet(self.table_path(_TEXTS_TABLE))
        self._link_to(source)

    def stream(self, name: str, addressed: bool = False) -> DataFrame:
        """Read a Parquet table as a stream that ingests each new file in its directory."""
        parent_dir, _, base_name = (self.locate(name) or "").rpartition("/")
        if base_name != f"{name}.parquet":
            raise FileNotFoundError(f"{self.root} has no {name}.parquet")
        batch_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # By default, Spark ignores files more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        # File streams require a directory or a glob. Using a glob also supports single-file tables.
        stream_df = reader.parquet(f"{parent_dir}/{{{name}}}.parquet")
        return with_row_ids(stream_df) if addressed else stream_df

    def _scan(self, name: str, path: str, addressed: bool = False) -> DataFrame:
        df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
        return with_row_ids(df) if addressed else df

    def _linked(self) -> "Archive | None":
        root = storage.read_marker(self.spark, f"{self.root}/{_ARCHIVE_LINK_FILE}")
        return Archive(self.spark, root) if root else None

    def _link_to(self, source: "Archive") -> None:
        """Mark this root as a store linked to ``source``. Linking to itself preserves any existing link."""
        marker_path = f"{self.root}/{_ARCHIVE_LINK_FILE}"
        own_root = storage.qualify_path(self.spark, self.root)
        current_link = storage.read_marker(self.spark, marker_path)
        new_link = storage.qualify_path(self.spark, source.root)
        while source := source._linked():
            if source.root == own_root:
                raise ValueError(
                    f"{new_link} was made from {own_root}, and so cannot publish into it"
                )
        if not self.is_store() or new_link not in (own_root, current_link):
            storage.write_marker(
                self.spark, marker_path, "" if new_link == own_root else new_link
            )
