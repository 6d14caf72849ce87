"""Storage for published texts, with many texts per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfgrade.functions.paths import file_name
from shelfgrade.scaling.addresses import (
    ROW_ID,
    ROW_ID_FIELD,
    schema_with_optional_row_id,
)
from shelfgrade.sources.schemas import STORED_TEXTS_SCHEMA
from shelfgrade.sources.storage import conform_to_schema, empty_table, union_all
from shelfgrade.sources.versioned import VersionedTable, drop_superseded_rows

# The last three columns record a text's provenance and are null when it is unknown.
_TEXTS_SCHEMA = f"{STORED_TEXTS_SCHEMA}, revision int, id bigint, language string, arrival_id bigint"
_REMOVALS_SCHEMA = "object_key string, revision int, reason string"


class TextStore:
    """Stores one text per ``object_key``. Write cost scales with the change, not the size of the store.

    Inserts, updates and deletes are appended under ``root`` as atomic, numbered revisions.
    ``base`` holds previously published texts, which are read in place.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self._spark, self._base = spark, base
        self._added = VersionedTable(spark, f"{root}/added", _TEXTS_SCHEMA)
        self._replaced = VersionedTable(spark, f"{root}/replaced", _TEXTS_SCHEMA)
        self._removed = VersionedTable(spark, f"{root}/removed", _REMOVALS_SCHEMA)

    def revision(self) -> int:
        """Return the latest revision number, or -1 if nothing has been written."""
        return max(
            table.last_version()
            for table in (self._added, self._replaced, self._removed)
        )

    def keys(self) -> DataFrame:
        """Return the current keys without reading the text column."""
        return self.read().select("object_key")

    def read(self, addressed: bool = False) -> DataFrame:
        """Return the current texts with their ``origin``: ``stored``, ``uploaded`` or ``replaced``.

        The result is a snapshot and is unaffected by later writes.
        """
        base = self._base or empty_table(
            self._spark, f"{_TEXTS_SCHEMA}, {ROW_ID_FIELD}"
        )
        texts_by_origin = {
            "stored": conform_to_schema(
                base, schema_with_optional_row_id(base, _TEXTS_SCHEMA)
            ),
            "uploaded": self._added.increments(addressed=ROW_ID in base.columns),
            "replaced": self._replaced.increments(addressed=ROW_ID in base.columns),
        }
        texts = union_all(
            frame.withColumn("origin", lit(origin))
            for origin, frame in texts_by_origin.items()
        )
        if max(self._replaced.last_version(), self._removed.last_version()) >= 0:
            texts = drop_superseded_rows(
                texts,
                union_all([texts_by_origin["replaced"], self.removals()]),
                "object_key",
            )
        return texts.drop("revision") if addressed else texts.drop("revision", ROW_ID)

    def removals(self) -> DataFrame:
        """Return ``(object_key, revision, reason)`` for every recorded removal."""
        return self._removed.increments()

    def add(self, texts: DataFrame) -> DataFrame:
        """Insert texts and return the written rows. Keys must be unique and not currently in the store."""
        return self._append(self._added, texts)

    def replace(self, texts: DataFrame) -> DataFrame:
        """Replace texts and return the written rows. Keys must be unique and already in the store."""
        return self._append(self._replaced, texts)

    def remove(self, keys: DataFrame) -> DataFrame:
        """Soft-delete texts given as ``(object_key, reason)`` rows. Their data stays on disk until compaction."""
        return self._append(self._removed, keys)

    def _append(self, table: VersionedTable, frame: DataFrame) -> DataFrame:
        revision = self.revision() + 1
        metadata_columns = {"name": file_name("object_key"), "revision": lit(revision)}
        return table.write(frame.withColumns(metadata_columns), revision).drop(
            "revision"
        )
