"""Entity resolution: group editions of the same title, and author names that refer to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    when,
)

from shelfgrade.functions.encoding import text_digest
from shelfgrade.functions.text import is_blank
from shelfgrade.functions.titles import normalize_title
from shelfgrade.scaling.components import group_by_shared_links
from shelfgrade.scaling.joins import salted_join
from shelfgrade.workspace import materialize


def fingerprint_texts(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``digest``, which is null for a blank text."""
    return texts.withColumn(
        "digest", when(~is_blank("text"), text_digest("text"))
    ).drop("text")


def group_editions(books: DataFrame) -> DataFrame:
    """Group books into connected components, linked by a shared ``digest`` or a shared author and title."""
    title = normalize_title("book_title")
    title_link = when(isnotnull("author") & (title != ""), array("author", title))
    text_link = when(isnotnull("digest"), array("digest"))
    nodes = materialize(
        books.select(
            col("book_id").alias("node"),
            array_compact(array(text_link, title_link)).alias("links"),
        )
    )
    components = group_by_shared_links(
        nodes.select("node", explode("links").alias("link"))
    )
    members = nodes.join(components, "node", "left").select(
        col("node").alias("book_id"), _component_id().alias("group_id")
    )
    sizes = _compute_component_sizes(components).toDF("group_id", "group_size")
    with_sizes = salted_join(
        members, sizes, ["group_id"], salt_by="book_id", how="left"
    )
    return with_sizes.select("book_id", "group_id", "group_size").fillna(
        {"group_size": 1}
    )


def resolve_authors(raw_catalog: DataFrame) -> DataFrame:
    """Merge the author names that share web pages, and count each person's names and books."""
    authors = raw_catalog.filter(isnotnull("author")).withColumnRenamed(
        "author", "node"
    )
    page_links = authors.filter(col("author_wiki") != "").select(
        "node", col("author_wiki").alias("link")
    )
    components = group_by_shared_links(page_links)
    author_books = materialize(
        salted_join(
            authors.select("node", "id").distinct(),
            components,
            ["node"],
            "id",
            how="left",
        ).select(col("node").alias("author"), _component_id().alias("person"), "id")
    )
    person_counts = author_books.groupBy("person").agg(
        count_distinct("author").alias("names"), count_distinct("id").alias("books")
    )
    names = author_books.select("author", "person").distinct()
    resolved = salted_join(names, person_counts, ["person"], salt_by="author")
    return resolved.select("author", "person", "names", "books")


def _component_id() -> Column:
    return coalesce("root", "node")


def _compute_component_sizes(components: DataFrame) -> DataFrame:
    return components.groupBy("root").agg((count("*") + 1).alias("size"))
