"""Parse RDF/XML book metadata in the JVM with an explicit schema."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_xml,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    struct,
    transform,
    when,
)

from shelfgrade.functions.arrays import bind_once, first_element, evaluate_once

_VALUES_SCHEMA = (
    "array<struct<`rdf:Description`: array<struct<`rdf:value`: array<string>>>>>"
)
_AGENTS_SCHEMA = """array<struct<
    `_rdf:about`: string,
    `pgterms:name`: array<string>,
    `pgterms:webpage`: array<struct<`_rdf:resource`: string>>>>"""
_DOCUMENT_SCHEMA = f"""
    `pgterms:ebook` array<struct<
        `_rdf:about`: string,
        `dcterms:title`: array<string>,
        `dcterms:language`: {_VALUES_SCHEMA},
        `dcterms:subject`: {_VALUES_SCHEMA},
        `dcterms:type`: {_VALUES_SCHEMA},
        `dcterms:creator`: array<struct<`_rdf:resource`: string, `pgterms:agent`: {_AGENTS_SCHEMA}>>,
        `dcterms:hasFormat`: array<struct<
            `_rdf:resource`: string, `pgterms:file`: array<struct<`_rdf:about`: string>>>>>>,
    _corrupt_record string"""
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

# Comments, processing instructions and CDATA sections, whose content must not be treated as markup.
_NON_MARKUP_PATTERN = r"(?s)<(?:!--.*?-->|\?.*?\?>|!\[CDATA\[.*?\]\]>)"
_AGENT_ELEMENT_PATTERN = r"<pgterms:agent(?=[\s/>])(?:[^>]*/>|.*?</pgterms:agent\s*>)"
_TEXT_AFTER_ROOT_PATTERN = r"</rdf:RDF\s*>\s*\S"

# Spark's parser would incorrectly match names that differ from schema fields only in case.
_SCHEMA_NAMES_PATTERN = "|".join(
    sorted(set(re.findall(r"`_?([\w:]+)`", _DOCUMENT_SCHEMA)))
)
_MISCASED_NAME_PATTERN = (
    rf"(?<=[<\s/])(?i:{_SCHEMA_NAMES_PATTERN})(?=[\s/>=])(?<!{_SCHEMA_NAMES_PATTERN})"
)
# Cheap prefilter: a miscased name has an unexpected capital (only three valid names have any) or lacks one.
_MISCASED_PREFILTER_PATTERN = r":(?:(?<=[A-Z][a-z]{0,6}:)|description|hasformat|(?!(?:RDF|Description|hasFormat)\b)[a-z]*+[A-Z])"
_TAG_PATTERN = r"""<(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""

_ENTITY_PATTERN = r"""<!ENTITY\s+([^\s%]+)\s+(?:"([^"]*)"|'([^']*)')\s*>"""
_INTERNAL_SUBSET_PATTERN = (
    r"""(?s)<!DOCTYPE[^\[>]*+\[(?:<!--.*?-->|"[^"]*+"|'[^']*+'|[^\]])*+\]\s*>"""
)
# Guard against entity expansion (billion laughs) attacks: documents over these limits count as malformed.
_MAX_ENTITY_DEPTH = 8
_MAX_ENTITY_GROWTH = 8 * 1024 * 1024


def read_rdf(files_df: DataFrame) -> DataFrame:
    """Parse the ``rdf_xml`` column and replace it with ``ebooks``, an array of book records.

    Each record is a struct of ``about``, ``titles``, ``languages``, ``subjects``, ``types``, ``creators``
    and ``formats``. Arrays preserve document order and duplicates, and values are not trimmed.
    ``has_subject`` and ``has_type`` are true if the element is present, even without a value.
    ``ebooks`` is null if the document is missing or malformed.
    """
    document = col("_document")
    ebooks = _compact_array(document["pgterms:ebook"])
    has_agent_refs = exists(
        ebooks,
        lambda ebook: exists(
            ebook["dcterms:creator"], lambda creator: creator["pgterms:agent"].isNull()
        ),
    )
    is_well_formed = (
        document.isNotNull()
        & document["_corrupt_record"].isNull()
        & ~_has_trailing_content(col("rdf_xml"))
    )
    ebook_records = transform(ebooks, lambda ebook: _describe(ebook, col("_agents")))
    return (
        files_df.withColumn(
            "rdf_xml",
            evaluate_once(
                bind_once(_expand_entities(col("rdf_xml")), _rename_miscased)
            ),
        )
        .withColumn(
            "_document",
            evaluate_once(from_xml("rdf_xml", _DOCUMENT_SCHEMA, _XML_OPTIONS)),
        )
        .withColumn(
            "_agents",
            evaluate_once(when(has_agent_refs, _extract_agents(col("rdf_xml")))),
        )
        .withColumn("ebooks", evaluate_once(when(is_well_formed, ebook_records)))
        .drop("rdf_xml", "_document", "_agents")
    )


def _has_trailing_content(xml: Column) -> Column:
    """Check for non-comment content after the root element, where the parser stops reading."""
    # The first check is cheap and rules out nearly all documents.
    stripped_xml = regexp_replace(xml, rf"(?=<!(\[)|<){_NON_MARKUP_PATTERN}", "$1")
    return xml.rlike(_TEXT_AFTER_ROOT_PATTERN) & stripped_xml.rlike(
        _TEXT_AFTER_ROOT_PATTERN
    )


def _expand_entities(xml: Column) -> Column:
    """Expand internal entity references. References to external entities remain parse errors."""

    def expand_once(text: Column, entities: Column) -> Column:
        def resolve_token(token: Column) -> Column:
            return coalesce(
                first_element(
                    F.filter(entities, lambda entity: entity["reference"] == token)
                )["value"],
                token,
            )

        def concat_within_limit(tokens: Column) -> Column:
            total_bytes = aggregate(
                tokens,
                lit(0).cast("long"),
                lambda acc, token: acc + octet_length(token),
            )
            return when(
                total_bytes <= octet_length(xml) + _MAX_ENTITY_GROWTH,
                array_join(tokens, ""),
            )

        return bind_once(
            transform(
                _tokenize(text, rf"{_NON_MARKUP_PATTERN}|&[^;<&\s]++;|[^<&]++"),
                resolve_token,
            ),
            concat_within_limit,
        )

    def parse_declaration(declaration: Column) -> Column:
        value = regexp_replace(declaration, _ENTITY_PATTERN, "$2$3")
        # Escape quotes in plain text so they cannot terminate an enclosing attribute value.
        escaped = replace(
            replace(value, lit('"'), lit("&quot;")), lit("'"), lit("&apos;")
        )
        value = when(value.contains("<"), value).otherwise(escaped)
        return struct(
            regexp_replace(declaration, _ENTITY_PATTERN, "&$1;").alias("reference"),
            value.alias("value"),
        )

    internal_subset = regexp_replace(
        regexp_substr(xml, lit(_INTERNAL_SUBSET_PATTERN)), r"(?s)<!--.*?-->", ""
    )
    body = array_join(split(xml, _INTERNAL_SUBSET_PATTERN, 2), "")
    expanded = bind_once(
        transform(
            regexp_extract_all(internal_subset, lit(_ENTITY_PATTERN), 0),
            parse_declaration,
        ),
        lambda entities: aggregate(
            array_repeat(entities, _MAX_ENTITY_DEPTH), body, expand_once
        ),
    )
    return when(
        xml.contains("<!ENTITY") & internal_subset.isNotNull(), expanded
    ).otherwise(xml)


def _rename_miscased(xml: Column) -> Column:
    """Append an underscore to element and attribute names that match `_MISCASED_NAME_PATTERN`."""

    def rename_in_tag(token: Column) -> Column:
        def rename_unquoted(part: Column) -> Column:
            return when(part.rlike("^[\"']"), part).otherwise(
                regexp_replace(part, _MISCASED_NAME_PATTERN, "$0_")
            )

        parts = transform(
            _tokenize(token, r""""[^"]*+"|'[^']*+'|[^"']++"""), rename_unquoted
        )
        return when(token.rlike("^<[^!?]"), array_join(parts, "")).otherwise(token)

    renamed = array_join(
        transform(
            _tokenize(xml, f"{_NON_MARKUP_PATTERN}|{_TAG_PATTERN}|[^<]++"),
            rename_in_tag,
        ),
        "",
    )
    return when(
        xml.rlike(_MISCASED_PREFILTER_PATTERN) & xml.rlike(_MISCASED_NAME_PATTERN),
        renamed,
    ).otherwise(xml)


def _tokenize(text: Column, pattern: str) -> Column:
    """Split ``text`` into matches of ``pattern``, with each unmatched character as its own token."""
    return regexp_extract_all(text, lit(f"(?s){pattern}|."), 0)


def _extract_agents(xml: Column) -> Column:
    """Extract agents at any nesting depth, in document order. A schema can only match fixed depths."""
    elements = regexp_extract_all(
        xml, lit(f"{_NON_MARKUP_PATTERN}|({_AGENT_ELEMENT_PATTERN})"), 1
    )
    agents_xml = concat(lit("<agents>"), array_join(elements, ""), lit("</agents>"))
    schema = f"`pgterms:agent` {_AGENTS_SCHEMA}, _corrupt_record string"
    return from_xml(agents_xml, schema, _XML_OPTIONS)["pgterms:agent"]


def _describe(ebook: Column, agents: Column) -> Column:
    creators = transform(
        _compact_array(ebook["dcterms:creator"]),
        lambda creator: _resolve_creator(creator, agents),
    )
    format_urls = transform(
        ebook["dcterms:hasFormat"],
        lambda fmt: coalesce(
            fmt["pgterms:file"]["_rdf:about"], array(fmt["_rdf:resource"])
        ),
    )
    return struct(
        ebook["_rdf:about"].alias("about"),
        _compact_array(ebook["dcterms:title"]).alias("titles"),
        _extract_values(ebook["dcterms:language"]).alias("languages"),
        _extract_values(ebook["dcterms:subject"]).alias("subjects"),
        _extract_values(ebook["dcterms:type"]).alias("types"),
        creators.alias("creators"),
        _compact_array(flatten(format_urls)).alias("formats"),
        ebook["dcterms:subject"].isNotNull().alias("has_subject"),
        ebook["dcterms:type"].isNotNull().alias("has_type"),
    )


def _resolve_creator(creator: Column, agents: Column) -> Column:
    inline_agent = first_element(creator["pgterms:agent"])
    agent_ref = creator["_rdf:resource"]
    agent = coalesce(
        inline_agent,
        first_element(F.filter(agents, lambda x: x["_rdf:about"] == agent_ref)),
    )
    return struct(
        coalesce(inline_agent["_rdf:about"], agent_ref).alias("agent"),
        _compact_array(agent["pgterms:name"]).alias("names"),
        _compact_array(agent["pgterms:webpage"]["_rdf:resource"]).alias("webpages"),
    )


def _extract_values(elements: Column) -> Column:
    descriptions = flatten(_compact_array(elements["rdf:Description"]))
    return flatten(_compact_array(descriptions["rdf:value"]))


def _compact_array(items: Column) -> Column:
    """Remove null elements, returning an empty array if the input is null."""
    return coalesce(array_compact(items), array())
