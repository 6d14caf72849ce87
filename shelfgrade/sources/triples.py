"""Parse arbitrary RDF/XML into triples. Nodes can nest to any depth, which a fixed schema cannot represent."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched, count
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

_TRIPLES_SCHEMA = (
    "path string, subject string, predicate string, object string, is_literal boolean, datatype string, "
    "reason string"
)
_ROW_ARROW_TYPE = pa.struct(
    {
        **dict.fromkeys(("path", "subject", "predicate", "object"), pa.string()),
        "is_literal": pa.bool_(),
        **dict.fromkeys(("datatype", "reason"), pa.string()),
    }
)
_ROWS_PER_BATCH = 20_000
# RDF/XML syntax attributes. Any other prefixed attribute is shorthand for a property element.
_SYNTAX_ATTRIBUTE_PREFIXES = (
    "xml:",
    "xmlns:",
    "rdf:about",
    "rdf:nodeID",
    "rdf:ID",
    "rdf:resource",
    "rdf:datatype",
    "rdf:parseType",
)


def read_triples(files: DataFrame) -> DataFrame:
    """Parse each ``(path, rdf_xml)`` row into distinct triples, or one row with a ``reason`` if parsing fails.

    Namespace prefixes are not expanded and URIs are not resolved. Anonymous blank nodes are labeled ``_:#``
    plus a per-file sequence number. Each file is parsed within its partition, so there is no shuffle.
    """
    return files.select("path", make_valid_utf8("rdf_xml").alias("rdf_xml")).mapInArrow(
        _parse_batches, _TRIPLES_SCHEMA
    )


@dataclass
class _PropertyElement:
    """An open property element. ``text`` is set to None when its object is a node rather than a literal."""

    subject: str
    predicate: str
    datatype: str | None
    text: list[str] | None = field(default_factory=list)


class _TripleParser:
    """Parses alternating node and property elements. Open nodes are stored on the stack by identifier."""

    def __init__(self):
        self.statements: dict[tuple, None] = {}
        self._open: list[str | _PropertyElement | None] = []
        self._unnamed = count(1)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1] if self._open else None
        if isinstance(parent, str):
            self._open.append(self._start_property(parent, tag, attributes))
        elif self._open or tag != "rdf:RDF":
            node = self._name(attributes, "rdf:about")
            self._describe(node, attributes, parent)
            if tag != "rdf:Description":
                self._state(node, "rdf:type", tag)
            self._open.append(node)
        else:
            self._open.append(None)

    def text(self, data: str) -> None:
        if (
            isinstance(element := self._open[-1], _PropertyElement)
            and element.text is not None
        ):
            element.text.append(data)

    def end(self, _: str) -> None:
        if (
            isinstance(element := self._open.pop(), _PropertyElement)
            and element.text is not None
        ):
            self._state(
                element.subject,
                element.predicate,
                "".join(element.text),
                True,
                element.datatype,
            )

    def _start_property(
        self, subject: str, tag: str, attributes: dict[str, str]
    ) -> str | _PropertyElement:
        element = _PropertyElement(subject, tag, attributes.get("rdf:datatype"))
        has_nested_properties = attributes.get("rdf:parseType") == "Resource"
        if has_nested_properties or attributes.keys() & {"rdf:resource", "rdf:nodeID"}:
            node = self._name(attributes, "rdf:resource")
            self._describe(node, attributes, element)
            if has_nested_properties:
                return node
        return element

    def _name(self, attributes: dict[str, str], uri_attribute: str) -> str:
        if uri_attribute in attributes:
            return attributes[uri_attribute]
        return (
            f"_:{attributes['rdf:nodeID']}"
            if "rdf:nodeID" in attributes
            else f"_:#{next(self._unnamed)}"
        )

    def _describe(
        self, node: str, attributes: dict[str, str], parent: _PropertyElement | None
    ) -> None:
        if parent:
            self._state(parent.subject, parent.predicate, node)
            parent.text = None
        for name, value in attributes.items():
            if ":" in name and not name.startswith(_SYNTAX_ATTRIBUTE_PREFIXES):
                self._state(node, name, value, name != "rdf:type")

    def _state(
        self,
        subject: str,
        predicate: str,
        value: str,
        is_literal: bool = False,
        datatype: str | None = None,
    ) -> None:
        self.statements[subject, predicate, value, is_literal, datatype] = None


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for file in batch.to_pylist()
        for row in _parse_document(**file)
    )
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ROW_ARROW_TYPE))


def _parse_document(path: str, rdf_xml: str | None) -> list[tuple]:
    handler = _TripleParser()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = handler.start, handler.end
    parser.CharacterDataHandler = handler.text
    try:
        parser.Parse(rdf_xml or "", True)
    except expat.ExpatError as error:
        return [(path, None, None, None, None, None, str(error))]
    return [(path, *statement, None) for statement in handler.statements]
