"""Brute-force Python reference implementations of logic that cannot be expressed in SQL."""

import hashlib
import io
import itertools
import re
import tarfile
import zipfile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support.builders import BASE_URL
from tests.support.tables import read_table_rows

MAX_BIGINT = 2**63 - 1
CATALOG_FIELDS = ("title", "author", "author_wiki", "language", "weblink")


class Scorer:
    """Computes sentence, word and syllable counts and readability scores for a single text."""

    def __init__(self, patterns, exceptions, margins=(2, 3)):
        self.left, self.right = margins
        self.exceptions = dict(exceptions)
        self.patterns = {}
        for letters, gap, weight in patterns:
            self.patterns.setdefault(letters, []).append((gap, weight))
        self.sizes = {len(letters) for letters in self.patterns}

    @classmethod
    def of(cls, root: str) -> "Scorer":
        return cls(
            read_table_rows(root, "hyphen_patterns"),
            read_table_rows(root, "hyphen_exceptions"),
        )

    def matches(self, word: str) -> set[tuple[int, str, int, int]]:
        """Return ``(position, letters, gap, weight)`` for each pattern that weights a gap within the margins."""
        padded = f".{word}."
        substrings = {
            (start, padded[start : start + size])
            for start in range(len(padded))
            for size in self.sizes
        }
        return {
            (start + gap - 1, letters, gap, weight)
            for start, letters in substrings
            for gap, weight in self.patterns.get(letters, ())
            if self.left <= start + gap - 1 <= len(word) - self.right
        }

    def pieces(self, token: str) -> int:
        word = token.lower()
        weights = {}
        for position, _, _, weight in self.matches(word):
            weights[position] = max(weight, weights.get(position, 0))
        return self.exceptions.get(
            word, 1 + sum(weight % 2 for weight in weights.values())
        )

    def syllables(self, text: str) -> int:
        return sum(map(self.pieces, text.split(" ")))

    def score(self, text: str) -> tuple:
        s = len(sentences(text))
        w = text.count(" ") + 1
        y = self.syllables(text)
        return (
            s,
            w,
            y,
            0.39 * w / s + 11.8 * y / w - 15.59,
            206.835 - w / s - 84.6 * y / w,
        )


def sentences(text: str) -> list[str]:
    segments = [""]
    for index, char in enumerate(text):
        preceding = text[max(0, index - 4) : index]
        is_abbreviation = re.search(r"(\w\.\w.|[A-Z][a-z]\.)\Z", preceding, re.ASCII)
        if (
            char in " \t\n\x0b\f\r"
            and preceding.endswith((".", "?"))
            and not is_abbreviation
        ):
            segments.append("")
        else:
            segments[-1] += char
    return segments


def sha256(text: str | None) -> str | None:
    return None if text is None else hashlib.sha256(text.encode()).hexdigest()


def first(items):
    return next(iter(items), None)


def ebooks(xml: str | None) -> list[dict] | None:
    """Parse the books in a metadata document. Return None if the XML is malformed."""
    try:
        document = minidom.parseString(xml or "")
    except ExpatError:
        return None

    def find_all(nodes, *tags):
        for tag in tags:
            nodes = [
                child
                for node in nodes
                for child in node.childNodes
                if child.nodeName == tag
            ]
        return nodes

    def get_texts(nodes):
        text_types = (minidom.Node.TEXT_NODE, minidom.Node.CDATA_SECTION_NODE)
        return [
            "".join(
                part.data for part in node.childNodes if part.nodeType in text_types
            )
            for node in nodes
        ]

    def get_attributes(nodes, name):
        return [node.getAttribute(name) for node in nodes if node.hasAttribute(name)]

    def parse_creator(node):
        inline_agents = find_all([node], "pgterms:agent")[:1]
        agent_uri = first(
            get_attributes(inline_agents, "rdf:about")
            + get_attributes([node], "rdf:resource")
        )
        all_agents = document.getElementsByTagName("pgterms:agent")
        resolved = (
            inline_agents
            or [
                agent
                for agent in all_agents
                if agent.getAttribute("rdf:about") == agent_uri
            ][:1]
        )
        return {
            "agent": agent_uri,
            "names": get_texts(find_all(resolved, "pgterms:name")),
            "webpages": get_attributes(
                find_all(resolved, "pgterms:webpage"), "rdf:resource"
            ),
        }

    return [
        {
            "about": first(get_attributes([node], "rdf:about")),
            "titles": get_texts(find_all([node], "dcterms:title")),
            "creators": [
                parse_creator(creator)
                for creator in find_all([node], "dcterms:creator")
            ],
            "formats": get_attributes(
                find_all([node], "dcterms:hasFormat", "pgterms:file"), "rdf:about"
            ),
            **{
                f"{tag}s": get_texts(
                    find_all([node], f"dcterms:{tag}", "rdf:Description", "rdf:value")
                )
                for tag in ("language", "subject", "type")
            },
            **{
                f"has_{tag}": bool(find_all([node], f"dcterms:{tag}"))
                for tag in ("subject", "type")
            },
        }
        for node in document.getElementsByTagName("pgterms:ebook")
    ]


def statements(xml: str | None) -> set[tuple]:
    """Parse the triples in an RDF/XML document. Return an empty set if the XML is malformed."""
    triples = set()
    blank_node_ids = itertools.count(1)

    def get_child_elements(node):
        return [
            child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE
        ]

    def get_node_id(node, uri_attribute: str) -> str | None:
        if node.hasAttribute(uri_attribute):
            return node.getAttribute(uri_attribute)
        return (
            f"_:{node.getAttribute('rdf:nodeID')}"
            if node.hasAttribute("rdf:nodeID")
            else None
        )

    def parse_node(node) -> str:
        subject = get_node_id(node, "rdf:about")
        subject = f"_:#{next(blank_node_ids)}" if subject is None else subject
        if node.tagName != "rdf:Description":
            triples.add((subject, "rdf:type", node.tagName, False, None))
        for predicate in get_child_elements(node):
            objects = {
                get_node_id(predicate, "rdf:resource"),
                *map(parse_node, get_child_elements(predicate)),
            } - {None}
            triples.update(
                (subject, predicate.tagName, value, False, None) for value in objects
            )
            if not objects:
                text = "".join(
                    part.data
                    for part in predicate.childNodes
                    if isinstance(part, minidom.Text)
                )
                triples.add(
                    (
                        subject,
                        predicate.tagName,
                        text,
                        True,
                        predicate.getAttribute("rdf:datatype") or None,
                    )
                )
        return subject

    if ebooks(xml) is not None:
        for top_level_node in get_child_elements(
            minidom.parseString(xml).documentElement
        ):
            parse_node(top_level_node)
    return triples


def weblink(book: dict) -> str | None:
    return first(
        link for link in book["formats"] if BASE_URL in link and ".txt" in link
    )


def records(xml_by_path: dict, tolerated: tuple[str, ...] = ("ok",)) -> dict[int, dict]:
    """Map each book ID to its ``status``, parsed ``book`` and tuple of catalog ``fields``."""
    records_by_id = {}
    for path, xml in xml_by_path.items():
        match = re.fullmatch(r"cache/epub/([0-9]+)/pg\1\.rdf", path)
        if not match or str(int(match[1])) != match[1] or int(match[1]) > MAX_BIGINT:
            continue
        books = ebooks(xml)
        book = first(
            candidate
            for candidate in books or ()
            if candidate["about"] == f"ebooks/{match[1]}"
        )
        if books is None:
            status = "malformed_metadata"
        elif not book or not book["titles"]:
            status = "missing_title"
        elif all(
            creator["names"] and creator["webpages"] for creator in book["creators"]
        ):
            status = "ok"
        else:
            status = "incomplete_creator"
        fields = (None,) * len(CATALOG_FIELDS)
        if status in tolerated:
            author = first(reversed(book["creators"])) or {"names": [], "webpages": []}
            field_values = (
                book["titles"],
                author["names"],
                author["webpages"],
                reversed(book["languages"]),
            )
            fields = (*map(first, field_values), weblink(book))
        records_by_id[int(match[1])] = {
            "status": status,
            "book": book,
            "fields": fields,
            "path": path,
        }
    return records_by_id


def get_unpacked_files(root: str) -> dict[str, tuple[str, str]]:
    """Map each file path to the source bundle and text of its latest version."""
    files = {}
    for archive_path, _, content in sorted(
        read_table_rows(root, "feed_archives"), key=lambda row: row[1::-1]
    ):
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(content))
            tar_bytes = zip_file.read(zip_file.namelist()[0])
        except zipfile.BadZipFile:
            continue
        if tar_bytes.endswith(bytes(1024)):
            tar = tarfile.open(fileobj=io.BytesIO(tar_bytes))
            for member in filter(tarfile.TarInfo.isfile, tar):
                files[member.name] = archive_path, tar.extractfile(
                    member
                ).read().decode(errors="replace")
    return files


def metadata_tree(root: str, with_bundles: bool = False) -> dict[str, str | None]:
    xml_by_path = dict(read_table_rows(root, "rdf_files"))
    return xml_by_path | {
        path: xml for path, (_, xml) in get_unpacked_files(root).items() if with_bundles
    }


def classify_files(
    root: str, with_bundles: bool = False, tolerated: tuple[str, ...] = ("ok",)
) -> list[dict]:
    """Return each mirror file with its ``id``, catalog fields and validation status (``verdict``)."""
    records_by_id = records(metadata_tree(root, with_bundles), tolerated)
    files = []
    for path, name, length, _, content in read_table_rows(root, "mirror_files"):
        stem = name.partition(".")[0]
        book_id, record = None, {}
        if ".txt" not in name:
            status = "no_text_name"
        elif "-" in name:
            status = "variant_file"
        elif not (stem.isascii() and stem.isdigit() and int(stem) <= MAX_BIGINT):
            status = "bad_id"
        else:
            book_id = int(stem)
            record = records_by_id.get(book_id, {})
            status = record.get("status", "missing_metadata")
        fields = dict(
            zip(
                CATALOG_FIELDS,
                record.get("fields", (None,) * len(CATALOG_FIELDS)),
                strict=True,
            )
        )
        key = f"corpus/{path[2:]}" if path.startswith("./") else None
        location = {
            "path": path,
            "name": name,
            "key": key,
            "preference": ("/old/" in path, path),
        }
        attributes = {
            "id": book_id,
            "verdict": status,
            "length": length,
            "content": content,
        }
        files.append(fields | location | attributes)
    return files


def get_accepted_files(root: str, with_bundles: bool = False) -> list[dict]:
    return [
        file for file in classify_files(root, with_bundles) if file["verdict"] == "ok"
    ]


def catalog_row(file: dict) -> tuple:
    return (*(file[name] for name in CATALOG_FIELDS), file["id"], file["path"])


def select_preferred_copies(files: list[dict]) -> list[dict]:
    least_preferred_first = sorted(
        files, key=lambda file: file["preference"], reverse=True
    )
    return list({file["id"]: file for file in least_preferred_first}.values())


def build_live_store(root: str) -> dict[str, tuple[str, str | None]]:
    """Map each key to its origin and text after upserting new and changed files."""
    files = {
        f"corpus/{path[2:]}": (modified, content.decode(errors="replace"))
        for path, _, _, modified, content in read_table_rows(root, "mirror_files")
        if path.startswith("./") and content is not None
    }
    texts = {
        file["key"]: ("uploaded", files[file["key"]][1])
        for file in get_accepted_files(root)
        if file["key"] in files
    }
    for key, _, uploaded_at, text in read_table_rows(root, "book_texts"):
        modified, mirror_text = files.get(key, (uploaded_at, text))
        texts[key] = (
            ("replaced", mirror_text)
            if modified > uploaded_at and mirror_text != text
            else ("stored", text)
        )
    return texts
