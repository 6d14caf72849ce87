"""Test data builders for metadata records, bundles and directory trees."""

import io
import tarfile
import zipfile
from collections.abc import Mapping
from pathlib import Path

BASE_URL = "http://books.example.org/files"


def rdf(book: int | str, *children: str, beside: str = "") -> str:
    """Build an RDF/XML document for one book, with optional sibling elements in ``beside``."""
    return (
        '<?xml version="1.0" encoding="utf-8"?>\n'
        '<rdf:RDF xmlns:rdf="urn:rdf" xmlns:dcterms="urn:dcterms" xmlns:pgterms="urn:pgterms">\n'
        f"{ebook(book, *children)}{beside}</rdf:RDF>\n"
    )


def ebook(book: int | str, *children: str) -> str:
    return f'<pgterms:ebook rdf:about="ebooks/{book}">\n{"\n".join(children)}\n</pgterms:ebook>\n'


def title(text: str) -> str:
    return f"<dcterms:title>{text}</dcterms:title>"


def value_element(tag: str, value: str) -> str:
    description = f'<rdf:Description><rdf:value rdf:datatype="urn:code">{value}</rdf:value></rdf:Description>'
    return f"<dcterms:{tag}>{description}</dcterms:{tag}>"


def language(code: str) -> str:
    return value_element("language", code)


def agent(about: str, names=("Vale, A.",), pages=("https://example.org/vale",)) -> str:
    children = [f"<pgterms:name>{name}</pgterms:name>" for name in names]
    children += [f'<pgterms:webpage rdf:resource="{page}"/>' for page in pages]
    return f'<pgterms:agent rdf:about="{about}">{"".join(children)}</pgterms:agent>'


def creator(about: str, **agent_kwargs) -> str:
    return f"<dcterms:creator>{agent(about, **agent_kwargs)}</dcterms:creator>"


def creator_reference(about: str) -> str:
    return f'<dcterms:creator rdf:resource="{about}"/>'


def format_element(url: str) -> str:
    return f'<dcterms:hasFormat><pgterms:file rdf:about="{url}"/></dcterms:hasFormat>'


def record_path(book: int | str) -> str:
    return f"cache/epub/{book}/pg{book}.rdf"


def tar_bytes(*members: tuple[str, str | bytes | None]) -> bytes:
    """Build a tar archive from ``(name, content)`` pairs. Members whose content is None become directories."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as tar:
        for name, content in members:
            data = content.encode() if isinstance(content, str) else content or b""
            info = tarfile.TarInfo(name)
            info.type = tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buffer.getvalue()


def zip_bytes(content: bytes, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        zip_file.writestr("records.tar", content)
    return buffer.getvalue()


def bundle(*members: tuple[str, str | bytes | None]) -> bytes:
    return zip_bytes(tar_bytes(*members))


def write_files(root: Path, files: Mapping[str, str | bytes]) -> None:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
