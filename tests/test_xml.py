"""XML edge cases are handled as a strict parser would handle them. The malformed documents are synthetic."""

from shelfgrade.plans import metadata
from tests.support import brute_force as model
from tests.support.builders import language, rdf, record_path, title
from tests.support.tables import assert_same_rows, write_archive


def with_entity_declarations(entities: str, document: str) -> str:
    return document.replace("<rdf:RDF", f"<!DOCTYPE rdf:RDF [{entities}]>\n<rdf:RDF")


def test_entities_trailing_content_and_case_sensitivity_match_reference_model(
    spark, tmp_path
):
    nested_entities = """<!-- <!ENTITY sea "no"> ] --><!ENTITY sea 'the "Sea"'><!ENTITY all "Of &sea; &amp; $1]">"""
    documents = [
        with_entity_declarations('<!ENTITY sea "Sea">', rdf(0, title("The &sea;"))),
        with_entity_declarations(
            nested_entities, rdf(1, title("&all;<![CDATA[&sea;]]>"))
        ),
        with_entity_declarations(
            f'<!ENTITY n "2"><!ENTITY t "{title("Whole")}">', rdf("&n;", "&t;")
        ),
        with_entity_declarations('<!ENTITY loop "&loop;">', rdf(3, title("&loop;"))),
        with_entity_declarations('<!ENTITY sea "Sea">', rdf(4, title("&other;"))),
        rdf(5, title("T")) + "<![CDATA[x]]>",
        rdf(6, title("<![CDATA[</rdf:RDF> <!ENTITY]]>")) + "<!-- fine -->",
        rdf(7, "<dcterms:Title>Wrong</dcterms:Title>"),
        rdf(
            8,
            "<DCterms:title xmlns:DCterms='urn:x'/>",
            title("a dcterms:Title <![CDATA[<dcterms:Title>]]>"),
        ),
        rdf(9, title("T"), language("en").replace("Description", "description")),
        rdf(10, title("T")).replace("rdf:about", "rdf:About"),
    ]
    rdf_files = {
        record_path(book_id): document for book_id, document in enumerate(documents)
    }
    expected = [
        (book_id, record["status"], *record["fields"])
        for book_id, record in model.records(rdf_files).items()
    ]
    assert_same_rows(
        metadata.book_records(
            spark, write_archive(tmp_path, rdf_files=rdf_files.items())
        ),
        expected,
    )


def test_external_entities_and_entity_bombs_are_malformed(spark, tmp_path):
    (tmp_path / "private").write_text("Not to be read")
    nested_entities = "".join(
        f'<!ENTITY e{n + 1} "{f"&e{n};" * 100}">' for n in range(6)
    )
    rdf_files = {
        record_path(1): with_entity_declarations(
            f'<!ENTITY x SYSTEM "file://{tmp_path}/private">', rdf(1, title("&x;"))
        ),
        record_path(2): with_entity_declarations(
            f'<!ENTITY e0 "{"ha" * 500}">{nested_entities}', rdf(2, title("&e2;"))
        ),
    }
    records_df = metadata.book_records(
        spark, write_archive(tmp_path, rdf_files=rdf_files.items())
    )
    assert_same_rows(records_df.select("status"), [("malformed_metadata",)] * 2)


def test_triples_use_consistent_node_ids_across_rdf_syntax_forms(spark, tmp_path):
    document = rdf(
        1,
        title(" T ") * 2,
        '<dcterms:issued rdf:datatype="urn:date"/><dcterms:creator rdf:nodeID="a"/>',
        '<dcterms:subject rdf:parseType="Resource"><rdf:value>Sea</rdf:value></dcterms:subject>',
        beside='<rdf:Description rdf:nodeID="a" pgterms:name="Vale"/><pgterms:file/>',
    )
    root = write_archive(
        tmp_path,
        rdf_files=[("sound", document), ("cut", document[:-9]), ("null", None)],
    )
    expected = [
        ("ebooks/1", "rdf:type", "pgterms:ebook", False, None),
        ("ebooks/1", "dcterms:title", " T ", True, None),
        ("ebooks/1", "dcterms:issued", "", True, "urn:date"),
        ("ebooks/1", "dcterms:creator", "_:a", False, None),
        ("ebooks/1", "dcterms:subject", "_:#1", False, None),
        ("_:#1", "rdf:value", "Sea", True, None),
        ("_:a", "pgterms:name", "Vale", True, None),
        ("_:#2", "rdf:type", "pgterms:file", False, None),
    ]
    assert_same_rows(
        metadata.metadata_triples(spark, root, f"{root}/out").drop("path"), expected
    )
    assert_same_rows(
        spark.read.parquet(f"{root}/out/unreadable_documents").select("path"),
        [("cut",), ("null",)],
    )
