"""Compare jobs that read XML, bundles or raw bytes against plain-Python reference implementations."""

import itertools
import re
from collections import Counter, defaultdict

from shelfgrade.plans import (
    cataloguing,
    formulas,
    metadata,
    mirror,
    reports,
    scoring,
    store,
    weekly,
)
from shelfgrade.plans.corpus_sql import ENGLISH_BOOKS
from shelfgrade.streaming.metadata import stream_metadata_records
from tests.support import brute_force as model
from tests.support.brute_force import first
from tests.support.tables import assert_same_rows, run_sql, read_table_rows


def get_first_book_by_path(root: str) -> dict[str, dict | None]:
    return {
        path: first(model.ebooks(xml) or ())
        for path, xml in model.metadata_tree(root).items()
    }


def read_stored_texts(root: str) -> dict[str, str | None]:
    return {key: text for key, _, _, text in read_table_rows(root, "book_texts")}


def test_unpack_metadata_feed(spark, archive):
    tree = {
        path: (None, xml) for path, xml in model.metadata_tree(archive).items()
    } | model.get_unpacked_files(archive)
    expected = [(path, *version) for path, version in tree.items()]
    assert_same_rows(metadata.unpack_metadata_feed(spark, archive), expected)


def test_parse_rdf_books(spark, archive):
    fields = ("about", "titles", "languages", "creators", "formats")
    expected = [
        (path, book is not None, *(book and book[field] for field in fields))
        for path, book in get_first_book_by_path(archive).items()
    ]
    assert_same_rows(metadata.parse_rdf_books(spark, archive), expected)


def test_metadata_triples(spark, archive):
    tree = model.metadata_tree(archive)
    expected = [
        (path, *statement)
        for path, xml in tree.items()
        for statement in model.statements(xml)
    ]
    assert_same_rows(metadata.metadata_triples(spark, archive), expected)


def test_book_records(spark, archive):
    records = model.records(model.metadata_tree(archive))
    expected = [
        (book_id, record["status"], *record["fields"])
        for book_id, record in records.items()
    ]
    assert_same_rows(metadata.book_records(spark, archive), expected)


def test_metadata_changes(spark, archive):
    field_names = ("status", *model.CATALOG_FIELDS)
    old, new = (
        {
            (book_id, name): value
            for book_id, record in model.records(
                model.metadata_tree(archive, with_bundles)
            ).items()
            for name, value in zip(
                field_names, (record["status"], *record["fields"]), strict=True
            )
        }
        for with_bundles in (False, True)
    )
    expected = [
        (*key, old.get(key), value)
        for key, value in new.items()
        if old.get(key) != value
    ]
    assert_same_rows(metadata.metadata_changes(spark, archive), expected)


def test_stream_metadata_records(spark, archive):
    files = model.get_unpacked_files(archive)
    records = model.records({path: xml for path, (_, xml) in files.items()})
    expected = [
        (book_id, files[record["path"]][0], record["status"], *record["fields"])
        for book_id, record in records.items()
    ]
    assert_same_rows(stream_metadata_records(spark, archive), expected)


def test_metadata_completeness(spark, archive):
    groups = {("(all)", "(all)"): []}
    for book in filter(None, get_first_book_by_path(archive).values()):
        book_type = [*book["types"], "(none)"][0]
        language = ["(none)", *book["languages"]][-1]
        for group in ((book_type, language), (book_type, "(all)"), ("(all)", "(all)")):
            groups.setdefault(group, []).append(book)
    expected = [
        (
            *group,
            len(books),
            *(
                sum(not book[field] for book in books)
                for field in ("titles", "creators", "has_subject")
            ),
            sum(len(book["creators"]) > 1 for book in books),
            sum(model.weblink(book) is None for book in books),
        )
        for group, books in groups.items()
    ]
    assert_same_rows(metadata.metadata_completeness(spark, archive), expected)


def test_creator_directory(spark, archive):
    entries_by_agent = defaultdict(list)
    for book in filter(None, get_first_book_by_path(archive).values()):
        for creator in book["creators"]:
            book_agents = [entry["agent"] for entry in book["creators"]]
            entries_by_agent[creator["agent"]].append(
                {**creator, "about": book["about"], "listed": book_agents}
            )
    expected = [
        (
            agent,
            min((name for entry in entries for name in entry["names"]), default=None),
            min(
                (page for entry in entries for page in entry["webpages"]), default=None
            ),
            len({entry["about"] for entry in entries}),
            len(
                {entry["about"] for entry in entries if set(entry["listed"]) != {agent}}
            ),
            len({entry["about"] for entry in entries if entry["listed"][-1] != agent}),
        )
        for agent, entries in entries_by_agent.items()
    ]
    assert_same_rows(metadata.creator_directory(spark, archive), expected)


def test_hidden_english_books(spark, archive):
    file_counts = Counter(file["id"] for file in model.get_accepted_files(archive))
    records = model.records(model.metadata_tree(archive))
    books = {
        book_id: record["book"]
        for book_id, record in records.items()
        if record["status"] == "ok"
    }
    expected = [
        (
            book_id,
            book["titles"][0],
            book["languages"][-1],
            ",".join(book["languages"]),
            file_counts[book_id],
        )
        for book_id, book in books.items()
        if "en" in book["languages"] and book["languages"][-1] != "en"
    ]
    assert_same_rows(metadata.hidden_english_books(spark, archive), expected)


def test_build_catalog(spark, archive):
    expected = map(model.catalog_row, model.get_accepted_files(archive))
    assert_same_rows(cataloguing.build_catalog(spark, archive), expected)


def test_build_catalog_lenient(spark, archive):
    tolerated = ("ok", "incomplete_creator")
    expected = [
        (*model.catalog_row(file), file["verdict"] != "ok")
        for file in model.classify_files(archive, tolerated=tolerated)
        if file["verdict"] in tolerated
    ]
    assert_same_rows(cataloguing.build_catalog_lenient(spark, archive), expected)


def test_catalog_rejects(spark, archive):
    expected = [
        (file["path"], file["id"], file["verdict"])
        for file in model.classify_files(archive)
        if file["verdict"] not in ("ok", "no_text_name")
    ]
    assert_same_rows(cataloguing.catalog_rejects(spark, archive), expected)


def test_limit_catalog(spark, archive):
    sorted_files = sorted(
        model.get_accepted_files(archive), key=lambda file: (file["id"], file["path"])
    )
    assert_same_rows(
        cataloguing.limit_catalog(spark, archive),
        map(model.catalog_row, sorted_files[:10]),
    )


def test_catalog_funnel(spark, archive):
    stages = {"listed": model.classify_files(archive)}
    reject_reasons = {
        "text_name": "no_text_name",
        "not_variant": "variant_file",
        "numeric_id": "bad_id",
    }
    for stage, reason in reject_reasons.items():
        stages[stage] = [
            file for file in list(stages.values())[-1] if file["verdict"] != reason
        ]
    stages["catalogued"] = model.get_accepted_files(archive)
    stages["english"] = [
        file for file in stages["catalogued"] if file["language"] == "en"
    ]
    stages["chosen"] = model.select_preferred_copies(stages["english"])
    expected = [
        (stage_number, stage, len(files), sum(file["length"] for file in files))
        for stage_number, (stage, files) in enumerate(stages.items(), 1)
    ]
    assert_same_rows(cataloguing.catalog_funnel(spark, archive), expected)


def test_publish_texts(spark, archive):
    stored_texts = read_stored_texts(archive)

    def get_expected_outcome(file: dict) -> tuple:
        if file["key"] in stored_texts:
            return "exists", model.sha256(stored_texts[file["key"]])
        if file["content"] is None:
            return "unreadable", None
        return "uploaded", model.sha256(file["content"].decode(errors="replace"))

    files = [file for file in model.get_accepted_files(archive) if file["key"]]
    expected = [
        (file["key"], file["id"], file["language"], *get_expected_outcome(file))
        for file in files
    ]
    assert_same_rows(store.publish_texts(spark, archive), expected)


def test_republish_changed_texts(spark, archive):
    mirror_files = {
        f"corpus/{row[0][2:]}": row[3:]
        for row in read_table_rows(archive, "mirror_files")
    }
    expected = []
    for key, _, uploaded_at, text in read_table_rows(archive, "book_texts"):
        modified_at, content = mirror_files.get(key, (None, None))
        if content is not None and modified_at > uploaded_at:
            old_hash = model.sha256(text)
            new_hash = model.sha256(content.decode(errors="replace"))
            expected.append(
                (
                    key,
                    "same_text" if old_hash == new_hash else "replaced",
                    old_hash,
                    new_hash,
                )
            )
    assert_same_rows(store.republish_changed_texts(spark, archive), expected)


def test_score_variant_only_books(spark, archive):
    scorer = model.Scorer.of(archive)
    catalogued_ids = {file["id"] for file in model.get_accepted_files(archive)}
    files_by_name = defaultdict(list)
    for path, name, _, _, content in read_table_rows(archive, "mirror_files"):
        if content is not None:
            files_by_name[name].append(("/old/" in path, name, path, content))
    expected = []
    for book_id, record in model.records(model.metadata_tree(archive)).items():
        candidates = (
            files_by_name[f"{book_id}-0.txt"] + files_by_name[f"{book_id}-8.txt"]
        )
        if candidates and record["fields"][3] == "en" and book_id not in catalogued_ids:
            _, name, path, content = min(candidates)
            text = content.decode(
                "latin-1" if name.endswith("-8.txt") else "utf-8-sig", "replace"
            )
            expected.append((book_id, path, *scorer.score(text)))
    assert_same_rows(scoring.score_variant_only_books(spark, archive), expected)


def test_compare_encoding_variants(spark, archive):
    texts = {
        path: content
        and content.decode(
            "latin-1" if name.endswith("-8.txt") else "utf-8-sig", "replace"
        )
        for path, name, _, _, content in read_table_rows(archive, "mirror_files")
    }
    expected = []
    for path, variant_text in texts.items():
        if match := re.fullmatch(r"(.*/)(0|[1-9][0-9]*)-[08]\.txt", path):
            main_path = f"{match[1]}{match[2]}.txt"
            text_pair = [variant_text, texts.get(main_path)]
            outcomes = {
                "no_main_file": main_path not in texts,
                "unreadable": None in text_pair,
                "same_text": len({text or "" for text in text_pair}) == 1,
                "same_words": len(
                    {
                        tuple(re.findall(r"\S+", text or "", re.ASCII))
                        for text in text_pair
                    }
                )
                == 1,
                "different": True,
            }
            expected.append((path, int(match[2]), next(filter(outcomes.get, outcomes))))
    expected = [row for row in expected if row[1] <= model.MAX_BIGINT]
    assert_same_rows(mirror.compare_encoding_variants(spark, archive), expected)


def test_find_abbreviations(spark, archive):
    word_counts = Counter()
    period_counts = Counter()
    break_counts = Counter()
    for text in run_sql(archive, ENGLISH_BOOKS)["text"].to_pylist():
        for index_from_end, sentence in enumerate(reversed(model.sentences(text))):
            tokens = [
                "".join(chars) for _, chars in itertools.groupby(sentence, str.isalpha)
            ]
            word_counts.update(filter(str.isalpha, tokens))
            period_counts.update(
                word
                for word, next_token in itertools.pairwise(tokens)
                if next_token.startswith(".")
            )
            break_counts.update(
                tokens[-2:-1] if index_from_end and tokens[-1] == "." else []
            )
    expected = [
        (word, n, period_counts[word], break_counts[word])
        for word, n in word_counts.items()
        if period_counts[word] / n >= 0.95
    ]
    assert_same_rows(
        formulas.find_abbreviations(spark, archive, least_uses=1), expected
    )


def test_subject_readability(spark, archive):
    records = model.records(model.metadata_tree(archive))
    scores_by_subject = defaultdict(list)
    for row in scoring.score_corpus(spark, archive).collect():
        book = records.get(int(row.id), {}).get("book")
        if book and ("Text" in book["types"] or not book["has_type"]):
            for subject in set(book["subjects"] or ["(none)"]):
                scores_by_subject[subject].append(row)
    expected = []
    for subject, rows in scores_by_subject.items():
        sentences, words, syllables = (
            sum(row[column] for row in rows) for column in (1, 2, 3)
        )
        grades = [row.grade_level for row in rows]
        pooled_grade = 0.39 * words / sentences + 11.8 * syllables / words - 15.59
        expected.append(
            (subject, len(rows), words, pooled_grade, min(grades), max(grades))
        )
    assert_same_rows(reports.subject_readability(spark, archive), expected)


def test_weekly_refresh(spark, archive):
    files = [
        file
        for file in model.get_accepted_files(archive, with_bundles=True)
        if file["key"]
    ]
    readable_files = [file for file in files if file["content"] is not None]
    texts = {
        file["key"]: file["content"].decode(errors="replace") for file in readable_files
    }
    texts |= read_stored_texts(archive)
    english_files = [
        file
        for file in files
        if file["language"] == "en" and texts.get(file["key"]) is not None
    ]
    scorer = model.Scorer.of(archive)
    preferred_copies = model.select_preferred_copies(english_files)
    expected = [
        (str(file["id"]), *scorer.score(texts[file["key"]]))
        for file in preferred_copies
    ]
    assert_same_rows(weekly.weekly_refresh(spark, archive), expected)


def test_score_live_store(spark, archive):
    texts = model.build_live_store(archive)
    scorer = model.Scorer.of(archive)
    catalog = read_table_rows(archive, "raw_catalog") + [
        *map(model.catalog_row, model.get_accepted_files(archive))
    ]
    copies = [
        {
            "id": book_id,
            "key": f"corpus/{location[2:]}",
            "preference": ("/old/" in location, location),
        }
        for *_, language, _, book_id, location in catalog
        if language == "en"
        and book_id is not None
        and (location or "").startswith("./")
    ]
    expected = []
    for copy in model.select_preferred_copies(
        [entry for entry in copies if texts.get(entry["key"], [None])[-1] is not None]
    ):
        origin, text = texts[copy["key"]]
        after_start = re.split(r"\n\*\*\* *START OF.*", f"\n{text}", maxsplit=1)[-1]
        body = re.split(r"\n\*\*\* *END OF", after_start)[0].strip(" \t\n\x0b\f\r")
        expected.append(
            (
                str(copy["id"]),
                copy["key"],
                origin,
                *scorer.score(text),
                scorer.score(body)[3],
            )
        )
    assert_same_rows(scoring.score_live_store(spark, archive), expected)
