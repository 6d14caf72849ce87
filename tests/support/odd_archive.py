"""A small archive of edge-case rows. All names, texts and corrupt files are synthetic test data."""

from datetime import datetime

from tests.support.builders import (
    BASE_URL,
    agent,
    bundle,
    creator,
    format_element,
    ebook,
    language,
    creator_reference,
    rdf,
    record_path,
    tar_bytes,
    title,
    value_element,
    zip_bytes,
)
from tests.support.tables import day

MAX_ID = 2**63 - 1
EN = language("en")

# The worked example from The TeXbook, Appendix H, then synthetic patterns with word boundaries and two digits.
HYPHEN_PATTERNS = [
    ("hyph", 2, 3),
    ("hen", 2, 2),
    ("hena", 4, 4),
    ("henat", 3, 5),
    ("na", 0, 1),
    ("nat", 1, 2),
    ("tio", 0, 1),
    ("io", 0, 2),
    ("on", 1, 2),
    (".un", 3, 1),
    ("ing.", 0, 3),
    ("éto", 0, 1),
    ("éto", 1, 3),
    ("𝔄b", 1, 1),
]
HYPHEN_EXCEPTIONS = [("table", 2), ("nationhood", 7)]

TEXT_WITH_MARKERS = (
    "Free to copy.\r\nTitle:  River Notes \r\n*** START OF THIS BOOK ***\r\n\r\nA preface.\r\n"
    "CHAPTER I.\r\nDr. Vale saw a nation. Why?  Hyphenation!\r\nCHAPTER II.\r\n"
    "CHAPTER IX.\r\n CHAPTER X.\r\nunending table NATIONHOOD.\r\n***END OF IT\r\nKeep this notice.\r\n"
)
LONG_TEXT = " ".join(
    f"{'banana ' * (n % 7)}hyphenation{' unending' * (n % 41)}." for n in range(130)
)

# (id, path relative to the mirror root, title, author, language, text)
_BOOKS = [
    (1, "1/1.txt", "River notes!", "Vale, A.", "en", TEXT_WITH_MARKERS),
    (1, "1/old/1.txt", "An earlier title", "Vale, A.", "en", "An older issue."),
    (1, "0/old/1.txt", "River notes!", "Vale, A.", "fr", TEXT_WITH_MARKERS),
    (2, "2/2.txt", "Unreadable", "Vale, A.", "en", None),
    (
        2,
        "2/old/2.txt",
        " river\tNOTES! ",
        "Vale, A.",
        "en",
        "Title: River\nIt cost 3.5. Fine. ",
    ),
    (3, "3/3.txt", "", "Vale, Ann", "en", ""),
    (4, "4/4.txt", "", "Vale, Ann", "en", " \t\r\n\x0b\f"),
    (5, "5/5.txt", None, None, "en", "Title: River\nIt cost 3.5. Fine. "),
    (6, "6/6.txt", None, None, "en", " \t\r\n\x0b\f"),
    (
        7,
        "x y/007.txt",
        "Tides, Volume 1",
        None,
        "en",
        "\ufeffTitle: Tides\nEnd.\u00a0Next.\x0bLast? ",
    ),
    (
        8,
        "8/8.txt.bak",
        "Tides — VOL. iv (of 6)",
        None,
        "en",
        "Title: ?!\nSee e.g. Mrs. J. Vale.",
    ),
    (
        9,
        "9/9.txt",
        "Tides",
        None,
        "en",
        "*** END OF A\nx\n*** START OF B\n  CHAPTER I.\nbanana,",
    ),
    (
        10,
        "10.txt",
        "Tides, Volume 2\n",
        "Reed",
        "en",
        "CHAPTER V.\n***  END OF\nCHAPTER I.\n",
    ),
    (
        11,
        "11.txt",
        'A "quoted"\\\r\n#title\x00"',
        "Reed",
        "en",
        "*** START OF\n*** END OF",
    ),
    (
        12,
        "12.txt",
        "None",
        "Reed",
        "en",
        "Title: Tides\ndÉTOnation aa𝔄bbb Река 河流。x.unxxx \x00\ufffd",
    ),
    (13, "13.txt", "Long", "Reed", "en", LONG_TEXT),
    (14, "14.txt", "One token", "Reed", "en", "nation" * 400),
    (15, "15.txt", "Tie", "Reed", "en", "a b c\r*** START OF x"),
    (16, "16.txt", "Other tie", "Reed", "en", "d e f g h"),
    (MAX_ID, f"{MAX_ID}.txt", "Last", "", "en", "Rain fell. Wind rose."),
    (-5, "-5.txt", "Negative", "Reed", "en", "nation " * 12),
    (20, "20.txt", "Upper case", "Moss", "EN", "Not scored."),
    (21, "21.txt", "Padded", "Moss", "en ", "Not scored."),
    (22, "22.txt", "No code", "Moss", None, "Not scored. At all."),
    (23, "23.txt", "Empty code", "Moss", "", "Not scored."),
    (24, "24.txt", "Odd code", "Moss", "a/b=007%", "Not scored."),
    (None, "25.txt", "No id", "Nobody", "en", "Not scored."),
    *(
        (30, f"30/old/{n}/30.txt", "Gazette", "Office", "en", f"Issue {n % 4}. " * 3)
        for n in range(14)
    ),
    # A chain of editions, linked alternately by matching title and matching text.
    *(
        (
            40 + n,
            f"{40 + n}.txt",
            f"Tract {n // 2}",
            "Society",
            "en",
            "a nation " * (n + n % 2),
        )
        for n in range(16)
    ),
]

_HEADER = "title\tauthor\tauthor_wiki\tlanguage\tweblink\tid\t_url\n"


def _mirror_path(path: str) -> str:
    return f"./data/books/{path}"


def _catalog_line(book_id: int, book_title: str, language_code: str = "en") -> str:
    return f"{book_title}\tVale, A.\tNone\t{language_code}\t\t{book_id}\t{_mirror_path(f'{book_id}/{book_id}.txt')}\n"


def _file(path: str, content: bytes | None = b"Rain fell.", days: float = 1) -> tuple:
    return (
        _mirror_path(path),
        path.rsplit("/", 1)[-1],
        len(content or b""),
        day(days),
        content,
    )


def _stored_text_row(path: str, uploaded_at: datetime, text: str | None) -> tuple:
    return f"corpus/data/books/{path}", path.rsplit("/", 1)[-1], uploaded_at, text


def _listing_row(path: str, length: int = 10, days: float = 1) -> tuple:
    return path, path.rsplit("/", 1)[-1], length, day(days)


def _arrival_row(
    arrival_id: int,
    path: str,
    action: str,
    days: float,
    delay_days: float,
    text: str | None,
) -> tuple:
    return (
        arrival_id,
        _mirror_path(path),
        action,
        day(days),
        day(days + delay_days),
        text,
    )


_RDF_RECORDS = {
    0: rdf(0, title("Zero"), EN),
    1: rdf(
        1,
        title(" River &amp; &#13;\nsea "),
        title("Second title"),
        creator("agents/1"),
        creator("agents/2", names=["Reed", "Alias"], pages=["urn:b", "urn:a"]),
        language("fr"),
        EN,
        *(
            value_element("subject", subject)
            for subject in ("Rivers", "Seas", "Rivers")
        ),
        *(value_element("type", media_type) for media_type in ("Sound", "Text")),
        *(
            format_element(f"{BASE_URL}/{name}")
            for name in ("1.zip", "1-8.txt", "1.txt")
        ),
    ),
    2: rdf(
        2,
        "<dcterms:title/>",
        EN,
        format_element("https://books.example.org/files/2.txt"),
    ),
    3: rdf(3, EN, creator("agents/1"), value_element("subject", "Rivers")),
    4: rdf(4, title("No page"), EN, creator("agents/3", pages=[]), creator("agents/1")),
    5: rdf(
        5,
        title("Dangling"),
        EN,
        creator_reference("agents/9"),
        value_element("type", "Image"),
    ),
    7: rdf(
        7,
        title("<![CDATA[</rdf:RDF> a <b>]]>"),
        EN,
        creator_reference("agents/4"),
        creator_reference("agents/4"),
        f"<!-- {agent('agents/4', names=['In a comment'])} -->",
        f"<dcterms:contributor>{agent('agents/4', names=['First'])}</dcterms:contributor>",
        beside=agent("agents/4", names=["Second"]),
    ),
    8: rdf(8, title("Cut off"), EN)[:-12],
    9: None,
    10: "",
    11: rdf(12, title("About another book"), EN),
    12: rdf(
        1,
        title("Wrong one"),
        creator("agents/1"),
        beside=ebook(12, title("Right one"), EN),
    ),
    13: rdf(
        13,
        title("Bilingual"),
        EN,
        EN,
        language("en "),
        "<dcterms:subject/>",
        "<dcterms:type/>",
    ),
    14: rdf(14, title("Overrun"), EN) + "junk",
    15: '<rdf:RDF xmlns:rdf="urn:rdf"/>',
    16: rdf(16, title("No files"), EN, language(""), creator("agents/5", names=[""])),
    17: rdf(17, title("No language"), "<dcterms:language/>", "<dcterms:hasFormat/>"),
    30: rdf(30, title("Gazette"), EN) + "<!-- a closing remark -->\n",
    60: rdf(60, title("Variants"), EN),
    61: rdf(61, title("Latin variant"), EN),
    MAX_ID: rdf(MAX_ID, title("Last"), EN),
    MAX_ID + 1: rdf(MAX_ID + 1, title("Too large"), EN),
    "018": rdf(18, title("Leading zero"), EN),
}

TABLES = {
    "hyphen_patterns": HYPHEN_PATTERNS,
    "hyphen_exceptions": HYPHEN_EXCEPTIONS,
    "raw_catalog": [
        *(
            (book_title, author, None, language_code, None, book_id, _mirror_path(path))
            for book_id, path, book_title, author, language_code, _ in _BOOKS
        ),
        *[
            (
                "River notes!",
                "Vale, A.",
                "urn:vale",
                "en",
                "urn:link",
                1,
                _mirror_path("1/1.txt"),
            )
        ]
        * 2,
        (None, "A", "", "en", None, 1, _mirror_path("1/1.txt")),
        ("River notes!", None, "urn:vale", "en", None, 1, _mirror_path("1/1.txt")),
        (
            "Shared file",
            "Vale, Ann",
            "urn:vale",
            "en",
            None,
            17,
            _mirror_path("1/1.txt"),
        ),
        (
            "Not stored",
            "Vale, Ann",
            "urn:ann",
            "en",
            None,
            18,
            _mirror_path("18/18.txt"),
        ),
        (
            "Foreign prefix",
            "Ann V.",
            "urn:ann",
            "en",
            None,
            19,
            "corpus/data/books/13.txt",
        ),
        ("No location", "Moss", "", "en", None, 26, None),
        ("Two codes", "Moss", None, "de", None, 22, _mirror_path("22.txt")),
        (None,) * 7,
    ],
    "book_texts": [
        *(
            _stored_text_row(path, day(7 * (n % 4), microseconds=-(n % 3)), text)
            for n, (_, path, _, _, _, text) in enumerate(_BOOKS)
        ),
        _stored_text_row("orphan", day(-20_000), "In no catalog."),
    ],
    "rdf_files": [
        *((record_path(book_id), xml) for book_id, xml in _RDF_RECORDS.items()),
        ("cache/epub/19/pg20.rdf", rdf(19, title("Misfiled"), EN)),
        (record_path(1) + ".bak", _RDF_RECORDS[1]),
    ],
    "feed_archives": [
        (
            "a.zip",
            day(2),
            bundle(
                ("cache/epub", None),
                (record_path(3), rdf(3, title("Overwritten"), EN)),
                (record_path(3), rdf(3, title("Now titled"), EN)),
                (record_path(99), rdf(99, title("Loses the tie"), EN)),
                ("README", b"caf\xe9"),
            ),
        ),
        (
            "b.zip",
            day(2),
            bundle((record_path(99), rdf(99, title("New"), EN)), (record_path(0), "")),
        ),
        (
            "c.zip",
            day(1),
            bundle(
                (record_path(3), rdf(3, title("Older"))),
                (record_path(2), _RDF_RECORDS[2]),
            ),
        ),
        ("cut.zip", day(3), bundle((record_path(1), ""))[:-9]),
        (
            "cut-tar.zip",
            day(3),
            zip_bytes(tar_bytes((record_path(1), ""), (record_path(2), ""))[:700]),
        ),
        ("empty.zip", day(3), bundle()),
    ],
    "mirror_files": [
        _file("1/1.txt", TEXT_WITH_MARKERS.encode(), days=30),
        _file("1/old/1.txt", b"\xef\xbb\xbfRevised.\r\nTwice.\n\r", days=30),
        _file("1/1-8.txt", b"caf\xe9"),
        _file("2/2.txt", days=30),
        _file("3/3.txt", None, days=30),
        _file("a-b/12.txt", b"nation \xed\xa0\x80 \xf0\x9f"),
        _file("x y/007.txt", "détonation".encode(), days=-1),
        _file("12.old.txt", b""),
        _file("0.txt", None),
        _file("60/60-0.txt", "\ufeff\ufeffunending détonation".encode()),
        _file("60/60-8.txt"),
        _file("60/060-0.txt"),
        _file("61/61-0.txt", None),
        _file("61/old/61-0.txt"),
        _file("61/61-8.txt", "détonation".encode("latin-1")),
        *(_file(f"30/old/{n}/30.txt", b"Issue." * n) for n in range(10, 30)),
        *map(
            _file,
            (
                "4.txt",
                "5.txt",
                "8.txt",
                "9.txt",
                "10.txt",
                "11.txt",
                "13.txt.bak",
                "14.txt",
            ),
        ),
        *map(
            _file,
            (
                "15.txt",
                "17.txt",
                "18.txt",
                "99.txt",
                f"{MAX_ID}.txt",
                f"{MAX_ID + 1}.txt",
            ),
        ),
        *map(
            _file,
            (
                "+1.txt",
                "1_0.txt",
                "١.txt",
                "1 .txt",
                "readme.txt",
                "_notes.txt",
                "1.TXT",
                "1.zip",
            ),
        ),
        ("/elsewhere/1.txt", "1.txt", 3, day(1), b"Far"),
    ],
    "source_listing": [
        _listing_row("4.txt"),
        _listing_row("5.txt", days=2),
        _listing_row("8.txt", length=3_000_000_000),
        _listing_row("9.txt", length=12, days=0),
        _listing_row("1.zip", days=2),
        *map(
            _listing_row,
            ("new/a/70.txt", "new/a/70.zip", "new/b/71.txt.bak", "/new//72.txt"),
        ),
    ],
    "catalog_batches": [
        (
            "a",
            day(0),
            _HEADER
            + _catalog_line(1, "First")
            + "\n"
            + _catalog_line(2, '"Two\t""lines""\n"'),
        ),
        (
            "b",
            day(4),
            _HEADER
            + _catalog_line(1, "Loses")
            + _catalog_line(1, "Second")
            + _catalog_line(3, ' 5" \\ '),
        ),
        (
            "c",
            day(4),
            _HEADER + _catalog_line(2, "None", "None") + _catalog_line(3, '""') * 2,
        ),
        ("d", day(2), "_url\tshelf\tid\n./data/books/1/1.txt\tx\t001\n./new.txt\t\t70"),
        ("e", day(20), _HEADER + _catalog_line(1, "First") + _catalog_line(2, "", "")),
        ("f", day(21), _HEADER + _catalog_line(1, "First")),
        (
            "damaged",
            day(5),
            f'id\t"_url"\n+1\ta\n1_0\ta\n{MAX_ID + 1}\ta\n1\tNone\n1\n1\ta\tb\n'
            '8\tkept\n9\t"open\n9\tlost\n',
        ),
        (
            "same",
            day(6),
            "title\tauthor\tlanguage\tid\t_url\nLong\tReed\ten\t13\t./data/books/13.txt\n",
        ),
        ("header only", day(6), _HEADER),
        ("no header", day(6), _catalog_line(1, "Lost") * 2),
        ("empty", day(6), ""),
    ],
    "text_arrivals": [
        *[_arrival_row(1, "1/1.txt", "put", 0, 1, "A new nation.")] * 2,
        _arrival_row(2, "1/1.txt", "delete", 3, 0, None),
        _arrival_row(3, "1/1.txt", "put", 2, 33, "Late. And old."),
        _arrival_row(4, "1/1.txt", "put", 2, 33.001, "Too late to match."),
        _arrival_row(5, "2/2.txt", "put", 4, 0, "Readable now."),
        _arrival_row(6, "2/2.txt", "put", 4, -18, "Wins the tie. "),
        _arrival_row(7, "2/2.txt", "put", 9, 0, None),
        _arrival_row(8, "2/2.txt", "move", 9, 0, "Unknown action."),
        _arrival_row(9, "3/3.txt", "delete", 6.999, 0, "A delete with a text."),
        _arrival_row(10, "18/18.txt", "put", 7, 1.001, ""),
        _arrival_row(11, "16.txt", "put", 7, 0, "i j k l m"),
        _arrival_row(12, "new.txt", "put", 8, 5, "Received second."),
        _arrival_row(13, "new.txt", "put", 9, 0, "Received first."),
        _arrival_row(14, "new.txt", "put", 9, 0, "Received together."),
        _arrival_row(15, "22.txt", "put", 1, 0, "Gone soon."),
        _arrival_row(16, "22.txt", "delete", 2, 0, None),
        (17, "/elsewhere/1.txt", "put", day(1), day(1), "Outside the mirror."),
        *(
            _arrival_row(30 + n, "30/old/3/30.txt", "put", n // 2, n % 3, "nation " * n)
            for n in range(12)
        ),
    ],
    "level_labels": [
        *((40 + n, 2 + n // 2) for n in range(16)),
        *[
            (1, 5),
            (1, 5),
            (1, 8),
            (2, None),
            (2, 0),
            (3, 17),
            (3, 16),
            (5, 1),
            (13, 9),
            (999, 4),
        ],
    ],
    "word_divisions": [
        ("nation", "na-tion"),
        ("banana", "ba-na-na"),
        ("absent", "ab-sent"),
        ("a", "a"),
    ],
    "documents": [
        (1, TEXT_WITH_MARKERS, "en"),
        (2, None, "en"),
        (3, "", "en"),
        (4, "rhYthm  été\nqueue psst", "en"),
        (5, "Skipped.", "EN"),
        (6, "Skipped.", None),
    ],
}

# A store that violates its key constraints, with duplicate keys and a null key.
DIRTY_STORE = {
    "hyphen_patterns": HYPHEN_PATTERNS,
    "raw_catalog": [
        *(
            ("T", None, None, "en", None, n, _mirror_path(f"{n}.txt"))
            for n in (1, 1, 2, 3, 4, 5, None)
        ),
        ("T", None, None, "en", None, 2, _mirror_path("old/2.txt")),
        ("T", None, None, "en", None, 6, None),
        ("T", None, None, "en", None, 7, "corpus/data/books/1.txt"),
    ],
    "book_texts": [
        _stored_text_row("1.txt", day(0), "One."),
        *(
            _stored_text_row("2.txt", day(0), text)
            for text in ("Hidden by its null twin.", None)
        ),
        _stored_text_row("old/2.txt", day(0), "Two words."),
        *[_stored_text_row("3.txt", day(0), None)] * 2,
        *[_stored_text_row("4.txt", day(0), "It has four words.")] * 2,
        (None, "6.txt", day(0), "No key."),
    ],
}
DIRTY_STORE_GAPS = [
    ("2", "null_text"),
    ("3", "null_text"),
    ("5", "not_stored"),
    (None, "not_stored"),
    ("6", "no_store_key"),
    ("7", "no_store_key"),
]
