"""A small synthetic test catalogue in which nearly every row is an edge case."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    TABLE_SCHEMAS,
    make_arrow_table,
    make_authors,
    numbered,
    record,
)

START = datetime(2022, 3, 30, 8)
LONG_TITLE = "an endless harry potter sequel " * 40

RECORDS = [
    record(
        title="Harry Potter One",
        record_key="/books/B1",
        latest_revision=1,
        genres=["Fiction"],
    ),
    record(
        title="Harry Potter One",
        record_key="/books/B1",
        latest_revision=1,
        genres=["Fiction"],
    ),
    record(
        title="Harry Potter 1", record_key="/books/B1", latest_revision=None, drop_id=2
    ),
    record(record_key="/books/B2", latest_revision=2**40, genres=[], drop_id=2),
    record(record_key="/books/B2", latest_revision=2**40, genres=None, drop_id=3),
    record(record_key="/books/B3", genres=["a", "b"], drop_id=3),
    record(record_key="/books/B3", genres=["b", "a"], drop_id=1),
    record(
        record_key="", title=" ", authors=[], genres=[None, "", "Fiction", "Fiction"]
    ),
    record(
        title=LONG_TITLE,
        authors=[None, {"key": None}, {"key": "/authors/A2"}],
        drop_id=9,
    ),
    record(
        title="100% \\ under_score\n📖",
        authors=[{"key": "/authors//authors/A3"}],
        drop_id=-4,
    ),
    record(
        authors=[{"key": "/authors/"}, {"key": "/a/A1"}],
        languages=[None, {"key": "/l/x"}],
    ),
    record(
        authors=make_authors("A1", "A2", "A1", "ｚ", "😀"), publish_date=" mar 2022?"
    ),
    record(
        authors=make_authors("A4", "A5"), number_of_pages=2**31 - 1, publish_date="1950"
    ),
    record(authors=make_authors("A5", "A6"), number_of_pages=2**31 - 1, title="Atlas"),
    record(number_of_pages=2**31),
    record(
        number_of_pages=20,
        isbn_10=["0-306-40615-2", None, "", "080442957x", "0306406153"],
    ),
    record(
        number_of_pages=-1, isbn_13=["978 0306406157", "9770306406158", "0306406152"]
    ),
    record(
        title="",
        isbn_13=["9780804429573", "9791090636071"],
        isbn_10=["9780306406157 (pbk.)"],
    ),
    record(title=None, isbn_10=["9791090636071"], isbn_13=[], name="Ada Ross"),
    record(authors=None, isbn_13=["9781861972712"], personal_name=" "),
    *(
        record(publish_date=date_str, drop_id=2)
        for date_str in (
            None,
            "",
            " ",
            "February 29, 1995",
            "feb 29, 2000",
            "25/04/1995",
            "[1995]",
        )
    ),
    record(publish_date="n.d.", copyright_date="©1949, 1987"),
    record(publish_date="c1901", copyright_date="1987"),
    record(publish_date=None, copyright_date="19870"),
    {
        "record_key": "/authors/A1",
        "name": "",
        "personal_name": "Ross, Ada",
        "latest_revision": 2,
    },
    {"record_key": "/authors/A1", "name": "A. Ross"},
    {"record_key": "/authors/A1", "latest_revision": 9},
    {"record_key": "/authors/", "name": "Nobody"},
    {},
]

EDIT_TIMESTAMPS = [
    START,
    START - timedelta(microseconds=1),
    START - timedelta(hours=24),
    START - timedelta(hours=36),
    None,
    datetime(1969, 12, 31, 23),
]


def _make_book(**overrides) -> dict:
    defaults = {
        "title": "Tides",
        "author_id": "A1",
        "publish_year": 1999,
        "number_of_pages": 100,
    }
    return defaults | overrides


BOOKS = [
    *[_make_book()] * 8,
    _make_book(genres=[]),
    _make_book(genres=[None]),
    _make_book(
        genres=["Fiction", "Fiction.", " FICTION", "Fiction", "..."], publish_year=2000
    ),
    _make_book(
        genres=["Fiction", "Maps", ""],
        publish_year=2001,
        languages=["x", "y", "x", None],
    ),
    _make_book(
        genres=["Maps", "😀", "ｚ"],
        publish_year=2021,
        languages=[None],
        publish_country="",
    ),
    _make_book(
        genres=["Maps"], publish_year=-5, number_of_pages=-3, publish_country="qa "
    ),
    _make_book(
        genres=["Maps"], publish_year=None, number_of_pages=None, publish_country="qa"
    ),
    _make_book(
        number_of_pages=2**31 - 1, genres=["Maps", "Maps"], publishers=["P", "P", None]
    ),
    _make_book(number_of_pages=2**31 - 1, genres=["Maps"], author_id=None, title=None),
    _make_book(
        title="TIDES!", author_id="", publish_country="qa", publishers=["P", "Q", ""]
    ),
    _make_book(title="", author_id="/a/A1", publish_country="qa", publishers=[]),
    _make_book(
        title="?!", author_id="a1", isbn_10=["0-306-40615-2"], isbn_13=["9780306406157"]
    ),
    _make_book(
        title=None, isbn_10=["9780306406157", None], isbn_13=["080442957X", "junk"]
    ),
    *(
        _make_book(title=title, author_id="A2", publish_year=2000 + i)
        for i, title in enumerate(
            (
                "Harry Potter One",
                "harry potter one",
                "Harry Potter Ones",
                "Harry Pottre One",
                "Harry Potter 📖ne",
                "100% \\ under_score",
                LONG_TITLE,
                LONG_TITLE[:700] + LONG_TITLE[701:],
            )
        )
    ),
    {},
    {},
]

_VALID_LINE = json.dumps(record(title="Harry Potter é"))
LINES = [
    (1, _VALID_LINE),
    (1, _VALID_LINE),
    (2, _VALID_LINE),
    (3, _VALID_LINE),
    (3, ""),
    (3, "   "),
    (4, "null"),
    (4, "42"),
    (4, _VALID_LINE[:-1]),
    (4, _VALID_LINE + " junk"),
    (4, _VALID_LINE + _VALID_LINE),
    (9, "null"),
    (9, " {} "),
    (9, json.dumps(record(title=1984, publish_date=1984, weight=1.0, in_print=True))),
    (9, json.dumps(record(number_of_pages="100", weight=2, notes={"title": "x"}))),
    (9, json.dumps(record(number_of_pages=100.5, weight="3", notes="[x]"))),
    (
        9,
        json.dumps(record(authors=["/authors/A1", {"key": "/authors/A2"}], notes=None)),
    ),
    (
        9,
        json.dumps(
            record(authors=[None, {"role": "editor"}], genres="Maps", Title="x")
        ),
    ),
    (9, json.dumps(record(authors={"key": "/authors/A1"}, number_of_pages=None))),
    (
        9,
        json.dumps(record(latest_revision=2**40, languages=[], genres=[None, 'a"b\\'])),
    ),
]

DROPS = [
    (1, START - timedelta(days=3)),
    (2, START),
    (3, START + timedelta(microseconds=1)),
    (5, START + timedelta(days=2)),
    (-4, START + timedelta(hours=12)),
]

PHRASES = [
    "harry potter",
    "HARRY POTTER",
    "e",
    "100%",
    "_",
    "\\",
    "📖",
    ".",
    "one one",
    " ",
    "",
    None,
]


def write_catalogue(output_dir: Path, empty: bool = False) -> Path:
    """Write the five tables to `output_dir` as Parquet, with no rows if `empty` is true."""
    rows_by_table = {
        "dump_records": [
            row | {"last_modified": EDIT_TIMESTAMPS[i % len(EDIT_TIMESTAMPS)]}
            for i, row in enumerate(numbered(RECORDS))
        ],
        "stored_books": BOOKS,
        "dump_lines": [
            {"line_id": line_id, "drop_id": drop_id, "line": line}
            for line_id, (drop_id, line) in enumerate(LINES)
        ],
        "dump_drops": [
            {"drop_id": drop_id, "file_name": f"{drop_id}.json", "landed_at": landed_at}
            for drop_id, landed_at in DROPS
        ],
        "title_phrases": [
            {"phrase_id": phrase_id, "phrase": phrase}
            for phrase_id, phrase in enumerate(PHRASES)
        ],
    }
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table([] if empty else rows_by_table[name], schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir
