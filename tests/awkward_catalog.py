"""A small test catalog in which nearly every value is an edge case and most keys collide."""

import csv
import io
import random
from datetime import date, datetime

from reelmart.sources.csv_exports import HEADER
from tests.support import BOM

# All names, texts and replies are synthetic test data, and many are deliberately malformed.
NAMES = [
    "Alex Anchor",
    "Alex  Anchor",
    "Alex Reed",
    "Kit Anchor",
    "Zoë Núñez",
    "Zoe\N{COMBINING DIAERESIS} Nunez",
    "ZOE NUNEZ",
    "Łucja Større-Weiß",
    "Cy de la Cruz",
    " Mono",
    "Mono",
    "Майя Зайцева",
    "ガブリエル",
    'Pat "Pip" O\'Hara & Co~*',
    "Long" * 70,
    "",
]
GENRES = ["Dramas", "dramas", "Kids", "Café Sketches", ""]
COUNTRIES = [
    "Brazil",
    "Brazil,",
    " brazil",
    "Côte Bleue",
    "CÔTE BLEUE",
    "Japan",
    ",",
    "",
]
TITLES = [
    "Eta",
    "eta ",
    " E  TA",
    "NA",
    "",
    'A "b", c\\',
    "Two\r\nlines\r",
    "🎬" * 255,
    "x" * 256,
]
TYPES = [
    "Movie",
    "Movie",
    "TV Show",
    "TV Show",
    "movie",
    "A type of title that is too long",
]
RATINGS = ["PG-13", "R", "TV-MA", " r", "NR", "74 min", "", "Not yet rated"]
DURATIONS = [
    "90 min",
    "90 min\n",
    "1 Season",
    "2 seasons",
    "3",
    "1h 30m",
    "12345 min",
    "９ min",
    "",
]
DATES = [
    "March 5, 2021",
    " MARCH 31, 2021 ",
    "2019-09-09",
    "February 30, 2019",
    "2021-03-05\n",
    "0000-01-01",
    "March 5, 21",
    "soon",
    "",
]
GENDERS = ["female", "female", "female", "male", "Female", "unknown", " ", ""]
BODIES = [
    '{"data":{"FGNL":{"gender":"female"}}}',
    '{"data":{"ALT":{"gender":"female"},"FGNL":{"gender":"m\\u0061le"}}}',
    '{\n "data": {"FGNL": {"gender": ""}}\n}',
    '{"data":{"FGNL":{"gender":7}}}',
    '{"data":{"FGNL":{"gender":"female"}}',
    '{"data":{"FGNL":{"gender":"female"}}} and more',
    '{"data":{"fgnl":{"gender":"male"}}}',
    "null",
    "",
]
TIMES = [datetime(2025, 1, 1, 23, 59), datetime(2025, 1, 2), datetime(2025, 3, 9, 13)]
YEARS = [1950, 2015, 2015, 2018, 2019, 2030]
DAYS = [date(2019, 9, 30), date(2020, 1, 31), date(2021, 1, 1), date(2021, 9, 1)]
# Keys cover negative, zero and consecutive values, and values far beyond double precision.
KEYS = [-7, *range(28), 2**61, 2**61 + 1]


def generate_edge_case_tables(seed=1):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)

    def choice_or_null(values):
        return None if rng.random() < 0.12 else rng.choice(values)

    def make_delimited_list(values, max_items):
        return choice_or_null(
            [", ".join(rng.choices(values, k=rng.randint(1, max_items)))]
        )

    def make_title():
        return {
            "title": choice_or_null(TITLES),
            "title_type": choice_or_null(TYPES),
            "director": choice_or_null(["Ann Lee", "Ann Lee, Bo Ek", ""]),
            "release_year": choice_or_null(YEARS),
            "rating": choice_or_null(RATINGS),
            "duration": choice_or_null(DURATIONS),
            "description": choice_or_null(["A tale.", "", '#1,\n\n"quoted"']),
        }

    def make_record(row_ord):
        return make_title() | {
            "row_ord": row_ord,
            "source_id": choice_or_null(["s1", "s2", "S2", "s3", "s4", ""]),
            "cast_names": make_delimited_list(NAMES, 4),
            "country": make_delimited_list(COUNTRIES, 2),
            "listed_in": make_delimited_list(GENRES, 2),
            "date_added": choice_or_null(DATES),
            "exported_at": choice_or_null(TIMES),
        }

    def make_actor(actor_id, name):
        first_name, _, last_name = name.partition(" ")
        return (
            actor_id,
            choice_or_null([name]),
            choice_or_null([first_name]),
            choice_or_null([last_name.replace(" ", "")]),
            choice_or_null(GENDERS),
        )

    def make_foreign_keys():
        return (
            choice_or_null([*KEYS[3:], 99]),
            choice_or_null([*KEYS, 1, 1, 99]),
            choice_or_null(range(1, 9)),
            choice_or_null(range(1, 12)),
        )

    def make_csv_export():
        buffer = io.StringIO()
        writer = csv.writer(buffer)
        header = rng.sample(list(HEADER), len(HEADER))
        writer.writerow(header)
        for record in map(make_record, range(6)):
            row = [record[HEADER[name]] for name in header]
            writer.writerow(rng.choice([row, row, row, row[:4], [*row, ""], []]))
        return buffer.getvalue()

    first_export = make_csv_export()
    file_contents = [
        first_export,
        BOM + make_csv_export(),
        make_csv_export() + '"cut',
        first_export,
        "title\nEta",
        "\n",
        "",
        None,
    ]
    request_keys = [
        "Alex+Anchor",
        "Zoe+Nunez",
        "Lucja+Storre-Weiss",
        "Майя+Зайцева",
        "ガブリエル",
        "",
        "?",
    ]
    replies = [
        (
            reply_id,
            key,
            choice_or_null([200, 200, 200, 500]),
            choice_or_null(BODIES),
            rng.choice(TIMES),
        )
        for reply_id, key in enumerate(request_keys * 5)
    ]
    updates = [
        (
            update_id,
            rng.choice(KEYS[:9] + [99]),
            choice_or_null(GENDERS),
            rng.choice(TIMES),
        )
        for update_id in range(25)
    ]
    same_cast_facts = [
        (show_id, actor_id, 1, 1) for show_id in (50, 51) for actor_id in (2, 3, 4)
    ]
    facts = [make_foreign_keys() for _ in range(220)] + same_cast_facts
    return {
        "catalog_files": [
            (KEYS[-i], "titles.csv", None, text) for i, text in enumerate(file_contents)
        ],
        "catalog_titles": [
            make_record(row_ord) for row_ord in rng.sample(KEYS, len(KEYS))
        ],
        "star_titles": [
            make_title() | {"show_id": key, "date_added": choice_or_null(DAYS)}
            for key in KEYS
        ],
        "star_actors": [make_actor(key, name) for key, name in zip(KEYS, NAMES * 2)],
        "star_genres": list(enumerate([*GENRES, "Kids", None])),
        "star_countries": list(enumerate([*COUNTRIES, "Japan", None])),
        "star_facts": [(3 * i - 9, *fact) for i, fact in enumerate(facts + facts[:20])],
        "fact_batches": [
            (i // 2, choice_or_null(range(690, 760)), *make_foreign_keys())
            for i in range(60)
        ],
        "name_replies": replies + replies[:5],
        "label_updates": updates + updates[:5],
    }
