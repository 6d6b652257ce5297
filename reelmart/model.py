"""The star schema: four dimensions around one fact table.

The fact table is factless (it has no measures). Each row links a title to a genre, a country and a
cast member, so a title has one row for every combination of the three.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

FILM = "Movie"
TV_SHOW = "TV Show"

FEMALE = "female"
MALE = "male"
# Sentinel label for an actor whose gender lookup failed.
LOOKUP_FAILED = " "


@dataclass(frozen=True, eq=False, kw_only=True)
class Table:
    """The definition of a table in the star schema.

    Attributes:
        kind: The entity that a row represents, as named in reports.
        name: The table's name in a warehouse or database.
        source: The table's name in a folder of plain Parquet tables.
        columns: The SQL type of each column. The first column is the primary key.
        required: The columns that audits expect to be populated.
        widths: The maximum length of each text column in a relational database, in characters.
        parents: The tables referenced by its foreign key constraints in a relational database.
    """

    kind: str
    name: str
    source: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    widths: Mapping[str, int] = field(default_factory=dict)
    parents: tuple["Table", ...] = ()

    @property
    def key(self) -> str:
        """The primary key column."""
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        """The columns as a DDL string."""
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class Dimension(Table):
    """A dimension table. Facts reference it by a foreign key with the same name as its primary key.

    Attributes:
        name_column: The column that holds a dimension member's name.
        list_column: The multi-valued catalog column that members are extracted from, if any.
    """

    name_column: str
    list_column: str | None = None


TITLES = Dimension(
    kind="title",
    name="dim_title",
    source="star_titles",
    columns={
        "show_id": "bigint",
        "title": "string",
        "title_type": "string",
        "director": "string",
        "release_year": "int",
        "rating": "string",
        "duration": "string",
        "date_added": "date",
        "description": "string",
    },
    required=("title", "release_year", "rating", "duration", "date_added"),
    widths={
        "title": 255,
        "title_type": 20,
        "director": 255,
        "rating": 10,
        "duration": 20,
    },
    name_column="title",
)
GENRES = Dimension(
    kind="genre",
    name="dim_genre",
    source="star_genres",
    columns={"listed_in_id": "bigint", "listed_in": "string"},
    required=("listed_in",),
    widths={"listed_in": 255},
    name_column="listed_in",
    list_column="listed_in",
)
COUNTRIES = Dimension(
    kind="country",
    name="dim_country",
    source="star_countries",
    columns={"country_id": "bigint", "country": "string"},
    required=("country",),
    widths={"country": 255},
    name_column="country",
    list_column="country",
)
ACTORS = Dimension(
    kind="actor",
    name="dim_actor",
    source="star_actors",
    columns={
        "actor_id": "bigint",
        "full_name": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
    },
    required=("full_name", "first_name", "last_name"),
    widths={"full_name": 255, "first_name": 255, "last_name": 255, "gender": 255},
    name_column="full_name",
    list_column="cast_names",
)

LIST_DIMENSIONS = (GENRES, COUNTRIES, ACTORS)
DIMENSIONS = (TITLES, *LIST_DIMENSIONS)

FOREIGN_KEYS = (TITLES.key, ACTORS.key, GENRES.key, COUNTRIES.key)
FACTS = Table(
    kind="fact",
    name="fact_title",
    source="star_facts",
    columns=dict.fromkeys(("id", *FOREIGN_KEYS), "bigint"),
    required=FOREIGN_KEYS,
    parents=DIMENSIONS,
)

# In load order: facts must be published after the dimension rows they reference.
STAR_TABLES = (*DIMENSIONS, FACTS)

# The star schema's DataFrames, keyed by table definition: ``star[FACTS]``.
Star = Mapping[Table, DataFrame]
