r"""Parse CSV text (RFC 4180) into records and cells.

Records end in ``\n`` or ``\r\n``. A quote is special only at the start of a cell, and backslashes
are always literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.text import full_match

# A cell is a sequence of quoted segments (a doubled quote joins two), followed by unquoted text.
# Possessive quantifiers keep matching linear in time and avoid stack overflows on long cells.
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CLOSED_CELL = rf'(?:"[^"]*+")*+(?!"){_UNQUOTED_TEXT}'
_ANY_CELL = rf'(?:"[^"]*+"?+)*+{_UNQUOTED_TEXT}'

_SKIPPED_BEFORE_RECORD = r"(?:\A\x{FEFF})?+(?:\r?\n)*+"
_NEXT_RECORD = rf"\G{_SKIPPED_BEFORE_RECORD}(?!\z)({_ANY_CELL}(?:,{_ANY_CELL})*+)"
_NEXT_CELL = r',((?:"[^"]*+")*+[^,]*+)'
_NEXT_QUOTED_PIECE = r'\G"([^"]*+)"(?=("?))'


def split_records(content: Column | str) -> Column:
    """Split file content into raw records, skipping empty lines and a leading byte-order mark.

    If a quote is never closed, the last record contains the rest of the file.
    """
    return F.regexp_extract_all(content, F.lit(_NEXT_RECORD))


def split_cells(record: Column) -> Column:
    """Split a record into an array of unquoted cells."""

    def unquote(cell: Column) -> Column:
        unquoted = F.regexp_replace(cell, _NEXT_QUOTED_PIECE, "$1$2")
        return F.when(cell.startswith('"'), unquoted).otherwise(cell)

    cells = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_NEXT_CELL))
    return F.transform(cells, unquote)


def has_unclosed_quote(record: Column) -> Column:
    """Check whether a record ends inside a quoted cell."""
    return ~full_match(record, f"{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+")
