"""Write CSV files without altering field values."""

from pyspark.sql import DataFrame

from reelmart.sources.folders import Folder

# By default, Spark escapes quotes with backslashes, trims whitespace and drops NUL characters.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: Folder) -> DataFrame:
    """Write quoted CSV files with a header to a new folder, and return the rows read back.

    CSV does not distinguish empty strings from missing values: both are read back as null.
    """
    df.write.csv(folder.path, quoteAll=True, **_CSV_OPTIONS)
    return folder.spark.read.csv(
        folder.path, schema=df.schema, multiLine=True, **_CSV_OPTIONS
    )
