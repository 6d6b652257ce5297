"""Reconciliation against the legacy loader, which inferred nulls and matched titles by text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.model import FACTS
from reelmart.plans.loading.export import CatalogExport
from reelmart.plans.loading.loader import load_export
from reelmart.session import run_in_parallel
from reelmart.sources.csv_exports import HEADER
from reelmart.sources.folders import Folder
from reelmart.sources.warehouse import Warehouse, compute_fingerprint

# The default pandas NA values, which the legacy loader therefore read as null.
LEGACY_NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
_TEXT_COLUMNS = [column for column in HEADER.values() if column != "release_year"]


def replace_null_tokens(records: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """Replace text values that exactly match one of the tokens with null."""
    return records.replace(list(tokens), None, _TEXT_COLUMNS) if tokens else records


def compare_loads(records: DataFrame, folder: Folder) -> DataFrame:
    """Run the standard and legacy loads, and return the titles with nulled values or different fact counts.

    The stars are written to ``standard`` and ``legacy`` in a subfolder named after the records' fingerprint.
    """
    label = compute_fingerprint(records)
    export = CatalogExport(records)
    exports = {
        "standard": export,
        "legacy": CatalogExport(replace_null_tokens(records, LEGACY_NULL_TOKENS)),
    }

    def load_and_count_facts(mode: str) -> DataFrame:
        warehouse = Warehouse(folder.spark, (folder / label / mode).path)
        load_export(exports[mode], warehouse, label, match_on_title=mode == "legacy")
        return (
            warehouse.read(FACTS.name)
            .groupBy("show_id")
            .agg(F.count("*").alias(f"{mode}_facts"))
        )

    num_nulled = F.size(
        F.filter(F.array(*_TEXT_COLUMNS), lambda value: value.isin(*LEGACY_NULL_TOKENS))
    )
    titles = export.offsets().select(
        F.col("titles_before").alias("show_id"),
        "title",
        num_nulled.alias("nulled_cells"),
    )
    for fact_counts in run_in_parallel(folder.spark, load_and_count_facts, exports):
        titles = titles.join(fact_counts, "show_id", "left")
    return titles.fillna(0).where(
        (F.col("nulled_cells") > 0) | (F.col("standard_facts") != F.col("legacy_facts"))
    )
