"""Refresh a star schema from an export, replacing the facts of the revised titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.model import DIMENSIONS, FACTS, LIST_DIMENSIONS, TITLES, Dimension, Star
from reelmart.operators.joins import lookup_join
from reelmart.operators.numbering import RowOrder, next_key
from reelmart.plans.loading import revisions
from reelmart.plans.loading.export import CatalogExport, with_typed_date
from reelmart.plans.loading.loader import read_star
from reelmart.session import run_in_parallel
from reelmart.sources.scratch import ScratchTable
from reelmart.sources.warehouse import Warehouse, compute_fingerprint


def refresh_star(records: DataFrame, star: Star, warehouse: Warehouse) -> Star:
    """Upsert each title and rebuild its facts from its latest record, and return the written star.

    The dimensions are updated first, which is idempotent on restart. The facts are then replaced in a
    single write, so no title is ever partially replaced. Records without a title go to ``untitled_records``.
    """
    label = f"refresh-{compute_fingerprint(records)}"
    if warehouse.has(FACTS.name, label):
        return read_star(warehouse)
    warehouse.append(
        "untitled_records", revisions.find_untitled_records(records), label
    )
    warehouse.seed({dimension.name: star[dimension] for dimension in LIST_DIMENSIONS})

    with ScratchTable(_assign_title_keys(records, star)) as latest_records:
        export = CatalogExport(latest_records.rows)

        def update_dimension(dimension: Dimension) -> None:
            if dimension is TITLES:
                df = with_typed_date(latest_records.rows).select(*TITLES.columns)
                warehouse.merge(TITLES.name, df, TITLES.key, initial=star[TITLES])
            else:
                df = export.new_members(
                    dimension, star[dimension], _get_next_unused_key(star, dimension, 1)
                )
                warehouse.append(dimension.name, df)

        list(run_in_parallel(warehouse.spark, update_dimension, DIMENSIONS))
        unchanged_facts = lookup_join(
            star[FACTS], latest_records.rows.select(TITLES.key), TITLES.key, "left_anti"
        )
        new_facts = export.facts(
            read_star(warehouse, LIST_DIMENSIONS),
            None,
            next_key(star[FACTS], FACTS.key, 0),
        )
        warehouse.replace(FACTS.name, unchanged_facts.unionByName(new_facts), label)
    return read_star(warehouse)


def _assign_title_keys(records: DataFrame, star: Star) -> DataFrame:
    """Return the latest record for each title, with its existing ``show_id`` or a newly assigned one."""
    list_columns = (dimension.list_column for dimension in LIST_DIMENSIONS)
    latest_records = revisions.match_latest_records(
        records, star[TITLES], *list_columns
    )
    unmatched = latest_records.filter(F.isnull(TITLES.key)).drop(TITLES.key)
    new_titles = RowOrder(unmatched, "row_ord").number(
        unmatched, TITLES.key, _get_next_unused_key(star, TITLES, 0)
    )
    return latest_records.filter(F.isnotnull(TITLES.key)).unionByName(new_titles)


def _get_next_unused_key(star: Star, dimension: Dimension, first_key: int) -> int:
    """Return a key above all dimension keys and fact foreign keys, so orphaned facts never match a new row."""
    key = dimension.key
    return next_key(
        star[dimension].select(key).union(star[FACTS].select(key)), key, first_key
    )
