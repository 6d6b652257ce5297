"""Cluster near-duplicate documents by the exact Jaccard similarity of their word shingles."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.set_join import min_overlap, link_sets
from reelmart.llm.shingles import shared_shingles
from reelmart.operators.graph import connected_components
from reelmart.operators.groups import with_group_totals
from reelmart.operators.joins import lookup_join
from reelmart.sources.scratch import ScratchTable, materialize, shuffles_freed


def jaccard_join(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.75,
    boundary: int | None = None,
    tile_sets: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every document.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's set holds its distinct
    shingles of ``width`` words, or its whole text if that is shorter. Two documents are linked if their
    Jaccard similarity is at least ``threshold``, and ``component_id`` is the minimum ``doc_id`` in the
    connected component. Every link is accounted for without materializing all pairs; see
    :mod:`~reelmart.llm.set_join` for the algorithm and the other parameters.

    A text that is null or has no words has an empty set and no links. Rows are deduplicated by
    ``doc_id``, keeping the text that sorts last, and rows with a null ``doc_id`` are dropped.
    Other columns are ignored. Empty input produces an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    sets = shared_shingles(
        _deduplicate_by_id(docs.select("doc_id", "text").dropna(subset="doc_id")), width
    )

    # Sets with the same size and shared shingles have the same neighbours, so they form an equivalence
    # class, keyed by `twins`. Exact duplicates fall in the same class.
    may_link = (F.col("size") > 0) & (
        F.size("shared") >= min_overlap(F.col("size"), exact_threshold)
    )
    digest = F.struct(
        F.xxhash64("size", "shared").alias("high"),
        F.xxhash64("shared", "size").alias("low"),
    )
    keyed_sets = sets.withColumns(
        {"twins": F.when(may_link, digest), "shared": F.when(may_link, F.col("shared"))}
    )
    with (
        shuffles_freed(docs.sparkSession),
        ScratchTable(keyed_sets) as members,
        ScratchTable(_build_equivalence_classes(members.rows)) as classes,
    ):
        links = link_sets(
            classes.rows.drop("twins", "n_shared"), exact_threshold, boundary, tile_sets
        )
        return materialize(
            _expand_to_documents(
                members.rows,
                _compute_class_components(classes.rows, links, exact_threshold),
            )
        )


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one row from each of the ``clusters`` returned by :func:`jaccard_join`, preserving all columns.

    The row with the minimum ``doc_id`` is kept, as are all rows with a null ``doc_id``.
    """
    duplicate_ids = clusters.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return (
        _deduplicate_by_id(docs)
        .join(materialize(duplicate_ids), "doc_id", "left_anti")
        .select(*docs.columns)
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the text that sorts last. Texts are shuffled only if an id repeats."""
    duplicate_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .select("doc_id")
        .dropna()
    )
    if duplicate_ids.isEmpty():
        return docs
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    max_text_row = F.max_by("row", F.struct("row.text")).alias("row")
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def _build_equivalence_classes(members: DataFrame) -> DataFrame:
    """Return one set per equivalence class, identified by its minimum ``doc_id`` and weighted by document count."""
    classes = members.filter(F.isnotnull("twins")).groupBy("twins", "size")
    return classes.agg(
        F.min("doc_id").alias("node"),
        F.count("*").alias("weight"),
        F.first("shared").alias("shared"),
    ).withColumn("n_shared", F.size("shared").cast("long"))


def _compute_class_components(
    classes: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute ``component_id`` and per-document ``n_links`` for each equivalence class that has links."""
    components = connected_components(links.select("node", "other"))
    with_min_node = with_group_totals(
        components, ["component"], F.min("node").alias("least")
    )
    external_links = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(with_min_node, "node")
    )
    union_size = 2 * F.col("size") - F.col("n_shared")
    has_internal_links = (
        F.col("n_shared") * threshold.denominator >= union_size * threshold.numerator
    )
    n_links = F.zeroifnull("links") + F.when(
        has_internal_links, F.col("weight") - 1
    ).otherwise(0)
    return (
        classes.join(external_links, "node", "left")
        .select(
            "twins",
            F.coalesce("least", "node").alias("component_id"),
            n_links.alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )


def _expand_to_documents(members: DataFrame, class_components: DataFrame) -> DataFrame:
    doc_sizes = members.select("doc_id", F.col("size").alias("n_shingles"), "twins")
    with_components = lookup_join(
        doc_sizes.filter(F.isnotnull("twins")), class_components, "twins"
    )
    return with_components.unionByName(
        doc_sizes.filter(F.isnull("twins")), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )
