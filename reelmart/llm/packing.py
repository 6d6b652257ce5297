"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.best_fit import best_fit
from reelmart.llm.tokenizing import TOKEN_ID_DTYPE
from reelmart.sources.scratch import ScratchTable


def split_documents(tokenized_df: DataFrame, capacity: int) -> DataFrame:
    """Split documents into pieces with columns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    A document of at most ``capacity`` tokens yields one piece. Longer ones are split so that every piece
    after the first is full. Rows with null or empty ids are dropped; duplicates and null ``doc_id`` are kept.
    """
    num_tokens = F.floor(F.length("ids") / TOKEN_ID_DTYPE.itemsize)
    unused_capacity = F.pmod(-num_tokens, F.lit(capacity))
    start = F.greatest(
        F.col("piece").cast("long") * capacity - unused_capacity, F.lit(0)
    )
    length = (F.col("piece").cast("long") + 1) * capacity - unused_capacity - start
    piece_indices = F.sequence(F.lit(0), F.ceil(num_tokens / capacity).cast("int") - 1)
    ids = F.substring(
        "ids",
        (start * TOKEN_ID_DTYPE.itemsize + 1).cast("int"),
        (length * TOKEN_ID_DTYPE.itemsize).cast("int"),
    )
    exploded_df = tokenized_df.select(
        "doc_id", "ids", F.explode(F.when(num_tokens > 0, piece_indices)).alias("piece")
    )
    return exploded_df.select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
    )


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` by ``length``, using :mod:`~reelmart.llm.best_fit`.

    Pieces within a sequence are contiguous from offset 0. Sequence ids are not consecutive.
    A full-length piece gets its own sequence and is never shuffled.

    Every row is packed, including duplicates, and other columns are preserved; an existing
    ``sequence_id`` or ``offset`` is overwritten. Ties between equal-length pieces are broken arbitrarily,
    but the number of sequences is deterministic. Empty input gives empty output. A length that is null,
    below 1 or above ``capacity`` raises an error.
    """
    length_error = F.raise_error(
        F.lit(f"every piece needs a length from 1 to {capacity}")
    )
    size = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    ).otherwise(length_error)
    indexed_df = pieces_df.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("id"),
        size.alias("size"),
        F.struct("*").alias("row"),
    )
    items_df = ScratchTable(indexed_df, compression="zstd").keep()

    short_df = items_df.filter(F.col("size") < capacity)
    assignments_df, num_bins = best_fit(short_df, capacity)
    full_piece_cols = {"bin": F.col("id") + num_bins, "offset": F.lit(0).cast("long")}
    # Force a sort-merge join: duplicates compress so well that table size is not a safe basis for a broadcast.
    packed_df = short_df.hint("merge").join(assignments_df, "id")
    packed_df = packed_df.unionByName(
        items_df.filter(F.col("size") == capacity).withColumns(full_piece_cols)
    )
    return packed_df.select("row.*", F.col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus ``doc_ids`` and ``offsets`` for attention masking."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
