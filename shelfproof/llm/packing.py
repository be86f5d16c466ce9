"""Packing of documents into training sequences using best-fit decreasing.

Best-fit decreasing places each piece, longest first, in the open sequence with the least remaining
capacity that still fits it. Pieces of equal length are interchangeable, as are sequences with equal
remaining capacity, so the algorithm runs on a histogram of lengths and places a whole run of pieces
per segment tree lookup. The plan's size depends only on the capacity, and each piece looks up its
placement by rank. On any cluster, the result matches a sequential run over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from shelfproof.llm.batches import (
    RaggedArray,
    sizes_to_bounds,
    split_batches,
    concat_ranges,
)
from shelfproof.llm.corpus import select_id_and_text
from shelfproof.llm.tokens import Encoder, TokenizerFile
from shelfproof.operators.ranking import with_rank
from shelfproof.operators.reuse import materialize, ensure_min_partitions

MAX_SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split only those that exceed `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian uint32).
    Every piece of a document except the first has exactly `capacity` tokens. A null or empty text
    produces only `end_id`. All input rows are processed, including duplicates and null ids.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenize_fn = partial(
        _tokenize_batches, TokenizerFile.read(tokenizer_path), capacity, end_id
    )
    texts = ensure_min_partitions(select_id_and_text(documents)).withColumn(
        "text", make_valid_utf8("text")
    )
    return texts.mapInArrow(tokenize_fn, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign a zero-based `sequence_id` and an `offset` to each piece.

    Requires `doc_id`, `piece` and `length`; other columns are passed through. Ties on length are
    broken by id. Raises `ValueError` if any length is null or not between 1 and `capacity`. Empty
    input produces an empty result.
    """
    row_struct = struct("*").alias("row")
    row_id = monotonically_increasing_id().alias("number")
    indexed_pieces = materialize(
        pieces.select("length", "doc_id", "piece", row_id, row_struct)
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(indexed_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    plan = np.array(list(plan_best_fit(histogram, capacity)), np.int64)

    @arrow_udf("sequence_id long, offset long")
    def get_placement(ranks: pa.Array) -> pa.Array:
        return _lookup_placements(plan, ranks.to_numpy())

    passthrough_cols = pieces.drop("sequence_id", "offset").columns
    ranked = with_rank(
        indexed_pieces.drop("row"), [desc("length"), "doc_id", "piece", "number"]
    )
    placements = ranked.select("number", get_placement(col("rang") - 1).alias("place"))
    return indexed_pieces.join(placements, "number").select(
        *(col("row")[name].alias(name) for name in passthrough_cols), "place.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its piece `lengths`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "parts"
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id", token_ids.alias("ids"), col("parts.length").alias("lengths")
        )
    )


class PlacementRun(NamedTuple):
    """Equal-length pieces placed in consecutive sequences, `each` per sequence from `offset`."""

    length: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


class CapacitySegmentTree:
    """Segment tree that indexes open sequences by remaining capacity for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._sequences: list[list[range]] = [[] for _ in range(capacity + 1)]

    def put(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._sequences[free_space].append(sequences)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a range of sequences with the least free space that fits `length`; one must exist."""
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._sequences[free_space].pop()
        self._update(free_space)
        return free_space, sequences

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._sequences[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])


def plan_best_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PlacementRun]:
    """Apply best-fit decreasing to a histogram of piece lengths, yielding runs in placement order.

    The best-fit sequence for a piece remains the best fit for the next piece of that length as long
    as it has space, so it receives as many pieces as fit.
    """
    tree = CapacitySegmentTree(capacity)
    tree.put(capacity, range(sum(histogram.values())))
    for length, n_unplaced in sorted(histogram.items(), reverse=True):
        while n_unplaced:
            free_space, sequences = tree.take_tightest(length)
            pieces_per_sequence = min(free_space // length, n_unplaced)
            n_sequences = min(len(sequences), n_unplaced // pieces_per_sequence)
            yield PlacementRun(
                length,
                sequences.start,
                n_sequences,
                pieces_per_sequence,
                capacity - free_space,
            )
            tree.put(free_space, sequences[n_sequences:])
            tree.put(free_space - pieces_per_sequence * length, sequences[:n_sequences])
            n_unplaced -= n_sequences * pieces_per_sequence


def _lookup_placements(plan: np.ndarray, ranks: np.ndarray) -> pa.Array:
    run_starts = sizes_to_bounds(
        PlacementRun(*plan.T).sequences * PlacementRun(*plan.T).each
    )
    run_idx = np.searchsorted(run_starts, ranks, "right") - 1
    run = PlacementRun(*plan[run_idx].T)
    sequence_idx, position = np.divmod(ranks - run_starts[run_idx], run.each)
    columns = [run.first_sequence + sequence_idx, run.offset + position * run.length]
    return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])


def _tokenize_batches(
    file: TokenizerFile, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_batches(batches):
        encoder = encoder or Encoder(file)
        encoded = encoder.encode(batch["text"])
        token_ids = np.insert(encoded.values, encoded.bounds[1:], end_id)
        doc_lengths = encoded.sizes + 1
        piece_counts = -(-doc_lengths // capacity)
        row_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        ends = doc_lengths[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": RaggedArray(
                    token_ids.astype("<u4", copy=False), sizes_to_bounds(lengths)
                ).to_binary(),
            }
        )
