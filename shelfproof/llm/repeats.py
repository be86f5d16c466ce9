"""Exact substring deduplication using sharded, multi-level suffix arrays.

A *window* is a substring of `min_bytes` bytes. Its *anchor* (minimizer) is the smallest hash of its
short substrings. Equal windows have equal anchors, so the corpus can be sharded by anchor without
missing a match. Adjacent windows usually share an anchor and are shuffled together as a *segment*.

Segments are first grouped by fingerprint, which filters out those with a unique anchor and
deduplicates identical ones. The bytes of each remaining segment are shuffled to its shard and added
to a `SuffixIndex` in batches. If an anchor has more distinct segments than fit in a shard, they are
split into single-window segments to mitigate skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    desc,
    inline_outer,
    lag,
    lead,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from shelfproof.llm.batches import (
    RaggedArray,
    sizes_to_bounds,
    split_batches,
    concat_ranges,
    find_run_bounds,
    rebatch_by_key,
)
from shelfproof.llm.corpus import DOCUMENT_KEY, select_key_and_text
from shelfproof.llm.suffix_index import SuffixIndex
from shelfproof.operators.joins import join_groups
from shelfproof.operators.ranking import take_ordered
from shelfproof.operators.reuse import (
    materialize,
    get_target_parallelism,
    ensure_min_partitions,
)

_SPAN_SCHEMA = "doc_id long, version long, start int, size int"
_SEGMENT_SCHEMA = (
    f"{_SPAN_SCHEMA}, anchor long, digest long, periodic boolean, settled boolean"
)
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
)
_REMOVED_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

_BLOCK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)
_BYTE_HASHES = np.array(
    [xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64
)
_MAX_CACHED_SEGMENTS = 300_000

_SAMPLE_ONE_IN = 50
_HOT_ANCHOR_VARIANTS = 12
_MAX_HOT_ANCHORS = 10_000


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    batch_suffixes: int = 1 << 17,
    shard_suffixes: int = 1 << 19,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once.

    Texts are processed as UTF-8 bytes. Occurrences may be in the same document and may overlap, but
    never cross a document boundary. All occurrences are removed. `batch_suffixes` and
    `shard_suffixes` bound task memory and do not affect the result.

    Returns one row per input row: `doc_id`, `n_bytes`, `removed` (maximal byte ranges, end
    exclusive) and `kept` (the remaining bytes; a multi-byte character may be split). Null texts are
    treated as empty, and texts shorter than `min_bytes` are unchanged. Duplicate rows match each
    other, and null or reused IDs do not affect the result. Empty input returns no rows.
    """
    if not 0 < min_bytes <= _BLOCK_WINDOWS:
        raise ValueError(f"min_bytes must be between 1 and {_BLOCK_WINDOWS}")
    corpus = select_key_and_text(documents).withColumn(
        "text", col("text").cast("binary")
    )
    segments = _split_into_segments(
        ensure_min_partitions(corpus), min_bytes, _find_hot_anchors(corpus, min_bytes)
    )
    shared_segments = materialize(_find_shared_segments(segments, min_bytes))
    to_index = shared_segments.filter("to_index")
    fits_in_shard = col("load") <= 2 * shard_suffixes
    suffix_counts = dict(
        to_index.groupBy(fits_in_shard)
        .agg(F.sum(col("size") - min_bytes + 1))
        .collect()
    )

    num_partitions = get_target_parallelism(documents.sparkSession)
    num_shards = num_partitions * (
        1 + suffix_counts.get(True, 0) // (num_partitions * shard_suffixes)
    )
    matched_spans = (
        _attach_segment_text(corpus, to_index.filter(fits_in_shard))
        .withColumn("shard", pmod(xxhash64("anchor"), lit(num_shards)))
        .repartitionById(num_partitions, (col("shard") % num_partitions).cast("int"))
        .sortWithinPartitions("shard", *DOCUMENT_KEY, "start")
        .mapInArrow(partial(_scan_shards, min_bytes, batch_suffixes), _SPAN_SCHEMA)
    )
    if suffix_counts.get(False):
        windows = _split_into_segments(
            _attach_segment_text(corpus, to_index.filter(~fits_in_shard)),
            min_bytes,
            crowded=None,
        )
        shared_segments = shared_segments.union(
            _find_shared_segments(windows, min_bytes)
        )
    duplicate_spans = (
        shared_segments.filter("repeated")
        .select(matched_spans.columns)
        .union(matched_spans)
    )
    return _attach_spans(corpus, duplicate_spans).mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _split_into_segments(
    texts: DataFrame, min_bytes: int, crowded: Sequence[int] | None
) -> DataFrame:
    """Split documents, or fragments with a `start` offset, into segments.

    `crowded` lists the hot anchors; None treats every anchor as hot.
    """
    with_offsets = (
        texts if "start" in texts.columns else texts.withColumn("start", lit(0))
    )
    # Sort for determinism: a retried task must mark the same duplicates as `settled`, or its output
    # would be inconsistent with the first attempt.
    sorted_df = with_offsets.sortWithinPartitions(*DOCUMENT_KEY, "start")
    return sorted_df.mapInArrow(
        partial(_fingerprint_segments, min_bytes, crowded), _SEGMENT_SCHEMA
    )


def _find_shared_segments(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return segments that are exact duplicates (`repeated`) or may partially match (`to_index`).

    `load` is the total number of windows across the distinct segments with the same anchor.
    """
    by_anchor = Window.partitionBy("anchor").orderBy("digest")
    full_frame = by_anchor.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    equals_previous = lag("digest").over(by_anchor).eqNullSafe(col("digest"))
    equals_next = lead("digest").over(by_anchor).eqNullSafe(col("digest"))
    is_first = col("first")
    num_windows = col("size") - min_bytes + 1
    return (
        segments.withColumns(
            {
                "first": ~equals_previous,
                "repeated": col("settled") | equals_previous | equals_next,
            }
        )
        .withColumn("load", F.sum(when(is_first, num_windows)).over(full_frame))
        .withColumn(
            "to_index", is_first & ((col("load") > num_windows) | col("periodic"))
        )
        .filter(col("repeated") | col("to_index"))
        .select(
            *DOCUMENT_KEY, "start", "size", "anchor", "load", "repeated", "to_index"
        )
    )


def _find_hot_anchors(corpus: DataFrame, min_bytes: int) -> np.ndarray:
    """Find anchors shared by many distinct segments, such as at the edges of common boilerplate.

    They are estimated from a sample, which affects only how work is distributed, not the result.
    """
    sample = corpus.filter(xxhash64(*DOCUMENT_KEY) % _SAMPLE_ONE_IN == 0)
    variant_counts = (
        _split_into_segments(sample, min_bytes, crowded=[])
        .groupBy("anchor")
        .agg(count_distinct("digest").alias("variants"))
        .filter(col("variants") >= _HOT_ANCHOR_VARIANTS)
    )
    return (
        take_ordered(variant_counts, [desc("variants")], _MAX_HOT_ANCHORS)
        .toArrow()[0]
        .to_numpy()
    )


def _attach_spans(corpus: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join each text to its `spans`. Both calls in a plan reuse one shuffle of the texts."""
    span_struct = struct(*(name for name in spans.columns if name not in DOCUMENT_KEY))
    spans_by_document = spans.groupBy(*DOCUMENT_KEY).agg(
        collect_set(span_struct).alias("spans")
    )
    return join_groups(corpus, spans_by_document, DOCUMENT_KEY, "left")


def _attach_segment_text(corpus: DataFrame, segments: DataFrame) -> DataFrame:
    """Add each segment's slice of its document as `text`."""
    return (
        _attach_spans(corpus, segments.select(*DOCUMENT_KEY, "start", "size", "anchor"))
        .select(*DOCUMENT_KEY, "text", inline_outer("spans"))
        .filter(col("start").isNotNull())
        .withColumn("text", substring("text", col("start") + 1, col("size")))
        .drop("size")
    )


def _fingerprint_segments(
    min_bytes: int, crowded: Sequence[int] | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fingerprint segments, re-keying skewed ones so that no anchor overloads a task.

    Windows of a hot (`crowded`) anchor are emitted individually, keyed by their own fingerprint.
    Each task emits two copies of an identical segment under its anchor. Further copies are known
    duplicates, so they are marked `settled` and salted across partitions.
    """
    seen: dict[bytes, int] = {}
    for batch in split_batches(batches):
        texts = RaggedArray.of_bytes(batch["text"])
        starts, window_counts, anchors, periodic = _find_anchor_runs(texts, min_bytes)
        is_hot = np.isin(anchors, anchors if crowded is None else crowded)
        segment_counts = np.where(is_hot, window_counts, 1)
        starts = concat_ranges(starts, segment_counts)
        ends = (
            starts
            + np.repeat(np.where(is_hot, 1, window_counts), segment_counts)
            + min_bytes
            - 1
        )

        data = texts.values.tobytes()
        fingerprints = [
            xxhash.xxh3_128_digest(data[a:b])
            for a, b in zip(starts.tolist(), ends.tolist())
        ]
        if len(seen) > _MAX_CACHED_SEGMENTS:
            seen = {}
        occurrences = np.fromiter(
            _count_occurrences(fingerprints, seen), np.int64, len(fingerprints)
        )
        digests, fingerprint_keys = (
            np.frombuffer(b"".join(fingerprints), np.int64).reshape(-1, 2).T
        )
        anchors = np.where(
            np.repeat(is_hot, segment_counts),
            fingerprint_keys,
            np.repeat(anchors, segment_counts),
        )
        rows = np.searchsorted(texts.bounds, starts, "right") - 1
        yield pa.record_batch(
            _to_document_spans(batch, rows, starts - texts.bounds[rows], ends - starts)
            | {
                "anchor": np.where(
                    occurrences > 2, fingerprint_keys + occurrences, anchors
                ),
                "digest": digests,
                "periodic": np.repeat((periodic > 0) & ~is_hot, segment_counts)
                & (occurrences <= 2),
                "settled": occurrences > 2,
            }
        )


def _count_occurrences(
    fingerprints: list[bytes], seen: dict[bytes, int]
) -> Iterator[int]:
    for fingerprint in fingerprints:
        seen[fingerprint] = count = seen.get(fingerprint, 0) + 1
        yield count


def _find_anchor_runs(texts: RaggedArray, min_bytes: int) -> np.ndarray:
    """Find runs of consecutive windows that share an anchor.

    Returns a (4, num_runs) array: start offset, window count, anchor, and whether the anchor occurs
    at multiple positions in the run. Only in that case can two windows of the same run be equal.
    """
    is_valid_start = np.ones(len(texts.values), bool)
    tail_sizes = np.minimum(texts.sizes, min_bytes - 1)
    is_valid_start[concat_ranges(texts.bounds[1:] - tail_sizes, tail_sizes)] = False
    is_boundary = np.zeros(len(is_valid_start) + 1, bool)
    is_boundary[texts.bounds] = is_boundary[texts.bounds[1:] - tail_sizes] = True

    runs = [np.empty((4, 0), np.int64)]
    for offset in range(0, len(is_valid_start) - min_bytes + 1, _BLOCK_WINDOWS):
        block = texts.values[offset : offset + _BLOCK_WINDOWS + min_bytes - 1]
        packed_anchors = _compute_window_anchors(block, min_bytes)
        anchors = (packed_anchors & ~_POSITION_MASK).view(np.int64)
        anchor_changed = np.concatenate(([True], anchors[1:] != anchors[:-1]))
        starts = np.flatnonzero(
            anchor_changed | is_boundary[offset : offset + len(anchors)]
        )
        ends = np.append(starts[1:], len(anchors))
        block_runs = [
            offset + starts,
            ends - starts,
            anchors[starts],
            packed_anchors[starts] != packed_anchors[ends - 1],
        ]
        runs.append(np.stack(block_runs)[:, is_valid_start[offset + starts]])
    return np.concatenate(runs, axis=1)


def _compute_window_anchors(block: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return each window's minimum substring hash, with the substring's position in the low bits.

    Both the hashes and their sliding minimum are computed by repeatedly doubling the width covered.
    """
    hashes, width = _BYTE_HASHES.take(block), 1
    while 2 * width <= min_bytes // 3:
        multiplier = _BYTE_HASHES[width.bit_length()] | np.uint64(1)
        hashes = hashes[:-width] * multiplier + hashes[width:]
        width = 2 * width
    hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, min_bytes - width + 1 - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _scan_shards(
    min_bytes: int, batch_suffixes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each shard in batches and yield the spans covered by runs of duplicate windows."""
    for batch in rebatch_by_key(batches, "shard"):
        shard_bounds = find_run_bounds(batch["shard"].to_numpy())
        for start, end in zip(shard_bounds, shard_bounds[1:]):
            shard = batch[start:end]
            segments = RaggedArray.of_bytes(shard["text"])
            positions = concat_ranges(
                segments.bounds[:-1], segments.sizes - min_bytes + 1
            )
            index = SuffixIndex(segments.values, min_bytes)
            for offset in range(0, len(positions), batch_suffixes):
                index.add(positions[offset : offset + batch_suffixes])

            hits = np.flatnonzero(index.repeated)
            rows = np.searchsorted(segments.bounds, hits, "right") - 1
            run_bounds = find_run_bounds(hits - np.arange(len(hits)) + rows)
            hits = hits[run_bounds[:-1]]
            rows = rows[run_bounds[:-1]]
            starts = hits - segments.bounds[rows]
            yield pa.record_batch(
                _to_document_spans(
                    shard, rows, starts, np.diff(run_bounds) + min_bytes - 1
                )
            )


def _to_document_spans(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> dict:
    """Convert row-relative spans to document-relative spans with their document keys."""
    keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
    starts = starts + batch["start"].to_numpy()[rows]
    return keys | {"start": starts.astype(np.int32), "size": sizes.astype(np.int32)}


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    for batch in split_batches(batches):
        texts = RaggedArray.of_bytes(batch["text"])
        spans = batch["spans"].flatten()
        rows = batch["spans"].value_parent_indices().to_numpy()
        # Pad by one position between texts so that spans of adjacent texts are not merged.
        text_offsets = texts.bounds + np.arange(len(texts.bounds))
        starts = text_offsets[rows] + spans.field("start").to_numpy()
        starts, ends = _merge_intervals(starts, starts + spans.field("size").to_numpy())

        span_bounds = np.searchsorted(starts, text_offsets)
        rows = RaggedArray(starts, span_bounds).owners()
        keep_mask = np.ones(len(texts.values), bool)
        keep_mask[concat_ranges(starts - rows, ends - starts)] = False
        kept_sizes = texts.sizes - RaggedArray(ends - starts, span_bounds).sums()
        removed_spans = pa.StructArray.from_arrays(
            [starts - text_offsets[rows], ends - text_offsets[rows]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.sizes,
                "removed": pa.ListArray.from_arrays(
                    span_bounds, removed_spans, _REMOVED_TYPE
                ),
                "kept": RaggedArray(
                    texts.values[keep_mask], sizes_to_bounds(kept_sizes)
                ).to_binary(),
            }
        )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]
