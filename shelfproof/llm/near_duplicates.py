"""Near-duplicate detection with MinHash LSH, sequential Bayesian pruning and exact verification.

Documents with identical shingle sets are deduplicated before the search. Sets that share a band key
form a *bucket*, which is processed in *tiles* of bounded size, each comparing a block of *probes*
with a block of members. Candidate pairs exist only within a tile, and a tile emits at most one link
per document.

A large group of duplicates creates an oversized bucket in every band, so those buckets are merged.
The first pass uses the first block of each bucket as probes, which resolves small buckets and
connects most of a large group. The second pass probes only with members that are still outside
their bucket's main component. If there are many, an exact bound first filters out members with too
little overlap with the others. Buckets and candidate lists are never truncated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfproof.llm.batches import (
    RaggedArray,
    split_batches,
    find_run_bounds,
    rebatch_by_key,
)
from shelfproof.llm.components import connected_components
from shelfproof.llm.corpus import DOCUMENT_KEY, select_key_and_text
from shelfproof.llm.joins import (
    join_skewed_groups,
    drop_duplicate_rows,
    semi_join_documents,
    materialize_with_total,
    with_texts,
    anti_join_documents,
)
from shelfproof.llm.minhash import MinHasher, SimilarityConfig
from shelfproof.llm.overlap_bounds import within_reach
from shelfproof.operators.reuse import (
    materialize,
    get_target_parallelism,
    ensure_min_partitions,
)
from shelfproof.operators.sampling import uniform_hash

_KEY_COLUMNS = list(DOCUMENT_KEY)
_SKETCH_SCHEMA = "doc_id long, version long, n_shingles long, digest binary, bands array<long>, signature binary"
_CANDIDATE_SCHEMA = "tile long, doc_id long, version long, component_id long, slot long, partners array<long>"
_BLOCK_SHINGLES = 500_000
_MULTIPLE_BANDS = -1
# Up to this many probe blocks, replicating a signature to each is cheaper than shuffling shingles.
_CHEAP_PROBE_BLOCKS = 24


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = 256,
) -> DataFrame:
    """Link documents with similar shingle sets and label the connected components.

    Texts are ASCII-lowercased and split on ASCII whitespace. Every link is verified against the
    full shingle sets. `block_documents` controls the tile size and does not affect the result.

    Returns one row per input row: `doc_id`, `version`, `n_shingles`, `component_id` (the smallest
    id in the group) and `kept` (whether the row has that id). The similarity threshold is
    inclusive. Null and empty texts never match. Rows with a null id never match and are kept.
    Rows that share an id are treated as one document with the links of all its texts. Empty input
    produces an empty result.
    """
    corpus = select_key_and_text(documents)
    hasher = MinHasher(similarity)
    sketches = materialize(
        ensure_min_partitions(corpus).mapInArrow(
            partial(_compute_signatures, hasher), _SKETCH_SCHEMA
        )
    )
    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    corpus = drop_duplicate_rows(corpus, valid_sketches)
    representative = F.min(
        struct(*_KEY_COLUMNS, "n_shingles", "bands", "signature")
    ).alias("first")
    unique_sketches = materialize(
        valid_sketches.groupBy("digest")
        .agg(representative, count("*").alias("copies"))
        .select("digest", "copies", "first.*")
    )

    members, n_oversized_members = _build_lsh_buckets(unique_sketches, block_documents)
    if n_oversized_members:
        merged_members = _merge_overlapping_buckets(
            members.filter("blocks > 1"), block_documents
        )
        members = members.filter("blocks = 1").unionByName(merged_members)
    links = _find_verified_links(
        _select_initial_probes(members), unique_sketches, corpus, hasher
    )
    if n_oversized_members:
        links = materialize(links)
        probes = _select_remaining_probes(
            _get_unprobed_members(merged_members, links),
            corpus,
            hasher,
            block_documents,
        )
        links = links.union(
            _find_verified_links(probes, unique_sketches, corpus, hasher)
        )

    representatives = unique_sketches.filter("copies > 1").select(
        "digest", "copies", col("doc_id").alias("first")
    )
    exact_duplicates = join_skewed_groups(
        valid_sketches.select("digest", "doc_id"), representatives, ["digest"], "copies"
    )
    links = links.drop("leader").union(exact_duplicates.select("doc_id", "first"))
    return sketches.join(connected_components(links), "doc_id", "left").select(
        *_KEY_COLUMNS,
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    duplicate_keys = materialize(
        find_near_duplicate_groups(documents, similarity)
        .groupBy(*_KEY_COLUMNS, "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    unique_docs = anti_join_documents(documents, duplicate_keys)
    repeated_keys = duplicate_keys.filter("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_documents(documents, repeated_keys).dropDuplicates(["doc_id", "text"])
    )


def _build_lsh_buckets(
    sketches: DataFrame, block_documents: int
) -> tuple[DataFrame, int]:
    """Return the members of non-singleton buckets and how many are in multi-block buckets.

    Very similar documents collide in most bands, so buckets with identical members are
    deduplicated, keeping the one from the first band.
    """
    banded = sketches.select(
        *_KEY_COLUMNS, "n_shingles", posexplode("bands").alias("band", "bucket")
    )
    buckets = materialize(
        banded.groupBy("bucket")
        .agg(
            *_bucket_size_aggregates(block_documents),
            F.min("band").alias("band"),
            F.min("doc_id").alias("first"),
            bit_xor(xxhash64(*_KEY_COLUMNS)).alias("roster"),
        )
        .filter(col("size") > 1)
        .groupBy("first", "roster", "size", "blocks")
        .agg(min_by("bucket", "band").alias("bucket"))
        .select("bucket", "size", "blocks")
    )
    members = join_skewed_groups(banded, buckets, ["bucket"], "size")
    return materialize_with_total(members, (col("blocks") > 1).cast("int"))


def _merge_overlapping_buckets(members: DataFrame, block_documents: int) -> DataFrame:
    """Merge each bucket into the one that is most often its members' largest bucket."""
    largest_bucket = (
        F.max(struct("size", "bucket")).over(Window.partitionBy(*_KEY_COLUMNS)).bucket
    )
    merge_targets = materialize(
        members.withColumn("target", largest_bucket)
        .groupBy("bucket", "size", "target")
        .count()
        .groupBy("bucket", "size")
        .agg(max_by("target", "count").alias("target"))
    )
    merged_members = materialize(
        join_skewed_groups(members.drop("size"), merge_targets, ["bucket"], "size")
        .select(*_KEY_COLUMNS, "n_shingles", col("target").alias("bucket"))
        .distinct()
        .withColumn("band", lit(_MULTIPLE_BANDS))
    )
    bucket_sizes = materialize(
        merged_members.groupBy("bucket").agg(*_bucket_size_aggregates(block_documents))
    )
    return join_skewed_groups(merged_members, bucket_sizes, ["bucket"], "size")


def _bucket_size_aggregates(block_documents: int) -> list[Column]:
    return [
        count("*").alias("size"),
        ceil(_block_load(block_documents)).alias("blocks"),
    ]


def _block_load(block_documents: int) -> Column:
    """Return an aggregate expression for the fractional number of blocks a group needs."""
    return greatest(count("*") / block_documents, F.sum("n_shingles") / _BLOCK_SHINGLES)


def _hash_rank(doc_id: str = "doc_id") -> Column:
    """Return a pseudorandom document rank between 0 and 1 that is consistent across buckets."""
    return uniform_hash(doc_id)


def _block_index(blocks: str) -> Column:
    return floor(_hash_rank() * col(blocks))


def _select_initial_probes(members: DataFrame) -> DataFrame:
    return members.withColumn("block", _block_index("blocks")).withColumns(
        {
            "component_id": col("doc_id"),
            "probe": col("block") == 0,
            "probe_blocks": lit(1),
        }
    )


def _get_unprobed_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return the members outside the first block, with their provisional component ids.

    Components are identified by their `leader`, which is mostly consistent across a bucket's tiles.
    """
    leader = min_by("leader", _hash_rank("leader")).alias("component_id")
    known_components = links.groupBy(col("left").alias("doc_id")).agg(leader)
    return (
        members.filter(_block_index("blocks") > 0)
        .join(known_components, "doc_id", "left")
        .withColumn("component_id", coalesce("component_id", "doc_id"))
    )


def _select_remaining_probes(
    members: DataFrame, corpus: DataFrame, hasher: MinHasher, block_documents: int
) -> DataFrame:
    """Mark members outside their bucket's main component as probes.

    Buckets with many probes are first pruned using the overlap bound.
    """
    members, n_contested = _filter_unresolved_buckets(members, block_documents)
    if n_contested:
        pruned_members = within_reach(members.filter("contested"), corpus, hasher)
        members = members.filter("NOT contested").unionByName(pruned_members)
        members, _ = _filter_unresolved_buckets(members, block_documents)
    return members.withColumns(
        {"block": _block_index("blocks"), "probe": col("component_id") != col("main")}
    )


def _filter_unresolved_buckets(
    members: DataFrame, block_documents: int
) -> tuple[DataFrame, int]:
    """Return the members of multi-component buckets and the number of `contested` buckets.

    `probe_blocks` covers every component except `main`, whose members need no further comparison
    with each other. A bucket is `contested` if it has more than `_CHEAP_PROBE_BLOCKS` probe blocks.
    """
    members = materialize(
        members.select("bucket", "band", *_KEY_COLUMNS, "n_shingles", "component_id")
    )
    buckets, n_contested = materialize_with_total(
        members.groupBy("bucket", "component_id")
        .agg(
            count("*").alias("size"),
            F.min("n_shingles").alias("smallest"),
            _block_load(block_documents).alias("load"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("size").alias("size"),
            F.min("smallest").alias("smallest"),
            max_by("component_id", "load").alias("main"),
            # The first block's rank range is now empty, so the other members need one extra block.
            (ceil(F.sum("load")) + 1).alias("blocks"),
            ceil(F.sum("load") - F.max("load")).alias("probe_blocks"),
        )
        .filter(col("probe_blocks") > 0)
        .withColumn("contested", col("probe_blocks") > _CHEAP_PROBE_BLOCKS),
        col("contested").cast("int"),
    )
    return join_skewed_groups(members, buckets, ["bucket"], "size"), n_contested


def _find_verified_links(
    members: DataFrame, sketches: DataFrame, corpus: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return verified links connecting each probe to the similar members of its bucket.

    Among the ids connected to `left` within a tile, `right` is the smallest and `leader` is the
    first by hash rank.
    """
    n_partitions = get_target_parallelism(members.sparkSession)
    candidates = materialize(
        _assign_tiles(members)
        .join(sketches.select(*_KEY_COLUMNS, "bands", "signature"), _KEY_COLUMNS)
        .repartition(n_partitions, "tile")
        .sortWithinPartitions("tile", _hash_rank())
        .mapInArrow(partial(_prune_candidate_pairs, hasher), _CANDIDATE_SCHEMA)
    )
    return (
        with_texts(candidates, corpus)
        .repartition(n_partitions, "tile")
        .sortWithinPartitions("tile", "slot")
        .mapInArrow(
            partial(_verify_candidate_pairs, hasher),
            "left long, right long, leader long",
        )
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to the tiles in which it is compared.

    Every member is on the member side (`answers`) of one tile per probe block. A probe is also on
    the probe side (`asks`) of one tile per member block.
    """

    def build_tile_coords(
        count_col: str, to_coords: Callable[[Column], tuple]
    ) -> Column:
        indices = sequence(lit(0), col(count_col).cast("long") - 1)
        return transform(indices, lambda idx: array(*to_coords(idx)))

    probe_block = _block_index("probe_blocks")
    coords = col("place")
    member_tiles = build_tile_coords("probe_blocks", lambda idx: (idx, "block"))
    probe_tiles = build_tile_coords("blocks", lambda idx: (probe_block, idx))
    all_tiles = when(col("probe"), array_union(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )
    return members.withColumn("place", explode(all_tiles)).select(
        xxhash64("bucket", coords).alias("tile"),
        *_KEY_COLUMNS,
        "band",
        "component_id",
        "probe",
        (col("probe") & (coords[0] == probe_block)).alias("asks"),
        (coords[1] == col("block")).alias("answers"),
    )


def _compute_signatures(
    hasher: MinHasher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = hasher.shingle_sets(batch["text"])
        band_keys, signatures = hasher.sign(shingle_sets)
        yield pa.record_batch(
            {name: batch[name] for name in _KEY_COLUMNS}
            | {
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "bands": RaggedArray.of_rows(list(band_keys), np.int64).to_lists(),
                "signature": RaggedArray.of_rows(
                    list(signatures), np.uint8
                ).to_binary(),
            }
        )


def _prune_candidate_pairs(
    hasher: MinHasher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prune each tile's candidate pairs by signature and list each row's remaining `partners`.

    A pair is assigned to the first band in which it collides, so it is verified only once.
    """
    for batch in rebatch_by_key(batches, "tile"):
        doc_ids, components, band_idx = (
            batch[name].to_numpy() for name in ("doc_id", "component_id", "band")
        )
        is_probe, on_probe_side, on_member_side = (
            np.asarray(batch[name]) for name in ("probe", "asks", "answers")
        )
        band_keys = RaggedArray.of_lists(batch["bands"]).values.reshape(len(batch), -1)
        signatures = RaggedArray.of_bytes(batch["signature"]).values.reshape(
            len(batch), -1
        )

        pairs_per_tile = []
        bounds = find_run_bounds(batch["tile"].to_numpy())
        for start, end in zip(bounds, bounds[1:]):
            tile = slice(start, end)
            pair_mask = (
                on_probe_side[tile, None]
                & on_member_side[tile]
                & (components[tile, None] != components[tile])
            )
            pair_mask &= ~is_probe[tile] | (doc_ids[tile, None] < doc_ids[tile])
            pairs = start + hasher.plausible(signatures[tile], np.argwhere(pair_mask))
            if band_idx[start] != _MULTIPLE_BANDS:
                first_band = (band_keys[pairs[:, 0]] == band_keys[pairs[:, 1]]).argmax(
                    axis=1
                )
                pairs = pairs[first_band == band_idx[start]]
            pairs_per_tile.append(pairs)

        pairs = np.concatenate(pairs_per_tile)
        slots = np.flatnonzero(np.bincount(pairs.ravel()))
        partner_bounds = np.append(np.searchsorted(pairs[:, 0], slots), len(pairs))
        yield (
            batch.select(["tile", *_KEY_COLUMNS, "component_id"])
            .take(slots)
            .append_column("slot", pa.array(slots))
            .append_column(
                "partners", RaggedArray(pairs[:, 1], partner_bounds).to_lists()
            )
        )


def _verify_candidate_pairs(
    hasher: MinHasher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        bounds = find_run_bounds(batch["tile"].to_numpy())
        links_per_tile = [
            _find_tile_links(hasher, batch[start:end])
            for start, end in zip(bounds, bounds[1:])
        ]
        yield pa.record_batch(
            list(np.concatenate(links_per_tile, axis=1)), ["left", "right", "leader"]
        )


def _find_tile_links(hasher: MinHasher, tile: pa.RecordBatch) -> np.ndarray:
    """Return a tile's links as a (3, n) array, skipping pairs that are already connected."""
    shingle_sets = [
        shingles
        for chunk in split_batches([tile])
        for shingles in hasher.shingle_sets(chunk["text"])
    ]
    initial_components = tile["component_id"].to_numpy()
    slots = tile["slot"].to_numpy()
    components = initial_components.copy()
    partners = RaggedArray.of_lists(tile["partners"])
    for row in np.flatnonzero(partners.sizes):
        candidates = np.searchsorted(slots, partners.row(row))
        candidates = candidates[components[candidates] != components[row]]
        if len(candidates):
            matches = candidates[
                hasher.linked(
                    shingle_sets[row], [shingle_sets[idx] for idx in candidates]
                )
            ]
            merge_mask = (
                components[:, None] == components[np.append(matches, row)]
            ).any(axis=1)
            components[merge_mask] = components[merge_mask].min()
    same_component = components[:, None] == components
    links = np.stack(
        [
            initial_components,
            components,
            initial_components[same_component.argmax(axis=1)],
        ]
    )
    return links[:, same_component.sum(axis=1) > 1]
