"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles, tagged with their offsets. A document
span that is missing at most m of them must contain at least one of any m + 1. Only the m + 1 that
are rarest in the corpus, the window's *prefix*, are therefore joined to the documents. Each match
aligns the window to a candidate span, which is verified word by word if it is within bounds.

Tokenisation dominates the cost. If the benchmark is small enough to broadcast, it runs only once:
positions matching a benchmark shingle are materialized and reused for counting and verification.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfproof.llm.corpus import (
    DOCUMENT_KEY,
    select_key_and_text,
    lower_ascii,
    find_matches,
    text_or_empty,
)
from shelfproof.llm.joins import materialize_with_total, anti_join_documents
from shelfproof.operators.reuse import materialize, ensure_min_partitions

# Avoid ranges: Java regex uses a lookup table for single characters but a method call per range.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"

BROADCAST_BYTES = 64 << 20
_ROW_BYTES = 64
_NUM_SALTS = 32
_PREFILTER_ROWS = 1 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find the windows of the `benchmark` (`item_id`, `text`) that occur in each document.

    A-Z are lowercased, and text is split into words on non-alphanumeric ASCII characters. A window
    is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches
    a span of equal length that has at least `min_containment` of its shingles at the same offsets;
    the default requires an exact match.

    Returns `doc_id`, `version`, `n_words`, `hits` (matching spans as word positions, end
    exclusive), `n_hit` (words covered by any hit) and `item_ids` (sorted). Null and empty texts
    have no words. An item with a null id produces hits but is omitted from `item_ids`. Rows with
    the same id and text count once in both inputs. An empty corpus yields no rows, and an empty
    benchmark yields no hits.
    """
    if not (0 < shingle_words <= window_words and 0 < min_containment <= 1):
        raise ValueError(
            "need 0 < shingle_words <= window_words and 0 < min_containment <= 1"
        )
    corpus = ensure_min_partitions(select_key_and_text(documents)).select(
        *DOCUMENT_KEY, _split_words(col("text")).alias("words")
    )
    row_bytes = (
        _ROW_BYTES + 16 * size("window") + octet_length(array_join("window", ""))
    )
    benchmark_shingles, estimated_bytes = materialize_with_total(
        _build_benchmark_shingles(benchmark, window_words, shingle_words),
        row_bytes + coalesce(octet_length(col("item_id").cast("string")), lit(0)),
    )
    use_broadcast = estimated_bytes <= BROADCAST_BYTES
    widths = sorted(
        row.width for row in benchmark_shingles.select("width").distinct().collect()
    )
    doc_shingles = _build_document_shingles(corpus, widths or [shingle_words])

    distinct_shingles = benchmark_shingles.select("shingle").distinct()
    context_start = greatest(col("position") - window_words + 1, lit(0))
    context = F.slice("words", context_start + 1, 2 * window_words)
    if use_broadcast:
        flagged = _join_shingles(
            doc_shingles,
            distinct_shingles.withColumn("matched", lit(True)),
            "left",
            use_broadcast,
        )
        filtered = flagged.filter(col("matched") | (col("position") == 0))
        probes = materialize(
            _add_shingle_context(filtered, when(col("matched"), context))
        )
        matched = probes.filter(col("matched"))
    else:
        # A large benchmark matches so often that materialized contexts could exceed the corpus size.
        probes = _add_shingle_context(doc_shingles, context)
        matched = _join_shingles(
            doc_shingles.select("position", "shingle"),
            distinct_shingles,
            "inner",
            use_broadcast,
        )
    prefixes = _prefixes(
        benchmark_shingles, matched.groupBy("shingle").count(), min_containment
    )

    start = col("position") - col("offset")
    end = start + size("window")
    span = F.slice("context", start - context_start + 1, size("window"))
    is_hit = when(
        (start >= 0) & (end <= col("n_words")),
        _count_matching_shingles(span) >= col("needed"),
    )
    # Keep position 0 of each document so that uncontaminated documents also get an output row.
    # Do not filter on `hit` afterwards: Spark would merge the filters and slice a context per word.
    return _aggregate_candidates(
        _join_shingles(probes, prefixes, "left", use_broadcast)
        .filter(col("offset").isNotNull() | (col("position") == 0))
        .withColumn("hit", when(is_hit, struct(start.alias("start"), end.alias("end"))))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Drop documents in which `find_contamination` reports a hit, preserving all columns."""
    contamination = find_contamination(documents, benchmark, **kwargs)
    return anti_join_documents(documents, contamination.filter(col("n_hit") > 0))


def _split_words(text: Column) -> Column:
    return find_matches(lower_ascii(text), WORD_PATTERN)


def _hash_shingle(words_col: str, position_col: str, width: int) -> Column:
    return xxhash64(*(get(words_col, col(position_col) + i) for i in range(width)))


def _build_benchmark_shingles(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Explode items into one row per window and shingle. An item shorter than a shingle forms one."""
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    return (
        benchmark.select("item_id", _split_words(text_or_empty()).alias("words"))
        .filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .select("item_id", F.slice("words", "start", window_words).alias("window"))
        .distinct()
        .withColumn("width", least(size("window"), lit(shingle_words)))
        .withColumn("offset", explode(sequence(lit(0), size("window") - col("width"))))
        .withColumn("shingle", _hash_shingle("window", "offset", shingle_words))
    )


def _build_document_shingles(corpus: DataFrame, widths: list[int]) -> DataFrame:
    """Explode documents into one row per word position and shingle width, at least one each."""
    positions = sequence(lit(0), greatest(size("words") - widths[0], lit(0)))
    hashes = [_hash_shingle("words", "position", width) for width in widths]
    return corpus.withColumn("position", explode(positions)).withColumn(
        "shingle", explode(array(*hashes)) if len(widths) > 1 else hashes[0]
    )


def _add_shingle_context(doc_shingles: DataFrame, context: Column) -> DataFrame:
    """Replace the `words` column with the document's word count and the shingle's `context`."""
    return doc_shingles.withColumns(
        {"n_words": size("words"), "context": context}
    ).drop("words")


def _prefixes(
    benchmark_shingles: DataFrame, frequencies: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's rarest shingles, at least one of which must appear in any match."""
    n_shingles = size("window") - col("width") + 1
    min_matches = ceil(n_shingles * lit(min_containment).cast("decimal(10, 9)"))
    by_frequency = Window.partitionBy("item_id", "window").orderBy("count", "offset")
    return (
        benchmark_shingles.join(frequencies, "shingle", "left")
        .fillna(0, "count")
        .withColumns({"needed": min_matches, "rank": row_number().over(by_frequency)})
        .filter((col("rank") <= n_shingles - col("needed") + 1) & (col("count") > 0))
        .drop("rank", "count")
    )


def _join_shingles(
    doc_shingles: DataFrame,
    benchmark_shingles: DataFrame,
    how: str,
    use_broadcast: bool,
) -> DataFrame:
    """Join document shingles to benchmark shingles, broadcasting the latter if `use_broadcast`.

    Otherwise, broadcast a fixed-size bitmap as a prefilter. Only the shingles that pass it and
    each document's first shingle are shuffled, using salted join keys.
    """
    if use_broadcast:
        return doc_shingles.join(broadcast(benchmark_shingles), "shingle", how)
    slot = pmod(shiftright("shingle", 6), lit(_PREFILTER_ROWS))
    bit_mask = expr("shiftleft(1L, cast(shingle & 63 AS int))")
    bitmap = benchmark_shingles.groupBy(slot.alias("slot")).agg(
        bit_or(bit_mask).alias("bits")
    )
    prefiltered = (
        doc_shingles.join(broadcast(bitmap), slot == col("slot"), "left")
        .filter((col("bits").bitwiseAND(bit_mask) != 0) | (col("position") == 0))
        .select(
            *doc_shingles.columns,
            pmod(F.hash(*doc_shingles.columns), lit(_NUM_SALTS)).alias("salt"),
        )
    )
    salted = benchmark_shingles.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    )
    return prefiltered.join(salted, ["shingle", "salt"], how)


def _count_matching_shingles(span: Column) -> Column:
    """Count the window's shingles that match `span` word for word at the same offsets."""
    offsets = sequence(lit(1), size("window") - col("width") + 1)
    return size(
        F.filter(
            offsets,
            lambda i: F.slice(span, i, "width") == F.slice("window", i, "width"),
        )
    )


def _aggregate_candidates(candidates: DataFrame) -> DataFrame:
    def accumulate_coverage(acc: Column, hit: Column) -> Column:
        max_end = greatest(acc.reach, hit.end)
        n_covered = acc.words + max_end - greatest(acc.reach, hit.start)
        return struct(n_covered.alias("words"), max_end.alias("reach"))

    initial = struct(lit(0).alias("words"), lit(0).alias("reach"))
    matched_item_id = when(col("hit").isNotNull(), col("item_id"))
    return (
        candidates.groupBy(*DOCUMENT_KEY)
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            sort_array(collect_set("hit")).alias("hits"),
            sort_array(collect_set(matched_item_id)).alias("item_ids"),
        )
        .withColumn(
            "n_hit", aggregate("hits", initial, accumulate_coverage).words.cast("long")
        )
    )
