"""PII detection and redaction using validated regex patterns and a conditional random field (CRF).

The patterns detect fixed-format PII. The CRF tagger adds context-dependent entities such as names,
addresses and dates of birth. Texts are neither shuffled nor truncated.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, xxhash64

from shelfproof.llm.batches import RaggedArray, iter_row_slices
from shelfproof.llm.corpus import select_id_and_text, text_or_empty
from shelfproof.llm.crf import LinearChainCRF, fit_crf
from shelfproof.llm.personal_patterns import PATTERN_KINDS, Span, find_pattern_spans
from shelfproof.llm.word_shapes import NUM_FEATURES, TokenFeatures
from shelfproof.operators.ranking import take_ordered
from shelfproof.operators.reuse import ensure_min_partitions

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_BYTES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Tagger:
    """A fitted BIO tagger. Tag 2k + 1 begins a span of the k-th kind, and tag 2k + 2 continues it."""

    kinds: list[str]
    chain: LinearChainCRF

    def tag(self, texts: RaggedArray) -> list[list[Span]]:
        """Return the spans of each text's most likely tag sequence, as code point offsets."""
        tokens = TokenFeatures.of(texts)
        tags = self.chain.decode(tokens.features, tokens.bounds)
        spans_by_text: list[list[Span]] = [[] for _ in texts.sizes]
        tagged_indices = np.flatnonzero(tags)
        if not len(tagged_indices):
            return spans_by_text
        rows = np.searchsorted(tokens.bounds, tagged_indices, "right") - 1
        kind_ids = (tags[tagged_indices] - 1) // 2
        is_span_start = tags[tagged_indices] % 2 == 1
        is_span_start[0] = True
        is_span_start[1:] |= (
            (np.diff(tagged_indices) > 1)
            | (np.diff(rows) != 0)
            | (np.diff(kind_ids) != 0)
        )
        char_offsets = _byte_to_char_offsets(texts)
        text_starts = char_offsets[texts.bounds[rows[is_span_start]]]
        starts = (
            char_offsets[tokens.starts[tagged_indices[is_span_start]]] - text_starts
        )
        ends = (
            char_offsets[tokens.ends[tagged_indices[np.roll(is_span_start, -1)]]]
            - text_starts
        )
        for row, kind_id, start, end in zip(
            rows[is_span_start], kind_ids[is_span_start], starts.tolist(), ends.tolist()
        ):
            spans_by_text[row].append((self.kinds[kind_id], start, end))
        return spans_by_text


def fit_tagger(
    examples: DataFrame,
    max_examples: int = 5000,
    l2_penalty: float = 0.01,
    iterations: int = 60,
) -> Tagger:
    """Fit a tagger on short texts labelled with `spans` (`kind`, `start`, `end` in code points).

    Uses at most `max_examples` distinct rows. Null texts and null span arrays are treated as empty,
    and incomplete spans are ignored. A tagger trained without any spans detects nothing.
    """
    valid_spans = F.filter("spans", lambda s: s.kind.isNotNull() & (s.start < s.end))
    cleaned_df = examples.select(
        text_or_empty(), coalesce(valid_spans, array()).alias("spans")
    )
    sample = take_ordered(
        cleaned_df.distinct(), [xxhash64("text", "spans")], max_examples
    ).toArrow()
    texts = RaggedArray.of_bytes(sample["text"].combine_chunks())
    spans = sample["spans"].to_pylist()
    kinds = sorted({span["kind"] for text_spans in spans for span in text_spans})

    tokens = TokenFeatures.of(texts)
    char_offsets = _byte_to_char_offsets(texts)
    tags = np.zeros(len(tokens.starts), np.int64)
    token_starts = char_offsets[tokens.starts]
    for text_start, token_limit, text_spans in zip(
        char_offsets[texts.bounds], tokens.bounds[1:], spans
    ):
        for span in text_spans:
            first, end = np.searchsorted(
                token_starts[:token_limit], text_start + [span["start"], span["end"]]
            )
            tags[first:end] = (
                2 * kinds.index(span["kind"]) + 1 + (np.arange(first, end) > first)
            )
    shape = (NUM_FEATURES, 2 * len(kinds) + 1)
    return Tagger(
        kinds,
        fit_crf(tokens.features, tags, tokens.bounds, shape, l2_penalty, iterations),
    )


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Detect PII, returning `doc_id` and `spans` (`kind`, `start`, `end`) for each input row.

    Offsets are in code points, end exclusive. Spans are sorted by start, then by kind with pattern
    kinds first, and may overlap. A tagger span contained in a pattern span is dropped. Null and
    empty texts have no spans. IDs do not affect detection, and empty input returns no rows.
    """

    @arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in _scan(tagger, texts)], _SPANS_ARROW_TYPE)

    return ensure_min_partitions(select_id_and_text(documents)).select(
        "doc_id", detect_spans("text").alias("spans")
    )


def redact_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans are merged and use the first span's kind. Null texts stay null, and all rows
    and other columns are preserved.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact(*text_and_spans) for text_and_spans in _scan(tagger, texts)],
            pa.string(),
        )

    return ensure_min_partitions(documents).withColumn(
        "text", coalesce(redact_texts(text_or_empty()), "text")
    )


def _scan(tagger: Tagger, texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    kind_order = [*PATTERN_KINDS, *tagger.kinds]
    for row_slice in iter_row_slices(
        RaggedArray.of_bytes(texts).bounds, _BYTES_PER_BATCH
    ):
        batch = RaggedArray.of_bytes(texts[row_slice])
        for text_bytes, tagger_spans in zip(batch.rows(), tagger.tag(batch)):
            text = text_bytes.tobytes().decode(errors="replace")
            pattern_spans = sorted(find_pattern_spans(text), key=lambda span: span[1])
            starts = [start for _, start, _ in pattern_spans]
            max_ends = list(
                accumulate((end for *_, end in pattern_spans), max, initial=0)
            )
            extra_spans = [
                span
                for span in tagger_spans
                if max_ends[bisect_right(starts, span[1])] < span[2]
            ]
            yield text, sorted(
                pattern_spans + extra_spans,
                key=lambda span: (span[1], kind_order.index(span[0])),
            )


def _redact(text: str, spans: list[Span]) -> str | None:
    """Return the redacted text, or None if unchanged to avoid sending it back to the JVM."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None


def _byte_to_char_offsets(texts: RaggedArray) -> np.ndarray:
    """Map each UTF-8 byte offset, including the end offset, to a code point offset."""
    return np.concatenate(([0], np.cumsum(texts.values & 0xC0 != 0x80, dtype=np.int32)))
