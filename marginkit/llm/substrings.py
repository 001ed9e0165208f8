"""Deduplicate long substrings across documents using seed-and-extend matching.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects one anchor per sliding window of words.
   Identical windows select the same anchor, and adjacent windows usually share one.
2. Each occurrence of an anchor is joined only to its earliest occurrence, so the number of seeds
   is linear in the corpus size no matter how often a passage is duplicated.
3. Seeds on the same diagonal are chained, both passages are fetched, and the match is extended
   word by word in both directions. Matches at least one window long count as duplicates.
4. Where an extension stops, two later occurrences of the anchor may still match each other. These
   unmatched windows are joined on their own fingerprints, which makes the result exact.

Words are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginkit.llm.batches import (
    matrix_to_binary,
    runs_to_binary,
    flat_map_texts,
    to_flat_bytes,
    counts_to_offsets,
    release_memory,
    expand_run_indices,
    text_slices,
)
from marginkit.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    keyed_texts,
    materialize_and_release_shuffles,
    tidy,
    unwrap_rows,
    join_edits,
    with_texts,
)
from marginkit.llm.words import Words, mix64, window_hashes, window_minima
from marginkit.operators.combine import lookup

# Passages are fetched from segments of this many words to bound row size for long documents.
_SEGMENT_WORDS = 1_024
_POSITION_MASK = np.uint64((1 << 32) - 1)


def find_repeats(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 20
) -> DataFrame:
    """Find maximal spans covered by windows of `min_words` words that occur in earlier documents.

    Earlier means a smaller `doc_id`. Returns `doc_id`, the word positions `start` and `end`
    (exclusive), and `source_id`, an earlier document that contains part of the span.

    Args:
        anchor_words: Anchor length in words. Affects performance but not the spans found.
    """
    repeats = _maximal_repeats(keyed_texts(docs), min_words, anchor_words)
    return repeats.select(F.col("doc.id").alias("doc_id"), "start", "end", "source_id")


def remove_repeats(
    docs: DataFrame,
    min_words: int = 50,
    anchor_words: int = 20,
    counter: str = "n_removed",
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`.

    The column named by `counter` holds the number of words removed. Every row is returned, and
    whitespace outside the removed spans is preserved. Duplicates within a document are kept. Null,
    empty and short texts are unchanged. Rows with a null id are neither changed nor used as a
    source. Rows that share an id are not deduplicated against each other.
    """
    repeats = _maximal_repeats(keyed_texts(docs), min_words, anchor_words)
    edits = repeats.groupBy("doc").agg(
        F.flatten(F.sort_array(F.collect_list(F.array("start", "end")))).alias(
            "bounds"
        ),
        F.sum(F.col("end") - F.col("start")).alias("n_removed"),
    )
    text = F.col("row.text")
    # Mark the UDF nondeterministic so a downstream filter on the text does not evaluate it twice.
    remove_spans_udf = F.arrow_udf(_remove_word_spans, "string").asNondeterministic()
    deduplicated_text = remove_spans_udf(
        F.when(F.col("bounds").isNotNull(), text), "bounds"
    )
    return unwrap_rows(
        join_edits(docs, materialize_and_release_shuffles(edits)).withColumn(
            "shortened", deduplicated_text
        ),
        text=F.coalesce("shortened", text),
        **{counter: F.coalesce("n_removed", F.lit(0))},
    )


@tidy
def _maximal_repeats(texts: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must be from 1 to min_words")
    winnow = partial(_winnow, min_words=min_words, anchor_words=anchor_words)
    anchors = materialize_and_release_shuffles(
        flat_map_texts(texts, winnow, "anchor bigint, at int, before int, after int")
    )
    chains = materialize_and_release_shuffles(_chain_seeds(anchors))
    extended = materialize_and_release_shuffles(
        _extend_chains(_with_passages(chains, texts, min_words), min_words)
    )
    matched = extended.where("fingerprint IS NULL").drop("fingerprint")
    return _merge_overlaps(matched.unionByName(_match_remaining_windows(extended)))


def _winnow(
    texts: pa.Array, min_words: int, anchor_words: int
) -> tuple[np.ndarray, dict]:
    """Return each anchor's hash, position, and the left and right extent of windows selecting it."""
    words = Words(texts)
    ngram_hashes = window_hashes(words.hashes(), anchor_words)
    sort_keys = ngram_hashes & ~_POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    text_indices, window_starts = words.windows(min_words)
    min_keys = window_minima(sort_keys, min_words - anchor_words + 1)[window_starts]
    window_anchors = (min_keys & _POSITION_MASK).view(np.int64)
    first = np.flatnonzero(np.diff(window_anchors, prepend=-1))
    last = np.flatnonzero(np.diff(window_anchors, append=-1))
    anchor_positions = window_anchors[first]
    return text_indices[first], {
        "anchor": ngram_hashes[anchor_positions].view(np.int64),
        "at": (anchor_positions - words.offsets[text_indices[first]]).astype(np.int32),
        "before": (anchor_positions - window_starts[first]).astype(np.int32),
        "after": (window_starts[last] + min_words - anchor_positions).astype(np.int32),
    }


def _chain_seeds(anchors: DataFrame) -> DataFrame:
    """Chain seeds into spans of `doc`, `start` to `end`, that may match `source` at offset `shift`.

    `contested` lists the starts and ends of the chain's seeds whose anchor occurs more than twice.
    """
    start = F.col("at") - F.col("before")
    end = F.col("at") + F.col("after")
    multi_match_bounds = F.when(F.col("occurrences") > 2, F.array(start, end))
    first_occurrences = (
        anchors.groupBy("anchor")
        .agg(
            F.min(F.struct("doc", "at")).alias("origin"),
            F.max("doc.id").alias("latest_id"),
            F.count("*").alias("occurrences"),
        )
        .where("origin.doc.id < latest_id")
    )
    return (
        lookup(anchors, first_occurrences, "anchor")
        .where("doc != origin.doc OR at != origin.at")
        .groupBy(
            "doc",
            _segment_index("at").alias("segment"),
            F.col("origin.doc").alias("source"),
            _segment_index("origin.at").alias("source_segment"),
            (F.col("origin.at") - F.col("at")).alias("shift"),
        )
        .agg(
            F.min(start).alias("start"),
            F.max(end).alias("end"),
            F.flatten(F.collect_list(multi_match_bounds)).alias("contested"),
        )
    )


def _segment_index(position_col: str) -> Column:
    return F.floor(F.col(position_col) / _SEGMENT_WORDS)


def _with_passages(chains: DataFrame, texts: DataFrame, margin: int) -> DataFrame:
    """Add the word hashes of both sides of each chain, as `passage` and `source_passage`."""
    doc_keys = chains.select(
        F.explode(F.array("doc", "source")).alias("doc")
    ).distinct()
    hash_segments = partial(_hash_segments, margin=margin)
    segments = materialize_and_release_shuffles(
        flat_map_texts(
            with_texts(materialize_and_release_shuffles(doc_keys), texts),
            hash_segments,
            "segment bigint, hashes binary",
        )
    )

    def extract_passage(start: Column, segment_col: str) -> Column:
        word_offset = start - F.col(segment_col) * _SEGMENT_WORDS + margin
        n_words = F.col("end") - F.col("start")
        return F.substring("hashes", (8 * word_offset + 1).cast("int"), 8 * n_words)

    source_segments = segments.toDF("source", "source_segment", "hashes")
    return (
        lookup(chains, source_segments, ["source", "source_segment"])
        .withColumn(
            "source_passage",
            extract_passage(F.col("start") + F.col("shift"), "source_segment"),
        )
        .drop("hashes")
        .join(segments, ["doc", "segment"])
        .select(
            "doc",
            F.col("source.id").alias("source_id"),
            "start",
            "contested",
            extract_passage(F.col("start"), "segment").alias("passage"),
            "source_passage",
        )
    )


def _hash_segments(texts: pa.Array, margin: int) -> tuple[np.ndarray, dict]:
    """Hash each segment's words plus `margin` words on each side, zero-padded outside the text."""
    words = Words(texts)
    text_indices, segment_numbers = expand_run_indices(
        -(-words.counts // _SEGMENT_WORDS)
    )
    word_counts = words.counts[text_indices]
    segment_starts = segment_numbers * _SEGMENT_WORDS
    sizes = np.minimum(word_counts - segment_starts, _SEGMENT_WORDS) + 2 * margin
    segments, local_positions = expand_run_indices(sizes)
    positions = segment_starts[segments] + local_positions - margin
    in_bounds = (positions >= 0) & (positions < word_counts[segments])
    hashes = np.zeros(len(positions), np.uint64)
    hashes[in_bounds] = words.hashes()[
        (words.offsets[text_indices][segments] + positions)[in_bounds]
    ]
    return text_indices, {
        "segment": segment_numbers,
        "hashes": runs_to_binary(hashes, counts_to_offsets(sizes)),
    }


def _extend_chains(chains: DataFrame, min_words: int) -> DataFrame:
    """Return each chain's matching spans and the unmatched windows of its `contested` seeds.

    Only the unmatched windows have a non-null `fingerprint`.
    """

    def extend_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        word_hashes, offsets = to_flat_bytes(batch["passage"])
        word_hashes, offsets = word_hashes.view(np.uint64), offsets // 8
        rows, positions = expand_run_indices(np.diff(offsets))
        is_earlier = batch["source_id"].to_numpy() < batch["doc"].field("id").to_numpy()
        match_mask = (
            word_hashes == to_flat_bytes(batch["source_passage"])[0].view(np.uint64)
        ) & is_earlier[rows]
        cumulative_matches = counts_to_offsets(match_mask)
        window_starts = np.flatnonzero(positions + min_words <= np.diff(offsets)[rows])

        def is_match(indices: np.ndarray) -> np.ndarray:
            return (
                cumulative_matches[indices + min_words] - cumulative_matches[indices]
                == min_words
            )

        def build_spans(
            first: np.ndarray, last: np.ndarray, fingerprints: pa.Array
        ) -> pa.RecordBatch:
            span_chains = batch.select(["doc", "source_id", "start"]).take(rows[first])
            chain_starts = span_chains["start"].to_numpy()
            return pa.record_batch(
                {
                    "doc": span_chains["doc"],
                    "source_id": span_chains["source_id"],
                    "start": chain_starts + positions[first],
                    "end": chain_starts + positions[last] + min_words,
                    "fingerprint": fingerprints,
                }
            )

        matches = window_starts[is_match(window_starts)]
        first = matches[np.diff(matches + rows[matches], prepend=-2) != 1]
        last = matches[np.diff(matches + rows[matches], append=-2) != 1]
        yield build_spans(first, last, pa.nulls(len(first), pa.binary()))

        starts, ends = batch["contested"].flatten().to_numpy().reshape(-1, 2).T
        base_offsets = offsets[:-1] - batch["start"].to_numpy()
        base_offsets = np.repeat(
            base_offsets, batch["contested"].value_lengths().to_numpy() // 2
        )
        seed_indices, window_offsets = expand_run_indices(ends - starts - min_words + 1)
        candidates = (base_offsets + starts)[seed_indices] + window_offsets
        unmatched = candidates[~is_match(candidates)]
        fingerprint_halves = [
            window_hashes(hashes, min_words)[unmatched]
            for hashes in (word_hashes, mix64(word_hashes))
        ]
        yield build_spans(
            unmatched, unmatched, matrix_to_binary(np.column_stack(fingerprint_halves))
        )

    def extend_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["passage"]):
                yield from extend_batch(batch[row_slice])
        release_memory()

    span_schema = "source_id bigint, start bigint, end bigint, fingerprint binary"
    return chains.mapInArrow(
        extend_partition, f"doc {DOCUMENT_KEY_TYPE}, {span_schema}"
    )


def _match_remaining_windows(extended: DataFrame) -> DataFrame:
    """Return unmatched windows that share a fingerprint with one from an earlier document."""
    windows = extended.where("fingerprint IS NOT NULL").drop("source_id")
    first_occurrences = (
        windows.groupBy("fingerprint")
        .agg(F.min("doc.id").alias("source_id"), F.max("doc.id").alias("latest_id"))
        .where("source_id < latest_id")
    )
    duplicates = lookup(windows, first_occurrences, "fingerprint").where(
        "source_id < doc.id"
    )
    return duplicates.select("doc", "source_id", "start", "end")


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(cumulative_window))
        .groupBy("doc", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("source_id").alias("source_id"),
        )
    )


def _remove_word_spans(texts: pa.Array, bounds: pa.Array) -> pa.Array:
    """Remove the words between each pair of bounds, including their trailing whitespace."""
    edited_texts = [None] * len(texts)
    for row_slice in text_slices(texts):
        words = Words(texts[row_slice].fill_null(""))
        for row, span_bounds in enumerate(bounds[row_slice].to_pylist()):
            if span_bounds:
                end = words.text_offsets[row + 1] - 1
                starts = np.append(
                    words.starts[words.offsets[row] : words.offsets[row + 1]], end
                )
                byte_bounds = [words.text_offsets[row], *starts[span_bounds], end]
                fragments = [
                    words.data[left:right]
                    for left, right in zip(byte_bounds[::2], byte_bounds[1::2])
                ]
                edited_texts[row_slice.start + row] = b"".join(fragments)
    return pa.array(edited_texts, pa.string())
