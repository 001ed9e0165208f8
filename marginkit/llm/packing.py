"""Pack document chunks into fixed-length sequences using non-negative least squares (NNLS).

The method follows Krell, Kosec, Perez and Fitzgibbon, "Efficient Sequence Packing without
Cross-contamination" (2021). It enumerates all combinations of a few lengths that fill the context
window, then solves for the repeat counts that best match the length histogram. The counts are
rounded, and the remaining chunks are packed with best-fit decreasing.

The packing plan depends only on the histogram, so its size is bounded by the context window rather
than the corpus size. Spark assigns row numbers per chunk length and joins the chunks to the plan.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.llm.batches import expand_run_indices
from marginkit.llm.corpus import materialize_and_release_shuffles, unwrap_rows
from marginkit.operators.sliced_window import RowNumber, SlicedWindow
from marginkit.sources.literals import create_literal_df

# When selecting combinations, lengths are rounded up into at most this many bins.
_NUM_LENGTH_BINS = 256
# Maximum number of chunks in an enumerated combination; the greedy step may add more.
_MAX_PACKING_DEPTH = 4


class Layout(NamedTuple):
    """The chunk `lengths` in a sequence and the number of sequences that use this layout."""

    lengths: tuple[int, ...]
    repeats: int


def pack_pieces(chunks: DataFrame, window: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each chunk.

    Sequence ids are consecutive from 0, and the chunks in a sequence are contiguous from offset 0.
    Duplicate rows are placed separately. Raises ValueError if any `length` is null or outside the
    range 1 to `window`.
    """
    chunks = materialize_and_release_shuffles(chunks)
    histogram = dict(chunks.groupBy("length").count().take(window + 1))
    if not all(length in range(1, window + 1) for length in histogram):
        raise ValueError(f"every length must be from 1 to {window}")
    placements = create_literal_df(
        chunks.sparkSession,
        _iter_placements(plan_layouts(histogram, window)),
        "length bigint, skipped bigint, taken bigint, run int, sequence bigint, offset bigint",
    )
    hashed = chunks.select(
        "length", F.xxhash64("*").alias("draw"), F.struct("*").alias("row")
    )
    numbered = SlicedWindow(hashed, ["length"], ["draw"]).scan(
        hashed, number=RowNumber()
    )
    assigned = (
        numbered.join(F.broadcast(placements), "length")
        .withColumn("turn", F.col("number") - 1 - F.col("skipped"))
        .where("turn >= 0 AND turn < taken")
    )
    return unwrap_rows(
        assigned,
        sequence_id=F.expr("sequence + turn DIV run"),
        offset=F.expr("offset + turn % run * length"),
    )


def assemble_sequences(packed: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Return one row per `sequence_id` with padded `ids`, `n_tokens`, `doc_ids` and `offsets`.

    A sequence is padded to `window` unless its length is a power of two.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        chunks, F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded_bytes = 4 * padded_length(F.col("n_tokens"), window).cast("int")
    return sequences.select(
        "sequence_id",
        F.rpad(ids, padded_bytes, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def padded_length(n_tokens: Column, window: int) -> Column:
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window)


def plan_layouts(histogram: Mapping[int, int], window: int) -> list[Layout]:
    """Return layouts that together contain exactly the chunks in the length histogram."""
    bin_width = ceil(window / _NUM_LENGTH_BINS)
    remaining = Counter(histogram)
    bins: list[list[int]] = [[] for _ in range(window // bin_width + 1)]
    for length in sorted(remaining):
        if ceil(length / bin_width) < len(bins):
            bins[ceil(length / bin_width)].append(length)
    bin_counts = np.array(
        [sum(remaining[length] for length in lengths) for lengths in bins], float
    )

    combinations = _combinations(window // bin_width)
    layouts = []
    for column_index, repeats in zip(
        *non_negative_least_squares(combinations, bin_counts)
    ):
        used_bins = [
            bins[bin_index] for bin_index in combinations[:, column_index] if bin_index
        ]
        layouts += _fill_combination(used_bins, round(repeats), remaining)
    return _best_fit_decreasing(layouts, +remaining, window)


def non_negative_least_squares(
    combinations: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices of `combinations` and the repeat counts that best fit `target`.

    Each column lists the indices of `target` that it increments, with 0 marking an unused slot.
    Uses the Lawson-Hanson active set method without materializing the full matrix.
    """
    selected, repeats = np.empty(0, int), np.empty(0)
    matrix = np.empty((len(target) - 1, 0))
    for _ in range(10 * len(target)):
        gains = np.append(0, target[1:] - matrix @ repeats)[combinations].sum(axis=0)
        best = gains.argmax()
        if gains[best] <= 1e-7 * target.max():
            break
        column = np.bincount(combinations[:, best], minlength=len(target))[1:]
        matrix = np.column_stack([matrix, column])
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0)
        while (
            unconstrained := np.linalg.solve(matrix.T @ matrix, matrix.T @ target[1:])
        ).min() < 0:
            negative_indices = np.flatnonzero(unconstrained < 0)
            step_sizes = (
                repeats[negative_indices] / (repeats - unconstrained)[negative_indices]
            )
            keep_mask = (
                np.arange(len(selected)) != negative_indices[step_sizes.argmin()]
            )
            repeats = (repeats + step_sizes.min() * (unconstrained - repeats))[
                keep_mask
            ]
            selected = selected[keep_mask]
            matrix = matrix[:, keep_mask]
        repeats = unconstrained
    return selected, repeats


def _combinations(total: int) -> np.ndarray:
    """Return the integer partitions of `total` into at most `_MAX_PACKING_DEPTH` parts.

    Each column is one partition, in descending order and padded with zeros.
    """
    parts = np.empty((0, 1), int)
    for parts_left in range(_MAX_PACKING_DEPTH, 0, -1):
        remainder = total - parts.sum(axis=0)
        min_part = -(-remainder // parts_left)
        max_part = np.minimum(remainder, parts.min(axis=0, initial=total))
        columns, increments = expand_run_indices(max_part - min_part + 1)
        parts = np.vstack([parts[:, columns], min_part[columns] + increments])
    return parts


def _fill_combination(
    bins: list[list[int]], repeats: int, remaining: Counter
) -> Iterator[Layout]:
    """Yield layouts with one actual length per bin, consuming `remaining` while it has enough."""
    while repeats:
        needed = Counter()
        for lengths in bins:
            length = next(
                (length for length in lengths if remaining[length] > needed[length]),
                None,
            )
            if length is None:
                return
            needed[length] += 1
        n_filled = min(
            repeats, *(remaining[length] // count for length, count in needed.items())
        )
        remaining.subtract(
            {length: count * n_filled for length, count in needed.items()}
        )
        repeats -= n_filled
        yield Layout(tuple(needed.elements()), n_filled)


def _best_fit_decreasing(
    layouts: list[Layout], remaining: Counter, window: int
) -> list[Layout]:
    """Add the remaining chunks in batches, longest first, to the fullest sequences they fit in."""
    by_space = sorted((window - sum(layout.lengths), layout) for layout in layouts)
    by_space.append((window, Layout((), remaining.total())))
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            space, (lengths, repeats) = by_space.pop(bisect_left(by_space, (length,)))
            per_seq = min(space // length, count)
            n_filled = min(repeats, count // per_seq)
            insort(
                by_space,
                (
                    space - per_seq * length,
                    Layout(lengths + (length,) * per_seq, n_filled),
                ),
            )
            if n_filled < repeats:
                insort(by_space, (space, Layout(lengths, repeats - n_filled)))
            count -= per_seq * n_filled
    return [layout for _, layout in by_space if layout.lengths]


def _iter_placements(layouts: list[Layout]) -> Iterator[tuple]:
    """Yield the chunk range, first sequence id and offset of each equal-length run in a layout."""
    assigned_counts, sequence_id = Counter(), 0
    for lengths, repeats in layouts:
        offset = 0
        for length, group in groupby(lengths):
            run_size = len(list(group))
            yield length, assigned_counts[
                length
            ], run_size * repeats, run_size, sequence_id, offset
            assigned_counts[length] += run_size * repeats
            offset += run_size * length
        sequence_id += repeats
