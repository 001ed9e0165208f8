"""Cross-document deduplication of line blocks using pairwise alignment.

A shared line indicates that two documents may overlap. Each document is paired with the earliest
document containing each of its lines, so the pair count grows with the number of lines rather than
quadratically with the size of a duplicate group. A patience diff aligns each pair, and matching
blocks are removed from the later document. If a rare line remains after that, its document is
aligned with every earlier document containing the line.

Exact duplicates of earlier documents skip alignment: all their lines are removed, and they do not
count toward document frequencies. A frequent line, such as a footer, is aligned like any other.
It is also a block on its own, kept only in the earliest document, regardless of position.

Lines are compared by 64-bit hashes, which are shuffled instead of the text until the final rewrite.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    keyed_texts,
    materialize_and_release_shuffles,
    tidy,
    unwrap_rows,
    join_edits,
)
from marginkit.llm.words import WORD_PATTERN
from marginkit.operators.combine import lookup, rows_in_groups, union_all


def remove_common_blocks(
    docs: DataFrame,
    rare_documents: int = 100,
    min_block_chars: int = 20,
    counter: str = "n_removed_lines",
) -> DataFrame:
    """Remove blocks of lines from `text` that also appear in earlier documents.

    Documents are ordered by `doc_id`, and all comparisons use the original input. Lines are split
    on line feeds and compared with surrounding whitespace trimmed. The earliest document
    containing a line always keeps every occurrence of it.

    All rows are returned. Null and blank texts are unchanged. Rows with a null id are neither
    changed nor used as sources. Rows that share an id are not deduplicated against each other.

    Args:
        rare_documents: A line is rare if it appears in at most this many distinct documents.
        min_block_chars: Blocks with fewer characters in total may match by chance. Such a block is
            removed only if the whole document is a duplicate, or if one line's length times the
            number of other documents containing it reaches this value.
        counter: Name of the output column that counts the removed lines.
    """
    deletions = _find_lines_to_delete(
        keyed_texts(docs), rare_documents, min_block_chars
    )

    def join_retained_lines(lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "deleted"
        )
        return F.array_join(
            F.transform(retained_positions, lambda position: lines[position]), "\n"
        )

    # Passing the lines as a lambda argument splits the text only once, even if Spark inlines it.
    lines = F.when(F.col("deleted").isNotNull(), F.array(F.split("row.text", "\n")))
    deduplicated_text = F.transform(lines, join_retained_lines)[0]
    return unwrap_rows(
        join_edits(docs, deletions),
        text=F.coalesce(deduplicated_text, "row.text"),
        **{counter: F.coalesce(F.array_size("deleted"), F.lit(0)).cast("bigint")},
    )


def patience_diff(
    earlier: Sequence[Hashable], later: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Align two sequences and return the index pairs of matching lines, ascending in both.

    Matches the common prefix and suffix first, then the longest common subsequence of the lines
    that occur exactly once on each side, and repeats the process on the remaining gaps.
    """
    matches = []
    gaps = [(0, len(earlier), 0, len(later))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and earlier[i] == later[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and earlier[i_end - 1] == later[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        earlier_unique, later_unique = _unique_lines(earlier, i, i_end), _unique_lines(
            later, j, j_end
        )
        anchors = _longest_increasing_subsequence(
            [
                (earlier_unique[line], pos)
                for line, pos in later_unique.items()
                if line in earlier_unique
            ]
        )
        if anchors:
            matches += anchors
            gap_bounds = pairwise([(i - 1, j - 1), *anchors, (i_end, j_end)])
            gaps += [
                (left[0] + 1, right[0], left[1] + 1, right[1])
                for left, right in gap_bounds
            ]
    return sorted(matches)


def _unique_lines(
    lines: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(lines[start:end])
    return {lines[pos]: pos for pos in range(start, end) if counts[lines[pos]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find a longest increasing subsequence using patience sorting."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair)
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


@tidy
def _find_lines_to_delete(
    texts: DataFrame, rare_documents: int, min_block_chars: int
) -> DataFrame:
    """Return each affected `doc` with the line positions to remove in `deleted`."""
    hashed_docs = materialize_and_release_shuffles(_hash_lines(texts, min_block_chars))
    exact_duplicates = materialize_and_release_shuffles(
        _find_exact_duplicates(hashed_docs)
    )
    distinct_docs = materialize_and_release_shuffles(
        hashed_docs.join(exact_duplicates, "doc", "left_anti")
    )
    shared_lines = materialize_and_release_shuffles(
        _find_shared_lines(distinct_docs, rare_documents, min_block_chars)
    )
    duplicate_lines = shared_lines.where("source.doc.id < doc.id")

    def explode_positions(df: DataFrame) -> DataFrame:
        return df.select("doc", F.explode("positions").alias("position"))

    def align_pairs(pairs: DataFrame) -> DataFrame:
        return explode_positions(_aligned_blocks(pairs, distinct_docs, min_block_chars))

    initial_matches = materialize_and_release_shuffles(
        align_pairs(_earliest_source_pairs(duplicate_lines))
    )
    fallback_matches = align_pairs(
        _unmatched_line_pairs(shared_lines.where("is_rare"), initial_matches)
    )
    frequent_lines = duplicate_lines.where("NOT is_rare")
    return (
        union_all(
            [
                explode_positions(exact_duplicates),
                explode_positions(frequent_lines),
                initial_matches,
                fallback_matches,
            ]
        )
        .groupBy("doc")
        .agg(F.collect_set("position").alias("deleted"))
    )


def _hash_lines(texts: DataFrame, min_block_chars: int) -> DataFrame:
    """Compute the line `hashes` and `lengths` of each non-blank `doc`.

    `fences` holds the positions of lines long enough to form a block, plus a sentinel at each end.
    """
    trimmed_lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r"))
    )
    long_line_positions = F.transform(
        "lines", lambda line, pos: F.when(F.length(line) >= min_block_chars, pos)
    )
    boundaries = F.concat(
        F.array(F.lit(-1)),
        F.array_compact(long_line_positions),
        F.array(F.size("lines")),
    )
    return (
        texts.where(F.col("text").rlike(WORD_PATTERN))
        .select("doc", trimmed_lines.alias("lines"))
        .select(
            "doc",
            F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
            F.transform("lines", lambda line: F.length(line)).alias("lengths"),
            boundaries.alias("fences"),
        )
        .distinct()
    )


def _find_exact_duplicates(hashed_docs: DataFrame) -> DataFrame:
    """Return all line `positions` of each `doc` with the same line sequence as an earlier one."""
    content_hashes = hashed_docs.select(
        "doc", F.xxhash64("hashes").alias("content"), F.size("hashes").alias("size")
    )
    return (
        rows_in_groups(content_hashes, ["content"], earliest=F.min("doc.id"))
        .where("earliest < doc.id")
        .select("doc", F.sequence(F.lit(0), F.col("size") - 1).alias("positions"))
    )


def _find_shared_lines(
    hashed_docs: DataFrame, rare_documents: int, min_block_chars: int
) -> DataFrame:
    """Return one row per `doc` and shared non-blank line, with the earliest document as `source`.

    `start` and `end` span the line's `positions` and any adjacent short lines. `is_evidence` flags
    lines that are too long or too frequent to be shared by chance.
    """
    boundaries = F.col("fences")
    segment_index = F.col("number")
    position = F.col("position")
    is_long = position == boundaries[segment_index]
    doc_lines = materialize_and_release_shuffles(
        hashed_docs.withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.size(boundaries) - 2))
        )
        .withColumn(
            "position",
            F.explode(
                F.sequence(boundaries[segment_index], boundaries[segment_index + 1] - 1)
            ),
        )
        .where(F.get("lengths", position) > 0)
        # Drop the arrays before aggregating, or they would be copied for every line.
        .select(
            "doc",
            "position",
            F.col("hashes")[position].alias("line"),
            F.col("lengths")[position].alias("length"),
            is_long.alias("is_long"),
            (boundaries[segment_index - is_long.cast("int")] + 1).alias("start"),
            boundaries[segment_index + 1].alias("end"),
        )
        .groupBy("doc", "line", "length", "is_long")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_list("position").alias("positions"),
        )
    )
    shared_lines = (
        doc_lines.groupBy("line")
        .agg(
            F.min(F.struct("doc", "start", "end")).alias("source"),
            F.count("*").alias("holders"),
        )
        .where("holders > 1")
    )
    is_rare = F.col("holders") <= rare_documents
    is_evidence = ~is_rare | (
        F.col("length") * (F.col("holders") - 1) >= min_block_chars
    )
    return (
        lookup(doc_lines, shared_lines, "line")
        .withColumns({"is_rare": is_rare, "is_evidence": is_evidence})
        .drop("length", "holders")
    )


def _earliest_source_pairs(duplicate_lines: DataFrame) -> DataFrame:
    """Build (`doc`, `source`) pairs with their shared line ranges and `evidence` positions."""
    # Align short and frequent lines separately so they cannot displace long, rare matches.
    is_distinctive = (F.col("is_rare") & F.col("is_long")).alias("is_telling")
    evidence = F.when(F.col("is_evidence"), F.col("positions"))
    return duplicate_lines.groupBy(
        "doc", F.col("source.doc").alias("source"), is_distinctive
    ).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("source.start").alias("source_start"),
        F.max("source.end").alias("source_end"),
        F.flatten(F.collect_list(evidence)).alias("evidence"),
    )


def _unmatched_line_pairs(
    rare_lines: DataFrame, matched_positions: DataFrame
) -> DataFrame:
    """Pair each `doc` with every earlier document containing one of its unmatched rare lines.

    The line ranges start at 0 and have a null end, so the documents are aligned in full.
    """
    unmatched_lines = (
        rare_lines.where("source.doc.id < doc.id")
        .select("doc", "line", "is_evidence", F.explode("positions").alias("position"))
        .join(matched_positions, ["doc", "position"], "left_anti")
        .groupBy("doc", "line")
        .agg(
            F.collect_list(F.when(F.col("is_evidence"), F.col("position"))).alias(
                "evidence"
            )
        )
    )
    start, end = F.lit(0), F.lit(None).cast("int")
    return (
        unmatched_lines.join(
            rare_lines.select("line", F.col("doc").alias("source")), "line"
        )
        .where("source.id < doc.id")
        .groupBy("doc", "source")
        .agg(F.flatten(F.collect_list("evidence")).alias("evidence"))
        .withColumns(
            {"start": start, "end": end, "source_start": start, "source_end": end}
        )
    )


def _aligned_blocks(
    pairs: DataFrame, hashed_docs: DataFrame, min_block_chars: int
) -> DataFrame:
    """Align each pair's line ranges and return the matching `positions` in the later `doc`."""

    def slice_range(array_col: str, start: str = "start", end: str = "end") -> Column:
        return F.slice(
            array_col,
            F.col(start) + 1,
            F.coalesce(end, F.size(array_col)) - F.col(start),
        )

    pairs = materialize_and_release_shuffles(pairs)
    align_fn = partial(_align_batches, min_block_chars)
    return (
        lookup(
            pairs, hashed_docs.select(F.col("doc").alias("source"), "hashes"), "source"
        )
        .withColumn("earlier", slice_range("hashes", "source_start", "source_end"))
        .drop("hashes")
        .transform(lookup, hashed_docs.drop("fences"), "doc", like=pairs)
        .withColumns(
            {"later": slice_range("hashes"), "lengths": slice_range("lengths")}
        )
        .select("doc", "earlier", "later", "lengths", "start", "evidence")
        .mapInArrow(align_fn, f"doc {DOCUMENT_KEY_TYPE}, positions array<int>")
    )


def _align_batches(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = batch.drop_columns("doc").to_pylist()
        positions_per_pair = [_block_positions(min_chars, **pair) for pair in pairs]
        positions = pa.array(positions_per_pair, pa.list_(pa.int32()))
        yield pa.record_batch({"doc": batch["doc"], "positions": positions})


def _block_positions(
    min_chars: int,
    earlier: list,
    later: list,
    lengths: list[int],
    start: int,
    evidence: list[int],
) -> list[int]:
    """Return the line positions to remove from the later document.

    A matching block qualifies if it has at least `min_chars` characters or an `evidence` line.
    """
    evidence_offsets = {pos - start for pos in evidence}
    matched_offsets = set()
    for block in _common_blocks(earlier, later):
        if sum(
            lengths[block.start : block.stop]
        ) >= min_chars or not evidence_offsets.isdisjoint(block):
            matched_offsets.update(block)
    return [start + offset for offset in matched_offsets]


def _common_blocks(
    earlier: Sequence[Hashable], later: Sequence[Hashable]
) -> Iterator[range]:
    """Yield the range in `later` of each maximal matching block that contains an aligned line.

    Lines present on only one side are excluded from the diff, because they would hide blocks that
    have no unique line, such as table cells.
    """
    shared_lines = set(earlier) & set(later)
    earlier_positions = [
        pos for pos, line in enumerate(earlier) if line in shared_lines
    ]
    later_positions = [pos for pos, line in enumerate(later) if line in shared_lines]
    shift, end = 0, 0
    for i, j in patience_diff(
        [earlier[pos] for pos in earlier_positions],
        [later[pos] for pos in later_positions],
    ):
        if (
            later_positions[j] < end
            and earlier_positions[i] - later_positions[j] == shift
        ):
            continue
        shift = earlier_positions[i] - later_positions[j]
        start = later_positions[j]
        end = later_positions[j]
        while start > max(0, -shift) and later[start - 1] == earlier[start - 1 + shift]:
            start -= 1
        while (
            end < min(len(later), len(earlier) - shift)
            and later[end] == earlier[end + shift]
        ):
            end += 1
        yield range(start, end)
