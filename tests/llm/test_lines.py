"""Tests for alignment-based line deduplication."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginkit.llm import lines, queries
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_documents_df


def page(letters):
    """Build a text with one line per letter: long if it is uppercase, short otherwise."""
    return "\n".join(letter * 30 if letter.isupper() else letter for letter in letters)


def run_line_deduplication(spark, pages, **options):
    docs = make_documents_df(spark, map(page, pages))
    result = collect_by_id(lines.remove_common_blocks(docs, **options), "text")
    return [
        "".join(line[:1] for line in result[n].split("\n")) for n in range(len(pages))
    ]


@settings(database=None, derandomize=True)
@given(st.text("abcdef"), st.text("abcdef"))
def test_alignment_is_a_common_subsequence(earlier, later):
    aligned = lines.patience_diff(earlier, later)
    assert all(earlier[i] == later[j] for i, j in aligned)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(aligned))
    assert len(lines.patience_diff(later, later)) == len(later)


@settings(database=None, derandomize=True)
@given(st.permutations(range(9)))
def test_alignment_of_unique_lines_is_a_longest_common_subsequence(later):
    lcs_lengths = {}
    for line in later:
        lcs_lengths[line] = 1 + max(
            (n for prev, n in lcs_lengths.items() if prev < line), default=0
        )
    assert len(lines.patience_diff(range(9), later)) == max(lcs_lengths.values())


def test_repeated_lines_are_aligned_between_unique_lines():
    assert lines.patience_diff("p}A}B}q", "x}A}y}B}") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 6),
        (5, 7),
    ]


def test_removes_aligned_blocks_from_later_documents(spark):
    cases = {
        "tABxCDE": "tABxCDE",
        "FABxCG": "FG",
        # A moved line is not part of the alignment.
        "EABxCD": "E",
        # Short lines alone do not count as a match, and repeats within a document are allowed.
        "txHH": "txHH",
        "FyDE": "y",
    }
    assert run_line_deduplication(spark, [*cases, "tABxCDE", "txHH"]) == [
        *cases.values(),
        "",
        "",
    ]


def test_keeps_frequent_lines_only_in_first_document(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pages = ["ABZ"] * 200 + ["CZ", "ZD"]
    assert run_line_deduplication(spark, pages, rare_documents=5) == [
        "ABZ",
        *[""] * 199,
        "C",
        "D",
    ]


@pytest.mark.parametrize("size", [100, 101])
def test_removes_short_lines_with_their_block_for_any_group_size(spark, size):
    bodies = [f"the body of page number {number}" for number in range(size)]
    with_footer = [f"{body}\n{page('uZ v')}" for body in bodies]
    docs = make_documents_df(spark, [page("xAyBz")] * size + with_footer)
    expected = [page("xAyBz"), *[""] * (size - 1), with_footer[0], *bodies[1:]]
    assert collect_by_id(lines.remove_common_blocks(docs), "text") == dict(
        enumerate(expected)
    )


def test_deduplicates_blocks_and_documents_of_short_lines(spark):
    menu, table = "abcdefghijklmnopqrst", "01" * 10
    cases = {
        f"A{menu}B": f"A{menu}B",
        f"C{menu}D": "CD",
        f"u{table}v": f"u{table}v",
        f"w{table}x": "wx",
        # A block this small could match by chance.
        "EabF": "EabF",
        "yz": "yz",
        " ": " ",
    }
    assert run_line_deduplication(spark, [*cases, "yz", " "]) == [
        *cases.values(),
        "",
        " ",
    ]


@pytest.mark.parametrize("size", [10, 100, 101])
def test_removes_short_boilerplate_but_keeps_blank_lines(spark, size):
    bodies = [f"title {number}\n\nbody {number}" for number in range(size)]
    docs = make_documents_df(spark, [f"{body}\nTop" for body in bodies])
    expected = [f"{bodies[0]}\nTop", *bodies[1:]]
    assert collect_by_id(lines.remove_common_blocks(docs), "text") == dict(
        enumerate(expected)
    )


def test_remaining_lines_are_aligned_with_every_earlier_matching_document(spark):
    cases = {
        "AB": "AB",
        "BA": "B",
        "BAC": "C",
        # Only the immediately preceding document has nearly as many occurrences of the line.
        "D": "D",
        "EDD": "ED",
        "FDDD": "FD",
        "GDDDH": "GH",
        # The lines of a block may first occur in different documents.
        "I": "I",
        "Jx": "Jx",
        "KIx": "Kx",
        "LIx": "L",
    }
    assert run_line_deduplication(spark, [*cases, "BA"]) == [*cases.values(), ""]


def test_removes_every_line_aligned_with_an_earlier_document(spark):
    rng = random.Random(1)
    pages = ["".join(rng.sample("ABCDEFGHIJKLMNOP", 6)) for _ in range(60)]
    for doc_id, retained in enumerate(run_line_deduplication(spark, pages)):
        later = pages[doc_id]
        assert set(later).difference(*pages[:doc_id]) <= set(retained)
        for earlier in pages[:doc_id]:
            assert all(
                later[pos] not in retained
                for _, pos in lines.patience_diff(earlier, later)
            )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "\n".join(f"this is line number {number}" for number in range(20_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (None, long_text),
        (21, "another text"),
    ]
    docs = make_documents_df(
        spark, [*rows, (21, long_text.replace("\n", " \r\n") + "\nnew")]
    )
    result = lines.remove_common_blocks(
        docs.selectExpr("*", "1 AS lines", "2 AS deleted")
    )
    expected = [*[(*row, 1, 2, 0) for row in rows], (21, "new", 1, 2, 20_000)]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


def test_line_dedup_keeps_first_occurrences_and_empties_exact_duplicates(
    spark, realistic
):
    before = collect_by_id(spark.read.parquet(f"{realistic}/documents.parquet"), "text")
    after = collect_by_id(queries.line_dedup(spark, realistic), "text")
    lines_by_text = {
        text: {line.strip() for line in text.split("\n")} for text in before.values()
    }
    doc_frequency = Counter(
        line for doc_lines in lines_by_text.values() for line in doc_lines
    )
    boilerplate = {
        line for line, count in doc_frequency.items() if len(line) * (count - 1) >= 20
    }
    seen_lines, seen_texts = set(), set()

    def drop_lines(text, dropped):
        return [line for line in text.splitlines() if line.strip() not in dropped]

    for doc_id, text in sorted(before.items()):
        shared = lines_by_text[text] & seen_lines
        assert lines_by_text[text] - shared <= {
            line.strip() for line in after[doc_id].split("\n")
        }
        if text in seen_texts:
            assert after[doc_id] == ""
        elif shared.isdisjoint(boilerplate):
            assert after[doc_id] == text
        elif all(len(line) < 20 for line in shared):
            dropped = shared & boilerplate
            assert drop_lines(after[doc_id], dropped) == drop_lines(text, dropped)
        seen_lines |= lines_by_text[text]
        seen_texts.add(text)
