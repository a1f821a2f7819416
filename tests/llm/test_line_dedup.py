"""Tests for line deduplication: patience diff examples, properties and a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product, takewhile

import pytest

from cohortloom.llm import jobs, line_dedup
from cohortloom.llm.line_dedup import remove_shared_lines
from cohortloom.llm.patience import align, find_common_blocks
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sort_distinct_documents,
    collect_row_counts,
    read_sample_rows,
)

COLUMNS = ("doc_id", "n_lines", "n_removed", "removed_lines", "text")


def reference_patience_diff(old, new):
    """Yield matching positions of two (position, line) lists, using a naive patience diff."""
    for _ in ("beginnings", "ends"):
        equal = list(takewhile(lambda pair: pair[0][1] == pair[1][1], zip(old, new)))
        yield from ((a[0], b[0]) for a, b in equal)
        old, new = old[len(equal) :][::-1], new[len(equal) :][::-1]
    old_index = defaultdict(list)
    new_index = defaultdict(list)
    for index, side in ((old_index, old), (new_index, new)):
        for i, (_, line) in enumerate(side):
            index[line].append(i)
    common = [line for line in old_index if line in new_index]
    unique = [line for line in common if len(old_index[line] + new_index[line]) == 2]
    occurrence_pairs = (
        zip(old_index[line], new_index[line]) for line in unique or common
    )
    candidates = sorted(pair for pairs in occurrence_pairs for pair in pairs)
    chains = [[]]
    for candidate in candidates:
        eligible = (
            chain
            for chain in reversed(chains)
            if not chain or chain[-1][1] < candidate[1]
        )
        chains.append([*max(eligible, key=len), candidate])
    if anchors := max(reversed(chains), key=len):
        yield from ((old[a][0], new[b][0]) for a, b in anchors)
        for (a, b), (c, d) in pairwise([(-1, -1), *anchors, (len(old), len(new))]):
            yield from reference_patience_diff(old[a + 1 : c], new[b + 1 : d])


def brute_force(rows, max_documents):
    def normalise_line(line):
        return line.strip(" \t\r\f\v") if any(map(str.isalnum, line)) else None

    def find_aligned_positions(row, candidates):
        for candidate in candidates - {row}:
            old, new = (
                [*enumerate(content_by_doc[side].values())] for side in (candidate, row)
            )
            matches = set(reference_patience_diff(old, new))
            positions = list(content_by_doc[row])
            for a, b in matches:
                yield from range(
                    positions[b - 1 if (a - 1, b - 1) in matches else b],
                    positions[b] + 1,
                )

    lines = {
        row: row[1].split("\n") if row[1] else []
        for row in sort_distinct_documents(rows)
    }
    content_by_doc = {}
    originals = {}
    results = {}
    docs_by_line = defaultdict(list)
    first_unmatched_doc = {}
    for row, doc_lines in lines.items():
        content = content_by_doc[row] = {
            i: line for i, line in enumerate(map(normalise_line, doc_lines)) if line
        }
        originals.setdefault(tuple(content.values()), row)
        for line in set(content.values()):
            docs_by_line[line].append(row)
    for row, content in content_by_doc.items():
        content_key = tuple(content.values())
        candidates = {
            originals[content_key],
            *(docs_by_line[line][0] for line in content_key),
        }
        removed = set(find_aligned_positions(row, candidates))
        for pos, line in content.items():
            if pos not in removed and docs_by_line[line][0] != row:
                candidates.add(first_unmatched_doc.setdefault(line, row))
                if len(docs_by_line[line]) <= max_documents:
                    candidates.update(
                        docs_by_line[line][: docs_by_line[line].index(row)]
                    )
        removed = set(find_aligned_positions(row, candidates))
        cleaned_text = "\n".join(
            line for pos, line in enumerate(lines[row]) if pos not in removed
        )
        results[row] = (
            len(lines[row]),
            len(removed),
            tuple(sorted(removed)),
            row[1] and cleaned_text,
        )
    return [(row[0], *results[row]) for row in rows]


def test_alignment_anchors_on_unique_lines():
    assert find_common_blocks("xabcyde", "deqabcz") == [range(3, 6)]
    # A longest common subsequence would match the three repeated items instead.
    assert align("1...u2", "3u...4") == [(4, 1)]
    assert find_common_blocks("ab.cd", "xab.cdy") == [range(1, 6)]
    assert find_common_blocks("1aa2", "3aa4") == [range(1, 3)]
    assert align("ab", "cd") == align("", "a") == []


def test_alignments_are_ordered_and_longest_among_unique_items():
    rng = random.Random(0)
    for _ in range(300):
        old, new = (rng.choices("abcdef", k=rng.randrange(12)) for _ in range(2))
        matches = align(old, new)
        assert all(old[a] == new[b] for a, b in matches)
        assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
        assert bool(matches) == bool(set(old) & set(new))

        shuffled = rng.sample(range(7), 7)
        subsequences = (seq for n in range(8) for seq in combinations(shuffled, n))
        longest = max(len(seq) for seq in subsequences if list(seq) == sorted(seq))
        assert len(align(range(7), shuffled)) == longest


def test_aligns_repeated_line_in_long_texts():
    old, new = (
        [item for i in range(30_000) for item in (0, (side, i))] for side in "ab"
    )
    assert align(old, new) == [(pos, pos) for pos in range(0, 60_000, 2)]


def test_removes_shared_blocks_from_later_document(spark):
    rows = [
        (1, "title\nfirst\n\nsecond\n}\nthird\nfooter"),
        (2, "other\n  first\r\n\nsecond\nmine\n\nalso mine\nfooter"),
        (3, "third\ntitle\n}\nlast\nfooter"),
        (4, "twice\n\ntwice\n}\n"),
    ]
    cleaned = remove_shared_lines(make_documents_df(spark, rows), max_documents=2)
    assert sorted(collect_row_counts(cleaned, "doc_id", "text")) == [
        rows[0],
        (2, "other\nmine\n\nalso mine"),
        (3, "title\n}\nlast"),
        rows[3],
    ]


def test_empties_duplicate_when_repeated_line_first_appears_in_third_document(spark):
    rows = [
        (1, "refrain"),
        (2, "refrain\nverse\nrefrain"),
        (3, "refrain\nverse\nrefrain"),
    ]
    cleaned = remove_shared_lines(make_documents_df(spark, rows))
    assert sorted(collect_row_counts(cleaned, "doc_id", "text")) == [
        rows[0],
        (2, "verse\nrefrain"),
        (3, ""),
    ]


def test_frequent_line_does_not_split_block(spark):
    text = "head\n---\nnotice\n---\nfoot"
    rows = [(1, "notice"), (2, text), (3, text)]
    cleaned = remove_shared_lines(make_documents_df(spark, rows), max_documents=2)
    assert sorted(collect_row_counts(cleaned, "doc_id", "text")) == [
        rows[0],
        (2, "head\n---\n---\nfoot"),
        (3, ""),
    ]


def test_later_documents_sharing_a_line_are_aligned_with_each_other(spark):
    x, y = "x1\nx2\nx3", "y1\ny2"
    rows = [
        (1, f"{x}\n{y}"),
        (2, f"{y}\n{x}"),
        (3, f"{y}\n{x}"),
        (4, f"mine\n{y}\n\n{x}"),
    ]
    cleaned = remove_shared_lines(make_documents_df(spark, rows))
    assert sorted(collect_row_counts(cleaned, "doc_id", "text")) == [
        rows[0],
        (2, y),
        (3, ""),
        (4, "mine"),
    ]


def test_document_frequency_does_not_affect_removed_lines(spark):
    cases = [
        (["head L"], "L mid L end L", "L mid L end"),
        (["X Y"], "Y own X", "own X"),
        (["P Q", "Q P"], "mine Q P", "mine"),
    ]
    rows, expected = [], {}
    for n_docs, (earlier, last, expected_text) in product((3, 32, 33, 200), cases):
        texts = [
            *earlier,
            *earlier[-1:] * (n_docs - 1 - len(earlier)),
            last,
            expected_text,
        ]
        *texts, expected[len(rows) + n_docs - 1] = (
            "\n".join(f"{word} of {n_docs}" for word in text.split()) for text in texts
        )
        rows += enumerate(texts, len(rows))
    actual = dict(
        remove_shared_lines(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert {doc_id: actual[doc_id] for doc_id in expected} == expected


@pytest.mark.parametrize("n_copies", [32, 33])
def test_near_duplicates_need_one_alignment_each(spark, monkeypatch, n_copies):
    pair_counts = []
    original_fn = line_dedup._aligned_places
    monkeypatch.setattr(
        line_dedup,
        "_aligned_places",
        lambda *args: pair_counts.append(args[0].count()) or original_fn(*args),
    )
    text = "\n".join(f"entry {i}." for i in range(500))
    rows = [
        (i, text.replace(f"entry {i + 1}.", f"own {i}")) for i in range(1, n_copies)
    ]
    cleaned = remove_shared_lines(make_documents_df(spark, [(0, text), *rows]))
    assert sorted(collect_row_counts(cleaned, "doc_id", "text"))[1:] == [
        (i, f"own {i}") for i, _ in rows
    ]
    assert pair_counts == [n_copies - 1]


@pytest.mark.usefixtures("as_if_huge")
def test_matches_brute_force_on_duplicates_shuffled_lines_and_edge_cases(spark):
    rng = random.Random(1)
    pool = [f"line {i}" for i in range(150)] + [
        "",
        "",
        "---",
        "common",
        "common",
        " common ",
    ] * 5
    long_text = "\n".join(f"entry {i}" for i in range(30_000))
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(12)))) for i in range(100)]
    rows += [(200 + i, "copied\n\nall over") for i in range(60)]
    rows += [(300, long_text), (301, f"new\n{long_text[1000:]}")]
    rows += [(301, "entry 7"), (None, "line 3"), *EDGE_CASE_DOCUMENTS]
    cleaned = remove_shared_lines(make_documents_df(spark, rows), max_documents=5)
    assert collect_row_counts(cleaned, *COLUMNS) == Counter(brute_force(rows, 5))


def test_handles_document_overlapping_thousands_of_others(spark):
    entries = [f"entry {i}" for i in range(20_000)]
    combined_text = "\n".join(entries)
    rows = [(i, entry) for i, entry in enumerate(entries) if i != 10_000] + [
        (10_000, combined_text)
    ]
    cleaned = remove_shared_lines(make_documents_df(spark, rows))
    assert sorted(
        collect_row_counts(cleaned.where("text <> ''"), "doc_id", "text")
    ) == [
        *rows[:10_000],
        (10_000, "\n".join(entries[10_000:])),
    ]


def test_handles_empty_input(spark):
    assert remove_shared_lines(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    actual = collect_row_counts(jobs.deduplicate_lines(spark, sample_dir), *COLUMNS)
    assert actual == Counter(brute_force(rows, 32))
    before, after = (
        {line.strip() for r in t for line in r[-1].split("\n")} for t in (rows, actual)
    )
    assert before - after <= {""}
