from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.llm.decontamination import (
    find_contamination_in_index,
    drop_contaminated,
    find_contamination,
)
from tallyworks.llm.phrase_index import (
    build_index,
    find_phrases,
    get_indexed_documents,
    compute_phrase_coverage,
)
from tallyworks.llm.words import split_words
from tallyworks.scratch import stage
from tests.llm.corpus import documents, prose, with_clashing_columns, words
from tests.support import row_multiset, measure_row_counts, table


def occurrences(
    tokens: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    spans = []
    for start in (i for i, word in enumerate(tokens) if word == phrase[0]):
        remaining, stop = list(phrase), start
        while remaining and stop < min(len(tokens), start + len(phrase) + slop):
            remaining = remaining[tokens[stop] == remaining[0] :]
            stop = stop + 1
        if not remaining:
            spans.append((start, stop))
    return spans


def brute_force(rows: list[tuple], items: list[tuple]) -> Counter:
    expected = Counter()
    for doc_id, text in rows:
        text = words(text)
        covered = set()
        matched_ids = set()
        for item_id, item in (
            (item_id, words(item)) for item_id, item in items if words(item)
        ):
            for offset in range(max(1, len(item) - 12)):
                for start, stop in occurrences(text, item[offset : offset + 13], 0):
                    covered.update(range(start, stop))
                    matched_ids.add(item_id)
        sorted_ids = tuple(sorted(map(str, matched_ids - {None})))
        expected[
            doc_id,
            len(text),
            len(covered),
            sorted_ids,
            bool(covered) and 20 * len(covered) >= len(text),
        ] += 1
    return expected


def benchmark(spark, items):
    return with_clashing_columns(table(spark, "item_id long, text string", items))


def found(spark, rows, items) -> Counter:
    result = find_contamination(
        with_clashing_columns(documents(spark, rows)), benchmark(spark, items)
    ).collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in result
    )


@given(st.lists(st.none() | st.text("aZ9 _\nÉé\0日", max_size=12), max_size=6))
def test_split_words_matches_regex_tokenizer(texts):
    result = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [result.terms[code].as_py().decode() for code in result.codes]
    assert [
        tokens[start:stop] for start, stop in zip(result.offsets, result.offsets[1:])
    ] == list(map(words, texts))


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_over_many_segments_and_blocks(
    spark, many_tasks, slop
):
    rows = [(doc_id, prose(doc_id, doc_id % 40, vocabulary=5)) for doc_id in range(60)]
    phrases = [
        (str(n), words(prose(f"phrase {n}", 1 + n % 5, vocabulary=6)))
        for n in range(25)
    ]
    index = stage(build_index(documents(spark, rows), segment_bytes=400))
    queries = table(spark, "label string, terms array<string>", phrases)
    expected = Counter(
        (doc_id, label, *span)
        for doc_id, text in rows
        for label, phrase in phrases
        for span in occurrences(words(text), phrase, slop)
    )
    assert (
        row_multiset(
            find_phrases(index, queries, slop, block_words=30),
            "doc_id",
            "label",
            "start",
            "stop",
        )
        == expected
    )

    coverage = compute_phrase_coverage(index, queries, slop, block_words=30)
    spans, labels = (
        df.join(get_indexed_documents(index), ["segment", "ordinal"]) for df in coverage
    )
    assert set(row_multiset(labels, "doc_id", "label")) == {
        match[:2] for match in expected
    }
    assert {
        (doc_id, pos)
        for doc_id, *span in row_multiset(spans, "doc_id", "start", "stop")
        for pos in range(*span)
    } == {(doc_id, pos) for doc_id, _, *span in expected for pos in range(*span)}


def test_search_avoids_row_explosion(spark):
    # Neither windows x segments nor occurrences x items should be materialized as rows. Every segment contains every
    # word of every window, and one document has 50,000 occurrences of a window shared by all items.
    items = [(n, "0 " * 13 + prose(f"item {n}", 20, vocabulary=9)) for n in range(100)]
    texts = [
        (0, "0 " * 50_000),
        *[(n, "0 " + prose(n, 200, vocabulary=9)) for n in range(1, 100)],
    ]
    index = stage(build_index(documents(spark, texts), segment_bytes=500))
    result = []

    def run_search():
        result.extend(
            find_contamination_in_index(index, benchmark(spark, items))
            .filter("n_hit > 0")
            .collect()
        )

    row_counts = measure_row_counts(spark, run_search)
    num_windows = 1 + 100 * 20
    assert [(row.doc_id, row.n_hit, len(row.item_ids)) for row in result] == [
        (0, 50_000, 100)
    ]
    assert (
        row_counts.written <= num_windows + 1 and row_counts.shuffled < 3 * num_windows
    )


def test_contamination_matches_brute_force_on_edge_cases(spark):
    item = words(prose("item", 20))
    window = " ".join(item[:13])
    items = [
        (9, " ".join(item)),
        (10, window),
        (10, window),
        (2, "Éa, B"),
        (3, None),
        (4, "?!"),
        (None, "no id"),
    ]
    rows = [
        (1, f"{window.upper()} {prose(1, 247)}"),
        (2, f"{window} {prose(2, 248)}"),
        (3, " ".join(item[:12])),
        (4, " ".join(item[12:])),
        *[(5, "--".join(item))] * 2,
        (5, "éa b Éa b"),
        (None, "it has no id"),
        (6, None),
        (7, ""),
        (8, f"{prose(8, 100_000)} {window}"),
    ]
    assert found(spark, rows, items) == brute_force(rows, items)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a b")]), ([(1, "a b")], []), ([(1, None)], [(1, "a")])],
)
def test_handles_empty_inputs(spark, rows, items):
    assert found(spark, rows, items) == brute_force(rows, items)


def test_drops_only_contaminated_rows(spark):
    item = prose("item", 20)
    clean_rows = [
        (1, prose(1, 30)),
        (None, prose(2, 30)),
        (3, None),
        (4, f"{item} {prose(4, 500)}"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*clean_rows, (1, item), (None, item), (5, item), (5, item)])
    )
    result = drop_contaminated(docs, benchmark(spark, [(1, item)]))
    assert result.columns == docs.columns and row_multiset(
        result, "doc_id", "text"
    ) == Counter(clean_rows)
