from collections import Counter

import pytest

import corpus_pipeline
from tallyworks.llm.tables import SCHEMAS
from tallyworks.sources.versions import Versions
from tests.llm.corpus import prose, with_clashing_columns
from tests.support import (
    Stopped,
    row_multiset,
    column,
    data_files,
    scratch_files,
    table,
)

PASSAGE = prose("passage", 60)
ITEM = prose("item", 30)

# Synthetic test documents.
CLEAN = {n: prose(n, 100 + n) for n in range(60)} | {
    None: prose("nameless", 100),
    60: prose(60, 300_000, 10**9),
}
JUNK = {n: "WIN!!! $$$ " * n for n in range(100, 130)}
DUPLICATES = {200: CLEAN[0], 201: CLEAN[1] + " again"}
OVERLAPPING = {300: f"{prose(300, 100)}.{PASSAGE}", 301: f"{prose(301, 100)},{PASSAGE}"}
CONTAMINATED = {400: f"{prose(400, 100)} {ITEM}"}


def write_tables(spark, data_dir, texts) -> None:
    tables = {
        "documents": [
            (doc_id, text, None, f"s{len(text) % 9}", len(text))
            for doc_id, text in texts
        ],
        "labels": [(doc_id, int(doc_id not in JUNK), 0) for doc_id in range(0, 130, 2)],
        "benchmark": [(1, ITEM)],
    }
    for name, records in tables.items():
        table(spark, SCHEMAS[name], records).write.parquet(f"{data_dir}/{name}.parquet")


def test_applies_every_stage_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    write_tables(
        spark,
        tmp_path,
        [
            *(CLEAN | JUNK | DUPLICATES | OVERLAPPING | CONTAMINATED).items(),
            (5, CLEAN[5]),
        ],
    )
    store = tmp_path / "store"
    scratch_before = scratch_files(spark)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(corpus_pipeline, "drop_contaminated", Stopped.now)
        corpus_pipeline.run(spark, str(tmp_path), str(store))
    # Simulate a truncated file left by a killed stage.
    partial_dir = store / "benchmark_decontamination" / "version-killed"
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-00000.parquet").write_text("PAR1")
    files_before_resume = data_files(store)
    plan = corpus_pipeline.run(spark, str(tmp_path), str(store))
    assert (
        files_before_resume < data_files(store)
        and scratch_files(spark) == scratch_before
    )

    stage_dirs = [
        Versions(spark, f"{store}/{name}").current()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    filtered, deduplicated, trimmed, decontaminated = map(
        spark.read.parquet, stage_dirs
    )
    trimmed_texts = {
        doc_id: text.removesuffix(PASSAGE) for doc_id, text in OVERLAPPING.items()
    }
    assert set(column(filtered, "doc_id")) == {
        *CLEAN,
        *DUPLICATES,
        *OVERLAPPING,
        *CONTAMINATED,
    }
    assert row_multiset(deduplicated, "doc_id", "text") == Counter(
        (CLEAN | OVERLAPPING | CONTAMINATED).items()
    )
    assert row_multiset(trimmed, "doc_id", "text") == Counter(
        (CLEAN | trimmed_texts | CONTAMINATED).items()
    )
    assert row_multiset(decontaminated, "doc_id", "n_chars") == Counter(
        (doc_id, len(text)) for doc_id, text in (CLEAN | trimmed_texts).items()
    )
    assert (
        decontaminated.dtypes
        == spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
    )
    assert set(column(plan, "doc_id")) == {*CLEAN, *trimmed_texts}


@pytest.mark.parametrize(
    "records", [[], [(None,) * 5, (None,) * 5, (1, "", "en", "a", 0)]]
)
def test_every_stage_handles_empty_tables_null_rows_and_extra_columns(
    spark, tmp_path, records
):
    write_tables(spark, tmp_path, [])
    docs = with_clashing_columns(table(spark, SCHEMAS["documents"], records))
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert column(docs, "doc_id") == [1][: len(records)]
