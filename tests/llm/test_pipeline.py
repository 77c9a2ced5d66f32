"""End-to-end tests of the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    write_documents,
)
from tests.llm.test_packing import count_contiguous_sequences
from wardline import cli
from wardline.execution import staged
from wardline.llm import jobs


def test_each_stage_produces_expected_output(spark):
    languages = ("en", "de", "ru")
    sources = ("books", "forum", "web", "web")
    clean_rows = [
        (n, generate_text(n, 200, languages[n % 3]), languages[n % 3], sources[n % 4])
        for n in range(1_000, 1_060)
    ]
    # Synthetic bad rows: low-quality text, combining marks without letters, an exact duplicate and a near-duplicate.
    combining_marks = " ".join(chr(0x300 + n) + chr(0x310 + n) for n in range(15))
    bad_rows = [
        (2_000, generate_text(1).upper(), "en"),
        (2_001, combining_marks),
        (2_002, clean_rows[0][1]),
        (2_003, "T" + generate_text(0, 30_000)),
    ]
    docs, ids_by_stage = (
        with_conflicting_columns(
            create_documents_df(spark, [*EDGE_CASE_ROWS, *clean_rows, *bad_rows])
        ),
        {},
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, "unused"))
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())
        assert docs.dtypes == input_dtypes

    deduplicated_ids = Counter(
        [*range(1_000, 1_060), 15, 100, 102, 102, None, -(2**63)]
    )
    assert ids_by_stage["simhash_near_dedup"] == deduplicated_ids
    assert ids_by_stage["language_id"] == deduplicated_ids + Counter(
        [100, 101, 2_002, 2_003]
    )
    assert ids_by_stage["quality_rules"] == ids_by_stage["language_id"] + Counter(
        [2_001]
    )
    assert (
        ids_by_stage["mix_sources"].keys() < deduplicated_ids.keys()
        and max(ids_by_stage["mix_sources"].values()) >= 3
    )

    packed_df = corpus_pipeline.pack_sequences(spark, docs, "unused")
    assert (
        Counter(row.doc_id for row in packed_df.filter("piece = 0").collect())
        == ids_by_stage["mix_sources"]
    )
    assert count_contiguous_sequences(packed_df, 4096) < packed_df.count()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, str(write_documents(tmp_path, []))).collect() == []
    )


def test_cli_runs_job_and_saves_output(spark, tmp_path):
    data_dir = write_documents(tmp_path, [(7, "three small words")])
    output_path = str(tmp_path / "counts")
    assert (
        cli.main(
            [
                "count_tokens",
                "--data-dir",
                str(data_dir),
                "--limit",
                "2",
                "--save",
                output_path,
            ],
            [jobs],
        )
        == 0
    )
    assert [tuple(row) for row in spark.read.parquet(output_path).collect()] == [
        (7, 17, 3, True)
    ]
