from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from annalake.llm import jobs, sql
from annalake.llm.__main__ import main
from annalake.llm.corpus import read_table
from annalake.session import materialize, get_shared_folder
from tests.llm.support import to_multiset, documents, make_edge_case_documents

SQL_BY_JOB = {
    jobs.embedding_near_duplicates: sql.EMBEDDING_NEAR_DUPLICATES,
    jobs.repeated_lines: sql.REPEATED_LINES,
    jobs.document_near_duplicates: sql.DOCUMENT_NEAR_DUPLICATES,
    jobs.repeated_passages: sql.REPEATED_PASSAGES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample, job):
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.read_parquet(f"{sample}/{table_name}.parquet").create_view(
            table_name
        )
    expected = connection.sql(SQL_BY_JOB[job])
    result_df = job(spark, sample)
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


def test_cli_writes_job_output(spark, sample, tmp_path):
    main(
        ["benchmark_overlaps", "--source", sample, "--output", str(tmp_path / "result")]
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "result"))) == to_multiset(
        jobs.benchmark_overlaps(spark, sample)
    )


def generate_sentences(seed, n_sentences):
    """Generate synthetic English-like sentences."""
    rng = random.Random(seed)
    syllables = "th an er on re in ed nd ha at en es or nt ea ti".split()

    def generate_word():
        return (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )

    return [
        " ".join(generate_word() for _ in range(15)).capitalize() + "."
        for _ in range(n_sentences)
    ]


def test_each_stage_drops_expected_documents(spark, test_data):
    source = str(test_data / "sf0.01")
    benchmark_text = read_table(spark, source, "benchmark").first().text
    original_sentences = generate_sentences(1, 6)
    other_sentences = generate_sentences(2, 3)
    rows = [
        (1, "\n".join(original_sentences)),
        (2, "SPAM!! " * 50),
        (3, "\n".join(original_sentences)),
        (4, " ".join(original_sentences)),
        (5, " ".join([*generate_sentences(3, 2), benchmark_text])),
        (6, "\n".join([original_sentences[0], *other_sentences])),
        (7, None),
    ]
    df, ids_by_stage = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == documents(spark, []).dtypes
        stage_input_df, df = df, materialize(stage(spark, df, source))
        ids_by_stage.append(sorted(row.doc_id for row in df.collect()))
    assert ids_by_stage == [[1, 3, 4, 5, 6], [1, 4, 5, 6], [1, 5, 6], [1, 6], [1, 6]]
    assert to_multiset(stage_input_df) == to_multiset(
        documents(spark, [rows[0], (6, "\n".join(other_sentences))])
    )


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, sample, stage):
    rows = [
        *make_edge_case_documents(" ".join(generate_sentences(4, 3))),
        (1, "\n".join(generate_sentences(5, 5000))),
    ]
    assert {1, 9005} <= {
        row.doc_id
        for row in stage(spark, documents(spark, rows), sample)
        .select("doc_id")
        .collect()
    }
    assert stage(spark, documents(spark, []), sample).isEmpty()


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filters_preserve_arbitrary_column_types_and_invalid_utf8(spark, sample, name):
    column_exprs = {
        "tags": "map('a', array(1, NULL))",
        "price": "1.50BD",
        "raw": "X'00FF'",
        "seen": "TIMESTAMP '2021-03-14 03:30:00.000001'",
        "ancient": "DATE '0001-01-01'",
        "age": "INTERVAL '1-2' YEAR TO MONTH",
        "meta": """parse_json('{"a": 1}')""",
        "nested": "named_struct('text', 1, 'doc_id', double('nan'))",
        "doc_id": "int(doc_id)",
        # Deliberately inject an invalid UTF-8 byte.
        "text": "concat(left(text, 9), string(X'FF'), substr(text, 10))",
    }
    rows = [(id_, " ".join(generate_sentences(id_, 3))) for id_ in (6, 7, 7)]
    df = (
        documents(spark, rows)
        .drop("n_chars")
        .withColumns({column: F.expr(expr) for column, expr in column_exprs.items()})
    )
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, materialize(df), sample)
    comparison_exprs = ("to_json(struct(* EXCEPT (text)))", "hex(text)")
    assert filtered_df.dtypes == df.dtypes
    assert set(to_multiset(filtered_df.selectExpr(*comparison_exprs))) == set(
        to_multiset(df.selectExpr(*comparison_exprs))
    )


def test_pipeline_encodes_most_documents_and_cleans_up_intermediate_files(
    spark, sample
):
    def list_parquet_dirs():
        return {
            file.parent
            for file in Path(get_shared_folder(spark).removeprefix("file:")).rglob(
                "*.parquet"
            )
        }

    dirs_before = list_parquet_dirs()
    rows = corpus_pipeline.run(spark, sample).collect()
    assert 0.6 < len(rows) / read_table(spark, sample, "documents").count() < 0.9
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in rows)
    assert len(list_parquet_dirs() - dirs_before) == 1
