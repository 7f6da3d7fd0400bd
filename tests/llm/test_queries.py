"""Tests for the queries over a full corpus directory and for the end-to-end pipeline."""

import hashlib
import random
import re
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from oddsmill.definitions import definition
from oddsmill.llm import queries
from oddsmill.llm.documents import read_table
from tests.building import create_df
from tests.comparing import assert_results_equal, to_records, rows, sql_result
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    generate_text,
)


@pytest.fixture(scope="module")
def docs(spark, small_tables):
    return read_table(spark, small_tables, "documents")


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    "query", ["benchmark_overlaps", "near_duplicate_components", "deduplicated_lines"]
)
def test_query_matches_sql_definition(spark, small_tables, query):
    assert_results_equal(
        getattr(queries, query)(spark, small_tables),
        sql_result(small_tables, definition(query)),
    )


def test_language_predictions_are_accurate_on_held_out_documents(
    spark, small_tables, docs
):
    results = to_records(
        queries.document_languages(spark, small_tables).join(docs, "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in results
    )
    assert (
        np.mean([row["lang"] == row["lang_pred"] for row in results if row["held_out"]])
        > 0.99
    )


def test_detects_toxic_held_out_documents(spark, large_tables):
    labels_df = read_table(spark, large_tables, "labels")
    scored_df = (
        queries.document_toxicity(spark, large_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(rows(scored_df.groupBy("toxic").avg("predicted")))
    assert positive_rate_by_label[0] < 0.005 and positive_rate_by_label[1] > 0.8


def test_token_checksums_match_reference_tokenizers(spark, small_tables, docs):
    texts = rows(docs, "doc_id", "text")
    ids_per_doc = [
        reference_token_ids(queries.FILE_VOCABULARY, text) for _, text in texts
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    assert rows(queries.token_file_contents(spark, small_tables)) == [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, _), start, ids in zip(texts, starts, ids_per_doc)
    ]
    ids_per_doc = [
        reference_token_ids(queries.PACKING_VOCABULARY, text) for _, text in texts
    ]
    pieces = rows(queries.packed_pieces(spark, small_tables))
    assert [piece[:5] for piece in pieces] == [
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            checksum(ids[start : start + 2048]),
        )
        for (doc_id, _), ids in zip(texts, ids_per_doc)
        for start in range(0, len(ids), 2048)
    ]
    assert len({piece[5] for piece in pieces}) <= sum(map(len, ids_per_doc)) // 2048 + 2


def test_document_secrets_returns_spans_and_digest(spark, output_dir):
    # These are fake credentials for testing.
    text = f"é token={'0' * 24} Qm7xK2pZr9LwT4vBn8YsD1hJ"
    create_documents_df(spark, [(1, text), (2, None)]).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    base_spans = "assign:2:32,hex:8:32"
    assert rows(queries.document_secrets(spark, output_dir)) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            base_spans + ",random_base62:33:57",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_archive_round_trip_preserves_all_pages(spark, small_tables):
    pages_df = read_table(spark, small_tables, "pages").select(
        "page_id", F.octet_length("html")
    )
    assert rows(
        queries.archived_pages(spark, small_tables), "page_id", "payload_bytes"
    ) == rows(pages_df)


def test_pipeline_stages_drop_expected_documents_and_sequences_round_trip(
    spark, output_dir, monkeypatch
):
    rng = random.Random(20)

    def generate_paragraph(num_words):
        return generate_text(rng, num_words).replace("\n", " ")

    texts = {n: generate_paragraph(rng.randint(120, 200)) for n in range(100, 170)}
    texts[103] = "\n".join(generate_paragraph(40) for _ in range(4))
    benchmark_text = generate_text(rng, 20)
    footer = "\nA footer that two documents share."
    null_id_text = generate_paragraph(150)
    input_texts = (
        texts
        | dict(enumerate(EDGE_CASE_TEXTS[:7]))
        | {n: texts[n] + footer for n in (101, 102)}
    )
    input_texts |= {
        200: texts[100] + " Amen.",
        201: f"{generate_text(rng, 150)} {benchmark_text}",
        202: generate_text(rng, 150).upper(),
        203: texts[103] + " Amen.",
        204: texts[103],
        None: null_id_text,
    }
    input_rows = [
        (*row, "aa", None, None) for row in [*input_texts.items(), (104, texts[104])]
    ]
    docs_df = create_documents_df(
        spark, input_rows, "lang string, source string, n_chars long"
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    benchmark_df = create_df(spark, "item_id long, text string", [(1, benchmark_text)])
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    stage_inputs = []

    def spy_on_stage(stage):
        def wrapper(spark, df, corpus_dir):
            assert df.dtypes == docs_df.dtypes
            stage_inputs.append(rows(df, "doc_id", "text", "n_chars"))
            return stage(spark, df, corpus_dir)

        return wrapper

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = to_records(
        corpus_pipeline.run(spark, output_dir).sort("sequence_id", "offset")
    )

    expected = {None: null_id_text} | texts | {101: texts[101] + footer}
    id_diffs = [
        {row[0] for row in stage_rows} ^ expected.keys()
        for stage_rows in stage_inputs[1:]
    ]
    assert id_diffs == [{200, 201, 203, 204}, {200, 201, 203}, {201}, set()]
    assert stage_inputs[-1] == [(n, text, len(text)) for n, text in expected.items()]
    sequences = defaultdict(list)
    for piece in pieces:
        assert piece["offset"] == len(sequences[piece["sequence_id"]])
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        assert ids == reference_token_ids(
            queries.PACKING_VOCABULARY, expected.pop(piece["doc_id"])
        )
        assert checksum(ids) == piece["ids_crc32"]
        sequences[piece["sequence_id"]] += ids
    assert not expected and max(map(len, sequences.values())) <= 2048


def test_held_out_labels_do_not_leak_into_predictions(
    spark, small_tables, docs, output_dir
):
    labels_df = read_table(spark, small_tables, "labels")
    is_held_out = queries.held_out()
    wrong_lang_df = docs.withColumn(
        "lang", F.when(is_held_out, "zz").otherwise(F.col("lang"))
    )
    wrong_lang_df.write.parquet(f"{output_dir}/documents.parquet")
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.abs(is_held_out.cast("int") - F.col("toxic"))
    )
    flipped_labels_df.write.parquet(f"{output_dir}/labels.parquet")
    for query in (queries.document_languages, queries.document_toxicity):
        assert_results_equal(
            query(spark, output_dir).drop("spans"),
            query(spark, small_tables).drop("spans"),
        )


def test_secret_digests_match_reference_regex_scan(spark, small_tables, docs):
    rules = {
        "assign": (
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
            2,
            6,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }

    def compute_digest(text):
        spans = [
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, group, min_length)) in enumerate(rules.items())
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[group]) >= min_length
        ]
        return hashlib.sha256(
            ",".join(span[2] for span in sorted(spans)).encode()
        ).hexdigest()

    expected = [
        (doc_id, compute_digest(text)) for doc_id, text in rows(docs, "doc_id", "text")
    ]
    assert (
        rows(queries.document_secrets(spark, small_tables), "doc_id", "base_sha256")
        == expected
    )


@pytest.mark.parametrize(
    "query", ["document_quality", "near_duplicate_components", "deduplicated_lines"]
)
def test_empty_input_returns_no_rows(spark, output_dir, query):
    empty_df = create_documents_df(spark, [], "lang string, source string")
    empty_df.write.parquet(f"{output_dir}/documents.parquet")
    assert rows(getattr(queries, query)(spark, output_dir)) == []


def test_pipeline_runs_on_empty_tables(spark, output_dir):
    create_documents_df(spark, [], "lang string, source string").write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_df(spark, "item_id long, text string", []).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    assert rows(corpus_pipeline.run(spark, output_dir)) == []
