import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from oddsmill.llm.line_dedup import RESIDENT_BYTES, clean_lines, drop_repeated_lines
from oddsmill.llm.line_index import build_line_index
from oddsmill.llm.perfect_hash import PerfectHash
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text


def key_of(line):
    return line.encode().strip().lower().decode()


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(15)
    lines = [
        "ninechars",
        "exactly 10",
        "ééééééééé",
        "Été à Tomira",
        "été à tomira",
        "",
        "\xa0exactly 10",
    ]
    lines += [generate_text(rng, 4) for _ in range(300)]

    def make_text():
        sampled_lines = [
            "A line in every text",
            *rng.choices(lines[:7], k=2),
            *rng.choices(lines, k=5),
        ]
        return "\n".join(
            rng.choice(["{}", " {}\r", "\t{}"]).format(line) for line in sampled_lines
        )

    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(rng.choice([str, str.upper])(make_text()) for _ in range(120)),
    ]
    base_rows = list(zip(rng.sample(range(-99, 99), len(texts)), texts))
    return [
        *base_rows,
        *base_rows[-3:],
        (base_rows[-5][0], make_text()),
        (None, make_text()),
        (500, "\n".join(lines * 400)),
    ]


@pytest.fixture(scope="module")
def index(spark, corpus):
    return build_line_index(create_documents_df(spark, corpus), shard_lines=70)


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(-(2**63), 2**63, (count, 2))
    keys[: count // 2, 1] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 64 * len(perfect_hash.bits.words) <= 3.4 * count + 128


@pytest.mark.parametrize("resident_bytes", [RESIDENT_BYTES, 0])
@pytest.mark.parametrize("min_documents", [2, 4])
def test_both_probe_strategies_match_reference_counts(
    spark, corpus, index, min_documents, resident_bytes
):
    doc_ids_by_key = defaultdict(set)
    for doc_id, text in corpus:
        for key in map(key_of, (text or "").split("\n")):
            if doc_id is not None and len(key) >= 10:
                doc_ids_by_key[key].add(doc_id)
    min_doc_ids = {
        key: min(ids)
        for key, ids in doc_ids_by_key.items()
        if len(ids) >= min_documents
    }
    expected = Counter()
    for doc_id, text in corpus:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, min_doc_ids.get(key_of(line), doc_id))
        ]
        expected[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1

    cleaned_df = clean_lines(
        create_documents_df(spark, corpus),
        index,
        min_documents=min_documents,
        resident_bytes=resident_bytes,
        probes_per_task=100,
    )
    assert index.n_shards > 3
    assert (
        Counter(rows(cleaned_df, "doc_id", "text", "n_lines", "n_dropped")) == expected
    )


@pytest.mark.parametrize("resident_bytes", [RESIDENT_BYTES, 0])
def test_fingerprints_prevent_false_matches_on_unindexed_lines(
    spark, index, resident_bytes
):
    unseen_text = "\n".join(f"unseen line {i}" for i in range(2000))
    new_docs_df = create_documents_df(
        spark, [(900, unseen_text + "\na line in every text")]
    )
    assert rows(
        clean_lines(new_docs_df, index, resident_bytes=resident_bytes), "text"
    ) == [(unseen_text,)]


def test_preserves_non_text_columns(spark):
    docs_df = create_documents_df(
        spark, [(1, "the same long line"), (2, "the same long line")]
    )
    expected_df = create_documents_df(spark, [(1, "the same long line"), (2, "")])
    cleaned_df = drop_repeated_lines(docs_df)
    assert cleaned_df.columns == docs_df.columns and rows(cleaned_df) == rows(
        expected_df
    )


def test_columns_of_any_type_pass_through(spark):
    docs_df = spark.sql(
        """SELECT 1 AS doc_id, 'a' AS text, timestamp'2025-01-01 10:00' AS seen, NULL AS nothing,
        map('k', array(1.5)) AS nested, named_struct('day', date'2025-01-01') AS others"""
    )
    assert drop_repeated_lines(docs_df).collect() == docs_df.collect()
