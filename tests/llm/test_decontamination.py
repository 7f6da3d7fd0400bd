import random
import re

import pytest

from oddsmill.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    hits_needed,
    size_partition_upper_bound,
    sketch_length,
)
from oddsmill.llm.overlap import SimilarityThreshold
from tests.building import create_df
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text

ITEM_SCHEMA = "item_id long, text string"


def shingle_set(text, widths):
    words = re.findall(r"\w+", text.lower())
    return {
        shingle
        for width in widths
        for shingle in zip(*(words[i:] for i in range(width)))
    }


@pytest.mark.parametrize(("percent", "block_bytes"), [(80, 10**6), (30, 12_000)])
def test_contamination_matches_brute_force(spark, percent, block_bytes):
    rng = random.Random(percent)
    items = [
        generate_text(rng, n_words)
        for n_words in [1, 2, 3, 4, 5, 9, 14, 40, 90, 500] * 4
    ]

    def make_contaminated_text(item):
        words = item.upper().split()
        for _ in range(rng.randrange(2 + len(words) // 15)):
            words.insert(
                rng.randrange(len(words)), generate_text(rng, rng.choice([1, 300]))
            )
        return " ".join(
            [
                generate_text(rng, rng.randrange(200)),
                " -\n".join(words[rng.randrange(4) :]),
            ]
        )

    texts = [
        *map(make_contaminated_text, items * 5),
        *items,
        f"{generate_text(rng, 250_000)} {' '.join(items)}",
    ]
    item_sets = [shingle_set(item, [min(len(item.split()), 5)]) for item in items]
    expected = [
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in enumerate(
            shingle_set(text, range(1, 6)) for text in texts
        )
        for item_id, item_shingles in enumerate(item_sets)
        if 100 * len(item_shingles & doc_shingles) >= percent * len(item_shingles)
    ]
    result_df = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_df(spark, ITEM_SCHEMA, [*enumerate(items)] * 2),
        containment=percent / 100,
        block_bytes=block_bytes,
    )
    assert any(n_shared < size for *_, size, n_shared in expected)
    assert rows(result_df.drop("containment")) == expected


def test_short_items_have_no_false_negatives():
    threshold = SimilarityThreshold.of(0.8)
    for size in range(1, 65):
        length = min(sketch_length(size_partition_upper_bound(size), threshold), size)
        assert (
            0
            < hits_needed(size, length, threshold)
            <= length - (size - threshold.share_of(size))
        )


def test_drops_contaminated_rows_by_text_not_id(spark):
    # Synthetic benchmark question.
    item = "Which river runs through the old town of Tomira?"
    benchmark_df = create_df(
        spark, ITEM_SCHEMA, [(None, item), (1, None), (2, "?!"), (3, "Who sang it?")]
    )
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "A river runs through it."),
        (50, "clean"),
        (50, "clean"),
    ]
    docs_df = create_documents_df(
        spark,
        [*clean_rows, (None, item), (50, f"Quiz: {item}"), (51, "So who sang it then")],
    )
    result_df = drop_contaminated(docs_df, benchmark_df)
    assert result_df.columns == docs_df.columns
    assert rows(result_df, "doc_id", "text") == rows(
        create_documents_df(spark, clean_rows), "doc_id", "text"
    )
    assert rows(find_contamination(docs_df, benchmark_df.limit(0))) == []
    assert rows(find_contamination(create_documents_df(spark, []), benchmark_df)) == []
