import random
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models

from oddsmill.llm import range_coder
from oddsmill.llm.queries import FILE_VOCABULARY, PACKING_VOCABULARY
from oddsmill.llm.token_files import (
    TokenBlock,
    CorruptBlockError,
    read_token_files,
    write_token_files,
)
from oddsmill.llm.tokens import TOKEN_ID_DTYPE, ChunkEncoder, load_vocabulary
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    generate_text,
    tokenizer,
)

FRAGMENTS = [
    *"aS1.,!' \n\t\r\x1c\x85\xa0\u2003\u3000\u0301éΣ日📉",
    "  ",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
    min_size=1,
)


@pytest.mark.parametrize("file_name", [FILE_VOCABULARY, PACKING_VOCABULARY])
def test_cached_chunk_encoding_matches_full_text_encoding(file_name):
    encoder = ChunkEncoder(tokenizer(file_name), memory_bytes=20_000)
    assert encoder.cuts_texts

    @settings(deadline=None, database=None, max_examples=300)
    @given(TEXTS)
    @example([text or "" for text in EDGE_CASE_TEXTS])
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [[*ids[start:end], 0] for start, end in pairwise(offsets)]
        assert actual == [reference_token_ids(file_name, text) for text in texts]

    assert_matches_reference()


def test_chunking_is_disabled_when_tokens_span_whitespace():
    encoder = ChunkEncoder(
        Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    )
    assert not encoder.cuts_texts
    assert encoder.encode(pa.array(["eee e"]))[0].tolist() == [0, 0, 2, 0]


@pytest.mark.parametrize("count", [0, 1, 511, 513, 70_001])
@pytest.mark.parametrize("alphabet", [1, 3, range_coder.MAX_ALPHABET_SIZE])
def test_range_coder_round_trip(count, alphabet):
    rng = np.random.default_rng(count)
    ids = np.where(
        rng.random(count) < 0.5, alphabet - 1, rng.integers(alphabet, size=count)
    )
    assert np.array_equal(
        range_coder.decode(range_coder.encode(ids, alphabet), count, alphabet), ids
    )


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        return 8 * len(range_coder.encode(ids, 1024)) / len(ids)

    rng = np.random.default_rng(4)
    assert bits_per_id(rng.integers(32, size=200_000)) < 5.3
    # Order 1: the previous ID determines the next one.
    assert bits_per_id(np.resize(rng.permutation(997), 200_000)) < 0.6
    # Order 2: the previous two IDs are both needed to determine the next one.
    ids = [0, 1]
    for _ in range(200_000):
        ids.append((ids[-1] - 3 * ids[-2]) % 43)
    assert (
        len(set(pairwise(ids))) > 10 * len(set(ids))
        and bits_per_id(np.array(ids)) < 0.6
    )


def test_detects_block_corruption_at_every_offset():
    block = TokenBlock(
        pa.array([None, -(2**63), 2**63 - 1]),
        np.array([1, 2, 3]),
        np.arange(6, dtype=TOKEN_ID_DTYPE),
    )
    data = block.to_bytes()
    assert TokenBlock.from_bytes(data).doc_ids == block.doc_ids
    for offset in range(len(data)):
        # Deliberately corrupt the block by truncating it or flipping a bit.
        for corrupted in (
            data[:offset],
            data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                TokenBlock.from_bytes(corrupted)


def test_token_files_contain_all_documents_in_order(spark, output_dir):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(300)) for _ in range(60)),
        generate_text(rng, 60_000),
    ]
    input_rows = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        (None, "b"),
        (900, "b"),
        *[(900, "a")] * 2,
    ]
    vocabulary = load_vocabulary(spark, FILE_VOCABULARY)
    write_token_files(
        create_documents_df(spark, input_rows), vocabulary, output_dir, block_ids=3000
    )

    sorted_rows = sorted(
        input_rows, key=lambda row: (row[0] is not None, row[0], row[1])
    )
    ids_per_doc = [
        np.array(reference_token_ids(FILE_VOCABULARY, text), TOKEN_ID_DTYPE)
        for _, text in sorted_rows
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    actual = rows(
        read_token_files(spark, output_dir), "start", "doc_id", "n_tokens", "ids"
    )
    assert [(*row[:3], zlib.crc32(row[3])) for row in actual] == [
        (start, doc_id, len(ids), zlib.crc32(ids))
        for start, (doc_id, _), ids in zip(starts, sorted_rows, ids_per_doc)
    ]
    files = list(Path(output_dir).glob("*.ids"))
    assert sum(file.stat().st_size for file in files) < 1.2 * sum(map(len, ids_per_doc))
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, input_rows), vocabulary, output_dir
        )

    # Deliberately corrupt the file by dropping its last byte.
    files[0].write_bytes(files[0].read_bytes()[:-1])
    with pytest.raises(PythonException, match=files[0].name):
        read_token_files(spark, output_dir).collect()


@pytest.mark.parametrize("hot_id", [7, None])
def test_rows_with_skewed_doc_id_are_distributed_across_files(
    spark, output_dir, like_a_cluster, hot_id
):
    rng = random.Random(21)
    texts = [generate_text(rng, 30) for _ in range(400)]
    vocabulary = load_vocabulary(spark, FILE_VOCABULARY)
    write_token_files(
        create_documents_df(spark, [(hot_id, text) for text in texts]),
        vocabulary,
        output_dir,
    )
    actual = rows(read_token_files(spark, output_dir), "start", "ids")
    assert [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for _, ids in actual] == [
        reference_token_ids(FILE_VOCABULARY, text) for text in sorted(texts)
    ]
    assert len(list(Path(output_dir).glob("*.ids"))) > 4


def test_empty_input_writes_no_tokens(spark):
    token_dir = write_token_files(
        create_documents_df(spark, []), load_vocabulary(spark, FILE_VOCABULARY)
    )
    assert rows(read_token_files(spark, token_dir)) == []
