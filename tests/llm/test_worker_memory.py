import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from oddsmill.llm import decontamination, line_index, packing, rare_first, tokens
from oddsmill.llm.jaccard_join import similar_pairs
from oddsmill.llm.tasks import map_slices
from tests.building import create_df
from tests.llm.corpora import generate_text

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def one_word_vocabulary(spark):
    tokenizer = Tokenizer(models.WordLevel({"end": 0, "other": 1}, unk_token="other"))
    return tokens.Vocabulary(spark.sparkContext.broadcast(tokenizer.to_str()), 0, False)


def search(docs):
    benchmark_df = create_df(
        docs.sparkSession, "item_id long, text string", [(1, "one two three")]
    )
    return decontamination.find_contamination(docs, benchmark_df)


def pack(docs):
    return packing.pack_documents(docs, one_word_vocabulary(docs.sparkSession))


@pytest.mark.parametrize(
    ("module", "operator"),
    [
        (decontamination, search),
        (rare_first, similar_pairs),
        (line_index, line_index.build_line_index),
        (packing, pack),
    ],
)
def test_worker_arrow_batch_size_is_bounded(spark, monkeypatch, module, operator):
    row_count = spark.sparkContext.accumulator(0)
    oversized_count = spark.sparkContext.accumulator(0)

    def map_slices_spy(df, func, *args):
        def track_batch(batch):
            row_count.add(batch.num_rows)
            # A slice shares its parent batch's buffers, so this measures the whole batch.
            oversized_count.add(int(batch.get_total_buffer_size() > 5 << 20))
            return func(batch)

        return map_slices(df, track_batch, *args)

    monkeypatch.setattr(module, "map_slices", map_slices_spy)
    text_col = F.concat_ws(
        " ", "id", F.lit(generate_text(random.Random(0), 6000)[:12_000])
    )
    operator(
        spark.range(0, 1000, 1, 1).select(
            F.col("id").alias("doc_id"), text_col.alias("text")
        )
    )
    assert row_count.value >= 1000
    assert oversized_count.value == 0
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


@pytest.mark.parametrize("kind", ["tokenizer", "line index"])
def test_workers_evict_cached_lookup_tables_when_unused(spark, kind):
    vocabulary = one_word_vocabulary(spark)
    cached_loader, use_cache = {
        "tokenizer": (tokens._get_encoder, vocabulary.encode),
        "line index": (
            line_index.load_shards,
            lambda _texts: line_index.load_shards(()),
        ),
    }[kind]
    texts_df = spark.range(0, 64, 1, 64).selectExpr("string(id) AS text")

    def get_warm_workers(func):
        """Run func on each batch and return PIDs of workers that began a task with a warm cache."""

        def probe_cache(batch):
            cache_size = cached_loader.cache_info().currsize
            func(batch["text"])
            return {"worker": [os.getpid()], "held": [cache_size]}

        cache_stats = map_slices(
            texts_df, probe_cache, "worker long, held long"
        ).collect()
        return {row.worker for row in cache_stats if row.held}

    assert get_warm_workers(use_cache) | get_warm_workers(use_cache)
    previously_warm_workers = get_warm_workers(len)
    assert previously_warm_workers
    assert not previously_warm_workers & get_warm_workers(len)
