"""Test shard balance and result correctness under skew, with a third of all rows identical."""

import random

import pytest

from starloom.llm.jaccard import JaccardJoin
from starloom.llm.repeats import remove_duplicate_substrings
from starloom.llm.shelves import SHARD_BYTES_CONF_KEY, ShardedDocuments, assign_shards
from tests.llm.corpora import make_documents_df, generate_words
from tests.support import collect_sorted_rows

SHELF_BYTES = 30_000


@pytest.fixture
def docs(spark):
    rng = random.Random(17)
    texts = [" ".join(generate_words(rng, 30)) for _ in range(400)]
    return make_documents_df(
        spark, [*enumerate(texts), *[(999, f"{texts[5]} again")] * 200]
    )


def test_duplicate_rows_are_balanced_across_shards(docs):
    sharded_df, num_shards = assign_shards(docs, SHELF_BYTES)
    shard_sizes = [
        size for _, size in collect_sorted_rows(sharded_df.groupBy("shelf").count())
    ]
    assert (
        sum(shard_sizes) == 600
        and len(shard_sizes) == num_shards
        and max(shard_sizes) < 1.5 * 600 / num_shards
    )


def test_shard_size_uses_session_config_unless_overridden(docs, configure):
    assert ShardedDocuments(docs).count == 1
    configure({SHARD_BYTES_CONF_KEY: str(SHELF_BYTES)})
    assert ShardedDocuments(docs).count == assign_shards(docs, SHELF_BYTES)[1] > 1
    assert ShardedDocuments(docs, 10**9).count == 1


def test_detects_all_duplicates_across_shards(docs):
    modified_df = remove_duplicate_substrings(docs, 13, SHELF_BYTES).filter(
        "n_removed > 0"
    )
    assert (
        collect_sorted_rows(modified_df.select("doc_id", "text"))
        == [(999, "again")] * 200
    )
    clusters_df = JaccardJoin(docs, shelf_bytes=SHELF_BYTES).classes()
    assert (
        collect_sorted_rows(clusters_df.filter("doc_id <> component_id"))
        == [(999, 27, 5)] * 200
    )
