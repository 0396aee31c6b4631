from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfshare.llm.arrays import mix64
from shelfshare.llm.exchange import MAX_FANOUT, Exchange
from shelfshare.llm.shared_keys import (
    HOT_KEY_COUNT,
    KeyOccurrences,
    _assign_buckets,
    _spread_hot_keys,
    find_shared_keys,
)
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize(
    "buckets", [1, 200, MAX_FANOUT, MAX_FANOUT + 1, 12_000_000, 10**9]
)
def test_exchange_has_enough_buckets_and_bounded_fanout(buckets):
    exchange = Exchange.with_buckets(buckets)
    assert (
        buckets <= exchange.buckets <= 1.1 * buckets and exchange.fanout <= MAX_FANOUT
    )


@pytest.mark.parametrize("exchange", [Exchange(1), Exchange(7), Exchange(3, hops=3)])
def test_finds_shared_keys_per_text_for_any_hop_count(spark, exchange):
    keys = [0 if row % 3 == 0 else row // 2 for row in range(600)]
    texts_df = spark.createDataFrame(
        pa.table({"text_id": range(600), "text": [b""] * 600, "key": keys})
    ).repartition(3)

    def extract_keys(batch):
        return KeyOccurrences(
            batch["text_id"].to_numpy(),
            batch["key"].to_numpy(),
            mix64(batch["key"].to_numpy()),
        )

    def build_result_batch(text_id, tag, count, group):
        return pa.record_batch(
            {"text_id": text_id, "key": tag, "count": count, "group": group}
        )

    schema = "text_id bigint, key bigint, count bigint, group bigint"
    actual = collect_sorted_rows(
        find_shared_keys(
            texts_df,
            exchange,
            extract_keys,
            build_result_batch,
            schema,
            with_groups=True,
        )
    )
    counts = Counter(keys) | Counter({0: HOT_KEY_COUNT})
    assert [row[:3] for row in actual] == [
        (row, key, counts[key]) for row, key in enumerate(keys) if counts[key] > 1
    ]
    assert (
        len({row[1::2] for row in actual})
        == len({row[1] for row in actual})
        == len({row[3] for row in actual})
    )


def test_hot_key_occurrences_are_distributed_across_all_buckets():
    text_ids = np.arange(10_000)
    records = _spread_hot_keys(
        _assign_buckets(KeyOccurrences(text_ids, 0 * text_ids, 0 * text_ids + 42), 20),
        20,
    )
    assert np.bincount(records[0]).max() < 600
