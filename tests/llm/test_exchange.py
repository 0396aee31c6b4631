from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from shelfshare.llm.exchange import PACKED_BATCH_SCHEMA, PARTITIONS_PER_TASK, Exchange


@pytest.mark.parametrize(
    ("buckets", "tasks"), [(24, 8), (12 * PARTITIONS_PER_TASK, 12)]
)
def test_distributes_buckets_evenly_across_tasks_in_one_shuffle(spark, buckets, tasks):
    exchange = Exchange.with_buckets(buckets)

    def send_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield exchange.send(np.vstack([ids % buckets, ids]), origin=int(ids[0]))

    def summarize_bucket(records):
        return pa.record_batch(
            {"task": [TaskContext.get().partitionId()], "records": [records.shape[1]]}
        )

    packed_df = spark.range(10 * buckets).mapInArrow(send_batches, PACKED_BATCH_SCHEMA)
    received_df = exchange.receive(
        packed_df, summarize_bucket, "task bigint, records bigint"
    )
    assert (
        received_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert Counter(map(tuple, received_df.collect())) == {
        (task, 10): buckets // tasks for task in range(tasks)
    }
