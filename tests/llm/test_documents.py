"""Test Arrow batch sizing for documents passed to Python workers."""

import pyarrow as pa

from shelfcast.llm.documents import limit_arrow_batch_size


def test_batch_size_limit_applies_only_inside_context_manager(spark):
    docs = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 1000) AS text"
    )

    def count_batch_rows(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)]})

    def collect_batch_sizes():
        return [
            row.rows for row in docs.mapInArrow(count_batch_rows, "rows long").collect()
        ]

    with limit_arrow_batch_size(docs, 10_000):
        sizes = collect_batch_sizes()
    assert sum(sizes) == 200 and max(sizes) <= 11
    assert collect_batch_sizes() == [200]
