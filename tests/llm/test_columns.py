from functools import partial

import pytest
from pyspark.sql.functions import lit, struct, xxhash64

from feedwright.llm import columns
from feedwright.operators.skew import broadcast_if_small
from tests.llm.corpus import get_executed_plan


@pytest.mark.parametrize("broadcast_rows, shuffles", [(1000, 0), (10, 2)])
def test_drop_duplicate_rows_shuffles_each_side_at_most_once(
    spark, settings, monkeypatch, broadcast_rows, shuffles
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(
        columns, "broadcast_if_small", partial(broadcast_if_small, limit=broadcast_rows)
    )
    join_key = struct("id", xxhash64("id").alias("hash"))
    deduplicated_df = columns.drop_duplicate_rows(
        spark.range(100), join_key, spark.range(40).select(join_key, lit(False))
    )
    assert (
        get_executed_plan(deduplicated_df).count("Exchange hashpartitioning")
        == shuffles
    )
    assert sorted(deduplicated_df.collect()) == spark.range(40, 100).collect()
