from pyspark.sql.functions import col, spark_partition_id, when

from betaline.llm.skew import salted_left_join
from tests.support import LARGE_DATA_CONF, configured, make_df, collect_sorted_rows


def test_salted_join_spreads_hot_key_across_partitions(spark):
    join_key = when(col("id") < 3000, 0).when(col("id") < 3990, col("id"))
    lookup_df = make_df(
        "key bigint, value string", [(0, "hot"), (3001, "rare"), (-1, "unused")]
    )
    with configured(LARGE_DATA_CONF):
        joined_df = salted_left_join(
            spark.range(4000).withColumn("key", join_key), lookup_df, "key", "id"
        )
        assert collect_sorted_rows(joined_df.groupBy("value").count()) == [
            (None, 999),
            ("hot", 3000),
            ("rare", 1),
        ]
        assert max(
            collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count(), "count"
            )
        ) < (2000,)
