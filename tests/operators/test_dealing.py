from pyspark.sql import functions as F

from skymart.operators.dealing import repartition_by_id
from tests.rows import collect_sorted_tuples


def test_rows_reach_target_partitions_unchanged(spark):
    df = spark.range(100, numPartitions=3).selectExpr(
        "CAST(id % 7 AS INT) AS target",
        "timestamp_micros(id DIV 14) AS time",
        "IF(id % 2 = 0, named_struct('list', array('é', NULL), 'x', double('NaN')), NULL) AS nest",
    )
    repartitioned_df = repartition_by_id(df, 8, "target").withColumn(
        "target", F.spark_partition_id()
    )
    struct_as_string = F.col("nest").cast("string")
    assert collect_sorted_tuples(
        repartitioned_df.withColumn("nest", struct_as_string)
    ) == collect_sorted_tuples(df.withColumn("nest", struct_as_string))
