"""How shuffled rows are dealt to tasks."""

from pyspark.sql import functions as F

from marketlens.sources.tables import Tables


def test_a_task_gets_few_rows_however_few_partitions_are_set(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4)
    Tables.of(session, f"{data_root}/sf0.001")
    rows = session.range(4_000_000).select(F.sha2(F.col("id").cast("string"), 512).alias("text"))
    dealt = rows.repartition("text").groupBy(F.spark_partition_id()).count()
    assert dealt.agg(F.max("count")).first()[0] < 400_000


def test_a_task_reads_a_small_part_of_a_large_file(spark, data_root, scratch):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    Tables.of(session, f"{data_root}/sf0.001")
    rows = session.range(0, 6_000_000, 1, 1).select(F.xxhash64("id").alias("number"))
    rows.write.option("parquet.block.size", 8_000_000).parquet(f"{scratch}/numbers")
    read = session.read.parquet(f"{scratch}/numbers").groupBy(F.spark_partition_id()).count()
    assert read.agg(F.max("count")).first()[0] < 5_000_000
