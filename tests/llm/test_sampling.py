from pyspark.sql.functions import greatest, lit, xxhash64

from touchline.llm.sampling import sample_by_hash


def test_sample_matches_full_sort_with_many_duplicates(spark):
    df = spark.range(60_000).select(greatest("id", lit(50_000)).alias("id"))
    sorted_rows = df.distinct().orderBy(xxhash64("id")).collect()
    for sample_size in (1, 300, 20_000):
        sample_df = sample_by_hash(df, xxhash64("id"), sample_size).drop("draw")
        assert sorted(sample_df.collect()) == sorted(sorted_rows[:sample_size])
