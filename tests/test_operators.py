"""Small operators checked on invented rows, including nulls and ties."""

from pyspark.sql import functions as F

from marquee.functions.text import list_elements_or_empty, person_number
from marquee.operators.ranking import best_per_group, join_to_group_max, number_rows, top_k_per_group
from marquee.sources import files


def test_window_and_join_back_agree(spark, sf_dir):
    b = spark.read.parquet(sf_dir + "/title_basics.parquet").where("titleType = 'movie'")
    r = spark.read.parquet(sf_dir + "/title_ratings.parquet")
    rated = b.select("tconst", "startYear").join(r.select("tconst", "averageRating"), "tconst")
    w3 = best_per_group(rated, ["startYear"], "averageRating")
    j5 = join_to_group_max(rated, ["startYear"], "averageRating")
    assert w3.exceptAll(j5).isEmpty() and j5.exceptAll(w3).isEmpty()
    assert w3.where(F.col("startYear").isNull()).count() >= 1


def test_ties_and_null_groups(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("b", 1, 5.0), ("c", 1, 4.0), ("d", None, 3.0), ("e", None, None)],
                               "id string, g int, v double")
    assert sorted(r.id for r in best_per_group(df, ["g"], "v").collect()) == ["a", "b", "d"]
    assert sorted(r.id for r in join_to_group_max(df, ["g"], "v").collect()) == ["a", "b", "d"]
    top = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 1, "rank")
    assert sorted(((r.g is None, r.g or 0), r.id) for r in top.collect()) == [((False, 1), "a"), ((True, 0), "d")]


def test_number_rows_is_dense_over_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id")).repartition(13)
    got = number_rows(df, ["k", "id"], "position").orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 5001))
    assert [(r.k, r.id) for r in got] == sorted((r.k, r.id) for r in got)


def test_person_number_and_lists(spark):
    df = spark.createDataFrame([("nm0000001",), ("nm10000000",), ("xx",), ("nmm12",), ("nm12a",)], "n string")
    assert [r[0] for r in df.select(person_number("n")).collect()] == [1, 10000000, None, 12, None]
    lists = spark.createDataFrame([(None,), ("",), (",a,,b,",)], "g string").select(list_elements_or_empty("g"))
    assert [r[0] for r in lists.collect()] == [[], [], ["a", "b"]]


def test_header_named_reader(spark, tmp_out):
    df = spark.createDataFrame([("tt0000001", 7.5, 10), ("tt0000002", None, 3)], "tconst string, averageRating double, numVotes long")
    files.write_tsv(df, tmp_out + "/r", compression="bzip2")
    back = files.read_tsv_named_by_header(spark, tmp_out + "/r")
    assert back.columns == ["tconst", "averageRating", "numVotes"]
    assert sorted(back.collect()) == [("tt0000001", "7.5", "10"), ("tt0000002", None, "3")]
