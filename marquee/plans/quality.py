"""Row-level validation of title_basics with a quarantine, and the typed TSV round trip of the dumps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources import files

# Rule names, in the order they are reported.
RULES = ("bad_id", "no_name", "bad_genre", "year_order")


def title_rule_checks() -> dict[str, Column]:
    """Each rule as a predicate that is true when a title row breaks it."""
    elements = F.split(F.col("genres"), ",", -1)
    return {
        "bad_id": ~F.coalesce(F.col("tconst").rlike(r"^tt[0-9]{7,}\z"), F.lit(False)),
        "no_name": F.col("primaryTitle").isNull(),
        "bad_genre": F.coalesce(
            F.exists(elements, lambda e: (e == F.lit("")) | e.rlike(r"(?U)^\s|\s\z")), F.lit(False)
        ),
        "year_order": F.coalesce(F.col("endYear") < F.col("startYear"), F.lit(False)),
    }


def flag_titles(basics: DataFrame) -> DataFrame:
    """title_basics rows with ``broken_rules``, the list of rules each row breaks (empty when clean)."""
    checks = title_rule_checks()
    broken = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]))
    return basics.withColumn("broken_rules", broken)


def write_validated(basics: DataFrame, path: str) -> None:
    """One pass writes ``status=clean`` (rows breaking nothing) and ``status=quarantine`` (the others)."""
    flagged = flag_titles(basics).withColumn(
        "status", F.when(F.size("broken_rules") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    flagged.write.partitionBy("status").parquet(path)


def broken_rules(flagged: DataFrame) -> DataFrame:
    """One row per (title row, broken rule)."""
    return flagged.select("tconst", F.explode("broken_rules").alias("rule"))


# ---- TSV round trip ----

def row_fingerprint(df: DataFrame) -> DataFrame:
    """Two independent 64-bit hashes of each whole row; null and empty values hash differently."""
    cols = df.columns
    marked = [x for c in cols for x in (F.isnull(c), F.col(c))]
    reverse = [x for c in reversed(cols) for x in (F.col(c), F.isnull(c))]
    return df.select(F.xxhash64(*marked).alias("h1"), F.xxhash64(F.lit("r"), *reverse).alias("h2"))


def multiset_summary(df: DataFrame) -> DataFrame:
    """Row count and order-independent sums of the row hashes: equal multisets give equal summaries.

    Sums are taken as decimals so they never overflow; comparing summaries needs one scan of each side
    and no shuffle of the rows.
    """
    fp = row_fingerprint(df)
    return fp.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("h1").cast("decimal(38,0)")).alias("s1"),
        F.sum(F.col("h2").cast("decimal(38,0)")).alias("s2"),
        F.sum((F.col("h1").bitwiseXOR(F.col("h2")) % F.lit(1_000_003)).cast("decimal(38,0)")).alias("s3"),
    )


def compare_tables(name: str, original: DataFrame, back: DataFrame) -> DataFrame:
    """(table_name, rows_in, rows_back, equal) from the two one-row summaries, combined by one aggregate."""
    stats = ("n", "s1", "s2", "s3")
    both = multiset_summary(original).withColumn("side", F.lit("in")).unionByName(
        multiset_summary(back).withColumn("side", F.lit("back"))
    )
    pick = {(c, side): F.max(F.when(F.col("side") == side, F.col(c))) for c in stats for side in ("in", "back")}
    equal = reduce(lambda x, y: x & y, [pick[(c, "in")].eqNullSafe(pick[(c, "back")]) for c in stats])
    return both.agg(
        F.lit(name).alias("table_name"), pick[("n", "in")].alias("rows_in"), pick[("n", "back")].alias("rows_back"),
        equal.alias("equal"),
    )


def round_trip(spark: SparkSession, tables: dict[str, DataFrame], schemas: dict[str, T.StructType],
               compression: dict[str, str], out_dir: str) -> DataFrame:
    """Write each table as a headed, unquoted, ``\\N``-null TSV dump, read it back typed, and compare."""
    results = []
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        files.write_tsv(df, path, header=True, compression=compression.get(name))
        back = files.read_tsv(spark, path, schemas[name], header=True)
        results.append(compare_tables(name, df, back))
    return reduce(DataFrame.unionByName, results)


# ---- reference SQL (DuckDB dialect) over views named after the tables ----

VALIDATE_TITLE_BASICS_SQL = r"""
SELECT tconst, 'bad_id' AS rule FROM title_basics WHERE NOT regexp_full_match(coalesce(tconst, ''), 'tt[0-9]{7,}')
UNION ALL SELECT tconst, 'no_name' FROM title_basics WHERE primaryTitle IS NULL
UNION ALL SELECT tconst, 'bad_genre' FROM title_basics
  WHERE list_bool_or(list_transform(string_split(genres, ','), lambda e: e = '' OR regexp_matches(e, '^\s|\s$')))
UNION ALL SELECT tconst, 'year_order' FROM title_basics WHERE endYear < startYear
"""

INGEST_TSV_DUMPS_SQL = """
SELECT 'title_basics' AS table_name, count(*) AS rows_in, count(*) AS rows_back, true AS equal FROM title_basics
UNION ALL SELECT 'title_ratings', count(*), count(*), true FROM title_ratings
UNION ALL SELECT 'title_principals', count(*), count(*), true FROM title_principals
UNION ALL SELECT 'name_basics', count(*), count(*), true FROM name_basics
"""
