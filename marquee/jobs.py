"""Job entry points: each takes ``(spark, base_dir)``, loads the tables it needs from ``base_dir`` and returns
the result DataFrame without collecting it.  Jobs that must write files put them under a fresh folder in the
session's shared checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ranking import number_small
from marquee.plans import approximate, careers, catalog, critics, documents, model, name_neighbours, network, people, quality, ratings, release, tables
from marquee.schemas import CATALOGUE
from marquee.session import new_work_dir
from marquee.sources import files
from marquee.sources.tables import read_table, read_table_strict
from marquee.streaming import feed_jobs, lateness, merge, shifts
from marquee.streaming.feed import read_feed_static


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# ---- catalogue -------------------------------------------------------------------------------------------

def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the four catalogue tables, each read strictly with its declared schema."""
    return tables.table_row_counts({name: read_table_strict(spark, base_dir, name) for name in CATALOGUE})


def genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.genre_counts(_t(spark, base_dir, "title_basics"))


def distinct_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.distinct_genres(_t(spark, base_dir, "title_basics"))


def genre_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.genre_ranking(_t(spark, base_dir, "title_basics"))


def genre_counts_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.genre_counts_per_year(_t(spark, base_dir, "title_basics"))


def title_type_year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.title_type_year_counts(_t(spark, base_dir, "title_basics"))


def movies_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.movies_per_year(spark, _t(spark, base_dir, "title_basics"))


def genre_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.genre_pair_counts(_t(spark, base_dir, "title_basics"))


def runtime_stats_per_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.runtime_stats_per_type(_t(spark, base_dir, "title_basics"))


def duplicate_title_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.duplicate_title_names(_t(spark, base_dir, "title_basics"))


def catalogue_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.catalogue_cube(*_basics_ratings(spark, base_dir))


def title_name_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_neighbours.name_neighbours(_t(spark, base_dir, "title_basics"))


def genre_counts_with_missing(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Genre counts with the missing bucket, written as ``genre<TAB>count`` lines in genre order, read back."""
    out = out_dir or new_work_dir(spark, "genre_counts_with_missing")
    result = catalog.genre_counts_with_missing(_t(spark, base_dir, "title_basics"))
    files.write_key_value_lines(result.orderBy("position").coalesce(1), out, "genre", "n_titles")
    back = files.read_key_value_lines(spark, out, "genre", "n_titles", "bigint")
    return number_small(back, [F.asc_nulls_last("genre")], "position").select("position", "genre", "n_titles")


# ---- ratings ---------------------------------------------------------------------------------------------

def _basics_ratings(spark: SparkSession, base_dir: str):
    return _t(spark, base_dir, "title_basics"), _t(spark, base_dir, "title_ratings")


def title_rating_lookup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings of catalogued titles, written as ``tconst<TAB>rating`` lines and read back."""
    out = out_dir or new_work_dir(spark, "title_rating_lookup")
    files.write_key_value_lines(ratings.title_rating_lookup(*_basics_ratings(spark, base_dir)), out, "tconst", "averageRating")
    return files.read_key_value_lines(spark, out, "tconst", "averageRating", "double")


def title_rating_lookup_with_default(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.title_rating_lookup_with_default(*_basics_ratings(spark, base_dir))


def high_ratings_ascending(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings of at least 9.0, numbered ascending; also written as ``tconst<TAB>rating`` lines in that order."""
    out = out_dir or new_work_dir(spark, "high_ratings_ascending")
    result = ratings.high_ratings_ascending(*_basics_ratings(spark, base_dir))
    files.write_key_value_lines(result.orderBy("position"), out, "tconst", "averageRating")
    return result


def top_rated_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.top_rated_titles(*_basics_ratings(spark, base_dir))


def best_movies_per_year(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Best-rated movies per year; also written as one CSV report with a header, in year order (unknown last)."""
    out = out_dir or new_work_dir(spark, "best_movies_per_year")
    result = ratings.best_movies_per_year(*_basics_ratings(spark, base_dir)).checkpoint()
    files.write_single_csv(result, out, F.asc_nulls_last("startYear"), F.col("tconst"))
    return result


def best_movies_per_year_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.best_movies_per_year(*_basics_ratings(spark, base_dir), compare="text")


def genre_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.genre_rating_summary(*_basics_ratings(spark, base_dir))


def top_titles_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.top_titles_per_genre(*_basics_ratings(spark, base_dir))


def rating_trend_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.rating_trend_per_year(*_basics_ratings(spark, base_dir))


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.rating_histogram(_t(spark, base_dir, "title_ratings"))


def orphan_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.orphan_ratings(*_basics_ratings(spark, base_dir))


def unrated_titles_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.unrated_titles_by_type(*_basics_ratings(spark, base_dir))


def critic_public_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return critics.critic_public_gap(_t(spark, base_dir, "critic_reviews"), _t(spark, base_dir, "title_ratings"))


def outlet_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    return critics.outlet_severity(_t(spark, base_dir, "critic_reviews"), _t(spark, base_dir, "title_ratings"))


def outlet_score_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return critics.outlet_score_predictions(_t(spark, base_dir, "critic_reviews"))


# ---- people and credits ----------------------------------------------------------------------------------

def _p(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "title_principals")


def credits_by_person(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.credits_by_person(_p(spark, base_dir))


def actor_credit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.actor_credit_counts(_p(spark, base_dir))


def top_actors(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.top_actors(_p(spark, base_dir))


def top_titles_per_actor(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.top_titles_per_actor(_p(spark, base_dir), _t(spark, base_dir, "title_ratings"))


def top_titles_per_director(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.top_titles_per_director(_p(spark, base_dir), _t(spark, base_dir, "title_ratings"))


def collaborators(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collaborator lists, written as one ``nconst<TAB>comma list`` line per person and read back."""
    out = out_dir or new_work_dir(spark, "collaborators")
    result = people.collaborators(_p(spark, base_dir))
    files.write_key_value_lines(result.select("nconst", F.array_join("collaborators", ",").alias("c")), out, "nconst", "c")
    back = files.read_key_value_lines(spark, out, "nconst", "c", "string")
    return back.select("nconst", F.split("c", ",").alias("collaborators"))


def collaborator_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.collaborator_pair_counts(_p(spark, base_dir))


def distinct_collaborator_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.distinct_collaborator_counts(_p(spark, base_dir))


def top_collaborator_per_actor(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.top_collaborator_per_actor(_p(spark, base_dir))


def credit_counts_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.credit_counts_by_category(_p(spark, base_dir))


def actor_director_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.actor_director_pairs(_p(spark, base_dir))


def person_career_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.person_career_span(_p(spark, base_dir), _t(spark, base_dir, "title_basics"))


def active_actors_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.active_actors_per_year(_p(spark, base_dir), _t(spark, base_dir, "title_basics"))


def credits_with_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.credits_with_names(_p(spark, base_dir), _t(spark, base_dir, "name_basics"), _t(spark, base_dir, "title_basics"))


def dangling_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.dangling_credits(_p(spark, base_dir), _t(spark, base_dir, "name_basics"), _t(spark, base_dir, "title_basics"))


def known_for_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.known_for_titles(_t(spark, base_dir, "name_basics"), _t(spark, base_dir, "title_basics"))


def profession_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.profession_counts(_t(spark, base_dir, "name_basics"))


def similar_titles_by_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.similar_titles_by_cast(_p(spark, base_dir))


def cast_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.cast_size_distribution(_p(spark, base_dir))


def person_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.person_category_counts(_p(spark, base_dir), _t(spark, base_dir, "name_basics"))


def career_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    return careers.career_moves(_p(spark, base_dir), _t(spark, base_dir, "title_basics"))


def person_profession_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return careers.profession_mismatches(_p(spark, base_dir), _t(spark, base_dir, "name_basics"))


# ---- ratings feed: each job replays the stored feed as a stream to the end of its input -------------------

FEED_FILE = "rating_feed.parquet"
LOG_FILE = "feed_log.parquet"


def _feed_files(spark: SparkSession, base_dir: str, file: str) -> tuple[str, str | None]:
    """The folder of a feed's files and, if other tables lie there too, the name of the feed's file."""
    path = f"{base_dir.rstrip('/')}/{file}"
    return (path, None) if files.is_folder(spark, path) else (base_dir, file)


def _feed_run(spark: SparkSession, base_dir: str, job: str, file: str = FEED_FILE) -> feed_jobs.FeedRun:
    """A run to the end of the stored feed, or the live run that is going on."""
    live = feed_jobs.current_run()
    if live and file == FEED_FILE:
        return live
    folder, file_glob = _feed_files(spark, base_dir, file)
    if live:
        return replace(live, folder=folder, file_glob=file_glob, socket=None)
    return feed_jobs.FeedRun(spark, folder, new_work_dir(spark, job), file_glob=file_glob)


@contextmanager
def live_feed(spark: SparkSession, base_dir: str, trigger: str, work_dir: str | None = None,
              socket: tuple[str, int] | None = None) -> Iterator[feed_jobs.FeedRun]:
    """Until the block ends, feed jobs keep running: each call returns what has come so far.

    Lines come from new files of the stored feed, or from a socket.  A later run with the same ``work_dir`` goes on from
    where this one stopped.
    """
    folder, file_glob = _feed_files(spark, base_dir, FEED_FILE)
    run = feed_jobs.FeedRun(spark, folder, work_dir or new_work_dir(spark, "live"), file_glob=file_glob, live_trigger=trigger, socket=socket)
    with feed_jobs.live(run):
        yield run


def parse_rating_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    events, _ = feed_jobs.parse_feed(_feed_run(spark, base_dir, "parse_rating_feed"))
    return events


def rating_feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    _, rejects = feed_jobs.parse_feed(_feed_run(spark, base_dir, "rating_feed_rejects"))
    return rejects


def dedupe_rating_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_jobs.dedupe_feed(_feed_run(spark, base_dir, "dedupe_rating_feed"))


def stream_archive_by_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_jobs.archive_by_minute(_feed_run(spark, base_dir, "stream_archive_by_minute"))


def stream_window_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_jobs.window_means(_feed_run(spark, base_dir, "stream_window_means"))


def stream_window_means_stacked(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_jobs.stacked_window_means(_feed_run(spark, base_dir, "stream_window_means_stacked"))


def stream_top_rated(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_jobs.top_rated(_feed_run(spark, base_dir, "stream_top_rated"))


def stream_top_rated_stacked(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_jobs.top_rated(_feed_run(spark, base_dir, "stream_top_rated_stacked"), stacked=True)


def stream_top_rated_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_jobs.top_rated_titles(_feed_run(spark, base_dir, "stream_top_rated_titles"), _t(spark, base_dir, "title_basics"))


def stream_top_rated_titles_stacked(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_jobs.top_rated_titles(
        _feed_run(spark, base_dir, "stream_top_rated_titles_stacked"), _t(spark, base_dir, "title_basics"), stacked=True)


def stream_trending_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_jobs.trending_titles(_feed_run(spark, base_dir, "stream_trending_titles"))


def stream_window_unique_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_jobs.window_unique_titles(_feed_run(spark, base_dir, "stream_window_unique_titles"))


def approx_window_unique_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_jobs.approx_window_unique_titles(_feed_run(spark, base_dir, "approx_window_unique_titles"))


def stream_genre_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_jobs.genre_window_stats(_feed_run(spark, base_dir, "stream_genre_window_stats"), _t(spark, base_dir, "title_basics"))


def stream_feed_quality_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_jobs.feed_quality_per_minute(_feed_run(spark, base_dir, "stream_feed_quality_per_minute"))


def stream_running_title_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_jobs.running_title_totals(_feed_run(spark, base_dir, "stream_running_title_totals"))


def stream_unknown_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_jobs.unknown_titles(_feed_run(spark, base_dir, "stream_unknown_titles"), _t(spark, base_dir, "title_basics"))


def stream_rating_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_jobs.rating_bursts(_feed_run(spark, base_dir, "stream_rating_bursts"))


def stream_rating_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    return shifts.rating_shifts(_feed_run(spark, base_dir, "stream_rating_shifts"))


def live_feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_jobs.ingest_feed(_feed_run(spark, base_dir, "live_feed_ingest"))


def socket_feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored feed taken in as a socket would send it: its lines alone, without collectors and numbers."""
    return feed_jobs.ingest_lines(_feed_run(spark, base_dir, "socket_feed_ingest"))


def feed_collector_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.collector_lag(_t(spark, base_dir, "feed_log"), _t(spark, base_dir, "rating_feed"))


def stream_window_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.window_corrections(
        _feed_run(spark, base_dir, "stream_window_corrections", LOG_FILE), _t(spark, base_dir, "rating_feed"))


def merge_feed_into_ratings(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the feed's votes into a snapshot copy of the ratings table kept in ``table_dir``."""
    table = table_dir or new_work_dir(spark, "merge_feed_into_ratings")
    return merge.merge_feed(
        spark, table, _t(spark, base_dir, "title_ratings"), read_feed_static(spark, *_feed_files(spark, base_dir, FEED_FILE)),
        _t(spark, base_dir, "title_basics"),
    )


# ---- nested files, validation and dumps ------------------------------------------------------------------

def titles_to_nested_parquet(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write (tconst, genres list) Parquet records and return the files read back."""
    out = out_dir or new_work_dir(spark, "titles_to_nested_parquet")
    documents.write_nested_titles(_t(spark, base_dir, "title_basics"), out)
    return spark.read.parquet(out)


def genre_counts_from_parquet(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the nested title files, then count genres scanning only their genre lists."""
    out = out_dir or new_work_dir(spark, "genre_counts_from_parquet")
    documents.write_nested_titles(_t(spark, base_dir, "title_basics"), out)
    return documents.genre_counts_from_lists(documents.read_genre_lists(spark, out))


def nested_title_documents(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one nested record per title (genres, rating, ordered credits) and return the files read back."""
    out = out_dir or new_work_dir(spark, "nested_title_documents")
    documents.title_documents(
        _t(spark, base_dir, "title_basics"), _t(spark, base_dir, "title_ratings"), _p(spark, base_dir)
    ).write.parquet(out)
    return spark.read.parquet(out)


def validate_title_basics(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split titles into a clean table and a quarantine (one pass), and list the rules each failing row breaks."""
    out = out_dir or new_work_dir(spark, "validate_title_basics")
    quality.write_validated(_t(spark, base_dir, "title_basics"), out)
    quarantined = spark.read.parquet(out).where(F.col("status") == "quarantine")
    return quality.broken_rules(quarantined)


def catalogue_release(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the rows of the catalogue that refer to one another, and count those and the rows left out."""
    tables_in = (_t(spark, base_dir, name) for name in ("title_basics", "title_ratings", "title_principals", "name_basics"))
    return release.publish(spark, out_dir or new_work_dir(spark, "catalogue_release"), release.outcomes(*tables_in))


# Compression of each dump: the title table gzip, the others bzip2 (splittable on read).
DUMP_COMPRESSION = {
    "title_basics": "gzip",
    "title_ratings": "bzip2",
    "title_principals": "bzip2",
    "name_basics": "bzip2",
}


def ingest_tsv_dumps(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round-trip the four catalogue tables through compressed TSV dumps and compare them as multisets."""
    out = out_dir or new_work_dir(spark, "ingest_tsv_dumps")
    tables_in = {name: read_table(spark, base_dir, name) for name in CATALOGUE}
    return quality.round_trip(spark, tables_in, CATALOGUE, DUMP_COMPRESSION, out)


def reports_from_dumps(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue as dumps (gzip, bzip2 and plain), and gather four reports that read nothing but these.

    ``item`` is what a report counts or rates, as text, and ``\\N`` if it is unknown.
    """
    out = out_dir or new_work_dir(spark, "reports_from_dumps")
    for name, end, codec in (("title_basics", ".tsv.gz", "gzip"), ("title_principals", ".tsv.bz2", "bzip2"), ("title_ratings", ".tsv", None)):
        files.write_tsv(_t(spark, base_dir, name), f"{out}/{name}{end}", compression=codec)
    reports = {
        "genre_counts": (genre_counts(spark, out), "genre", "n_titles"),
        "movies_per_year": (movies_per_year(spark, out), "startYear", "n_movies"),
        "actor_credit_counts": (actor_credit_counts(spark, out), "nconst", "n_credits"),
        "title_rating_lookup": (ratings.title_rating_lookup(*_basics_ratings(spark, out)), "tconst", "averageRating"),
    }
    return reduce(DataFrame.unionByName, (
        df.select(F.lit(name).alias("report"), F.coalesce(F.col(item).cast("string"), F.lit(files.NULL_TOKEN)).alias("item"),
                  F.col(value).cast("double").alias("value"))
        for name, (df, item, value) in reports.items()))


# DuckDB SQL for the reports on the tables themselves.
REPORTS_FROM_DUMPS_SQL = rf"""
SELECT 'genre_counts' AS report, genre AS item, CAST(n_titles AS DOUBLE) AS value FROM ({catalog.GENRE_COUNTS_SQL})
UNION ALL SELECT 'movies_per_year', coalesce(CAST(startYear AS VARCHAR), '\N'), n_movies FROM ({catalog.MOVIES_PER_YEAR_DUCKDB_SQL})
UNION ALL SELECT 'actor_credit_counts', nconst, n_credits FROM ({people.ACTOR_CREDIT_COUNTS_SQL})
UNION ALL SELECT 'title_rating_lookup', tconst, averageRating FROM ({ratings.TITLE_RATING_LOOKUP_SQL})
"""


# ---- collaboration graph ---------------------------------------------------------------------------------

def collaboration_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.collaboration_components(_p(spark, base_dir))


def collaboration_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.collaboration_distance(_p(spark, base_dir))


def collaboration_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.collaboration_pagerank(_p(spark, base_dir))


def collaboration_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.collaboration_communities(_p(spark, base_dir))


# ---- approximate reports ---------------------------------------------------------------------------------

def approx_distinct_collaborators(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_distinct_collaborators(_p(spark, base_dir))


def approx_rating_quantiles_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_rating_quantiles_per_genre(*_basics_ratings(spark, base_dir))


def approx_feed_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_feed_heavy_hitters(read_feed_static(spark, *_feed_files(spark, base_dir, FEED_FILE)))


# ---- rating model ----------------------------------------------------------------------------------------

def predict_average_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on rated catalogued titles and return predicted ratings of the unrated ones."""
    features = model.title_features(_t(spark, base_dir, "title_basics"), _p(spark, base_dir),
                                    _t(spark, base_dir, "title_ratings")).checkpoint(eager=True)
    return model.predict_unrated(model.fit_rating_model(features), features)
