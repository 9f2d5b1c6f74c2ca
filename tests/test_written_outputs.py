"""The files jobs write: key-tab lines in order, the one-file CSV report, and one line per collaborator list."""

import csv
import glob
import os

from marquee import jobs


def _lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_genre_lines_in_order_with_missing_bucket_last(spark, sf_dir, tmp_out):
    result = jobs.genre_counts_with_missing(spark, sf_dir, out_dir=tmp_out + "/g")
    lines = _lines(tmp_out + "/g")
    keys = [line.split("\t")[0] for line in lines]
    assert keys[-1] == "\\N" and keys[:-1] == sorted(keys[:-1], key=lambda k: k.encode())
    assert len(lines) == result.count()


def test_high_rating_lines_in_position_order(spark, sf_dir, tmp_out):
    result = jobs.high_ratings_ascending(spark, sf_dir, out_dir=tmp_out + "/h")
    lines = _lines(tmp_out + "/h")
    expected = [f"{r.tconst}\t{r.averageRating}" for r in result.orderBy("position").collect()]
    assert lines == expected


def test_best_movies_report_is_one_csv_in_year_order(spark, sf_dir, tmp_out):
    result = jobs.best_movies_per_year(spark, sf_dir, out_dir=tmp_out + "/b")
    parts = glob.glob(tmp_out + "/b/part-*.csv")
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8", newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["startYear", "averageRating", "primaryTitle", "tconst"]
    years = [r[0] for r in rows[1:]]
    known = [int(y) for y in years if y != ""]
    assert known == sorted(known) and all(y != "" for y in years[: len(known)])
    assert len(rows) - 1 == result.count()
    titles = sorted(r.primaryTitle or "" for r in result.collect())
    assert sorted(r[2] for r in rows[1:]) == titles


def test_collaborator_lines_one_per_person(spark, small_dir, tmp_out):
    result = jobs.collaborators(spark, small_dir, out_dir=tmp_out + "/c")
    lines = _lines(tmp_out + "/c")
    persons = [line.split("\t")[0] for line in lines]
    assert len(persons) == len(set(persons)) == result.count()
