"""Round trips through views, the lake, CSV readers and the speed view."""

import os

import pytest
from cinerank.sources.lake import lake_ingest
from cinerank.sources.tables import read_catalog, read_links, read_ratings


def test_lake_ingest_skips_optional_and_requires_core(spark, scratch):
    src = os.path.join(scratch, "src")
    spark.createDataFrame([(1, 2, 3.0)] * 2, "user_id long, film_id long, rating float") \
        .write.parquet(os.path.join(src, "film_ratings"))
    spark.createDataFrame([(2, "T (2000)", "Drama")], "film_id long, title string, genres string") \
        .write.parquet(os.path.join(src, "films"))
    sources = {n: os.path.join(src, n) for n in ["film_ratings", "films", "film_links", "film_tags"]}
    lake = os.path.join(scratch, "lake")
    got = {r.table_name: r.row_count for r in lake_ingest(spark, sources, lake).collect()}
    assert got == {"film_ratings": 2, "films": 1}
    missing = dict(sources, films=os.path.join(src, "absent"))
    with pytest.raises(FileNotFoundError):
        lake_ingest(spark, missing, os.path.join(scratch, "lake2"))
    assert not os.path.exists(os.path.join(scratch, "lake2"))


def test_csv_readers_keep_quoted_titles(spark, scratch):
    path = os.path.join(scratch, "movies.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('movieId,title,genres\n6,"Say ""Hi"", A (1988)",Comedy\n5,Untitled,(no genres listed)\n')
    rows = {r.film_id: r for r in read_catalog(spark, path, "csv").collect()}
    assert rows[6].title == 'Say "Hi", A (1988)' and rows[6].genres == ["Comedy"]
    assert rows[5].genres == []
    rpath = os.path.join(scratch, "ratings.csv")
    with open(rpath, "w") as f:
        f.write("userId,movieId,rating,timestamp\n1,6,4.5,1000\n")
    r = read_ratings(spark, rpath, "csv").first()
    assert (r.user_id, r.film_id, r.rating) == (1, 6, 4.5)


def test_links_last_non_blank_wins(spark, scratch):
    rows = [(1, 10, "i", " 55 "), (2, 10, "i", "  "), (3, 11, "i", "7"), (4, 11, "i", "8　"),
            (5, 12, "i", None)]
    path = os.path.join(scratch, "links")
    spark.createDataFrame(rows, "line_no long, film_id long, imdb_ref string, tmdb_ref string").write.parquet(path)
    got = {r.film_id: r.tmdb_ref for r in read_links(spark, path).collect()}
    assert got == {10: "55", 11: "8"}


def test_lake_ingest_types_csv_sources(spark, scratch):
    src = os.path.join(scratch, "csv")
    os.makedirs(src)
    with open(os.path.join(src, "ratings.csv"), "w") as f:
        f.write("userId,movieId,rating,timestamp\n1,6,4.5,1000\n1,6,4.5,1000\n2,5,,2000\n")
    with open(os.path.join(src, "movies.csv"), "w", encoding="utf-8") as f:
        f.write('movieId,title,genres\n6,"Say ""Hi"", A (1988)",Comedy\n')
    sources = {"film_ratings": os.path.join(src, "ratings.csv"), "films": os.path.join(src, "movies.csv")}
    lake = os.path.join(scratch, "lake")
    got = {r.table_name: r.row_count for r in lake_ingest(spark, sources, lake, fmt="csv").collect()}
    assert got == {"film_ratings": 3, "films": 1}
    landed = spark.read.parquet(os.path.join(lake, "film_ratings"))
    assert dict(landed.dtypes)["rating"] == "float" and dict(landed.dtypes)["user_id"] == "bigint"
    assert landed.filter("rating IS NULL").count() == 1
    assert spark.read.parquet(os.path.join(lake, "films")).first().title == 'Say "Hi", A (1988)'


def test_csv_keeps_tag_times_and_the_order_of_links(spark, scratch):
    import os
    from cinerank import schemas
    from cinerank.sources import tables
    # Two invented files in the layout of the rating site's exports.
    with open(os.path.join(scratch, "tags.csv"), "w") as f:
        f.write("userId,movieId,tag,timestamp\n1,2,dark,86400\n")
    with open(os.path.join(scratch, "links.csv"), "w") as f:
        f.write("movieId,imdbId,tmdbId\n1,11,100\n1,11,200\n1,11,\n2,12,300\n")
    tag = tables.read_table(spark, os.path.join(scratch, "tags.csv"), schemas.TAGS, "csv").first()
    assert tag.tagged_at is not None and tag.tag == "dark"
    links = {r.film_id: r.tmdb_ref for r in tables.read_links(spark, os.path.join(scratch, "links.csv"), "csv").collect()}
    assert links == {1: "200", 2: "300"}
