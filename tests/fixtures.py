"""Small hand-made inputs (invented films and ratings) shared by the semantic tests."""

from pyspark.sql import functions as F

from cinerank.functions.text import genre_list

# Invented catalog: remakes, a trailing article, an accent, no genres and escaped quotes.
CATALOG = [
    (1, "Harbor Lights (1995)", "Drama|Romance"),
    (2, "Long Night, The (2001)", "Drama|Thriller"),
    (3, "Harbor Lights (2019)", "Romance"),
    (4, "Café Noir (2010)", "Comedy|Drama"),
    (5, "Untitled", "(no genres listed)"),
    (6, 'Say "Hi", A (1988)', "Comedy"),
]

# Invented ratings; film 99 is not in the catalog. Also used in this order as rating events.
RATINGS = [(1, 1, 5.0), (1, 2, 4.0), (1, 4, 2.0), (2, 1, 4.0), (2, 2, 3.0), (2, 3, 3.5), (3, 1, 3.0),
           (3, 99, 1.0)]


def catalog(spark):
    films = spark.createDataFrame(CATALOG, "film_id long, title string, genres string")
    return films.select("film_id", "title", F.col("genres").alias("genres_raw"),
                        genre_list("genres").alias("genres"))


def ratings(spark):
    return spark.createDataFrame(RATINGS, "user_id long, film_id long, rating float")


def rating_events(spark):
    rows = [(i + 1, u, f, float(r)) for i, (u, f, r) in enumerate(RATINGS)]
    return spark.createDataFrame(rows, "seq long, user_id long, film_id long, rating double")
