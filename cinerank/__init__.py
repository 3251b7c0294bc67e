"""cinerank: recommendation and trend analytics over film ratings and event streams, on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``    readers and writers for the rating log, catalog, views, topics and the speed view
* ``functions``  column expressions shared by many jobs (JSON typing, title keys, genres)
* ``operators``  catalog statistics, popularity, ALS, title matching, taste, trending, serving, posters
* ``plans``      whole jobs composed from operators (daily retrain, charts, publishing, enrichment)
* ``streaming``  Structured Streaming queries that keep the speed view current

``python -m cinerank <job> <tables-folder> <output-folder>`` runs one job from a shell.
"""

__version__ = "0.1.0"
