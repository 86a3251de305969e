"""encore: music-listening analytics and recommendation on Spark.

The package turns raw play records, listener profile files and banner catalog
lines into typed tables, listening statistics, share-of-plays ratings, a
latent-factor model and two streaming jobs (a banner on every fourth play and
a recommendation on every play).

Layout:
    functions/  column expressions shared by batch and streaming code
    operators/  DataFrame -> DataFrame transforms (the data work)
    sources/    readers and writers: given tables, text folders, stores,
                catalog tables, Avro and JDBC
    plans/      runnable jobs of (spark, tables_dir) that wire sources to
                operators
    streaming/  Structured Streaming jobs and the stateful banner operator
"""

__version__ = "0.1.0"
