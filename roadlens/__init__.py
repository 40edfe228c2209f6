"""roadlens: road-safety and traffic-congestion analytics on Apache Spark.

The package lands and cleans crash, person, vehicle and planning-region exports,
produces batch crash reports, and turns a feed of road-segment readings into
sliding-window congestion metrics, in batch and as Structured Streaming jobs.

Layout:
    functions/  column expressions (lenient casts, bands, JSON fields, geometry)
    sources/    readers and writers (table folders, CSV, feed snapshots, topic, JDBC)
    operators/  reusable DataFrame -> DataFrame steps (cleaning, reshaping,
                ranking, spatial join, prefix maxima, deduplication)
    plans/      the batch jobs and reports built from those steps
    streaming/  Structured Streaming jobs, sinks and the stream runner
"""

__version__ = "0.1.0"
