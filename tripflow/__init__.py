"""tripflow: batch analytics for taxi trip tables on Apache Spark.

The package profiles, cleans and enriches raw trip records, builds the
hourly, weekday, monthly and quarterly reports, publishes model-ready
exports and trains fare models, all as DataFrame operators that Spark
plans and distributes.

Layout:
  functions/  Column -> Column expressions (calendar, categories, measures, grids)
  operators/  DataFrame -> DataFrame steps (cleaning, profiling, reports, models)
  sources/    readers and writers (CSV, Parquet, chunked exports, bundles)
  plans/      the named queries and end-to-end jobs over the trip tables
  streaming/  Structured Streaming ingest and running reports
"""

__version__ = "0.1.0"
