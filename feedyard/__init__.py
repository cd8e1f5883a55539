"""feedyard: daily financial feed loads and quote analytics on Apache Spark.

The package lands comma-delimited delivery files (positions, clients, books,
securities, countries and quotes) into dated Parquet landing tables, publishes
standardized snapshots, and runs position, reference-data and quote analytics,
all as DataFrame plans that Catalyst optimizes and the cluster executes.

Layout:
    feeds       feed layouts: column names, header rules, split modes
    functions   column expressions (splitting, parsing, run-date helpers)
    sources     readers for delivered lines, text and Parquet tables
    sinks       partition-replacing and staged snapshot writers
    operators   reusable DataFrame operators (binding, filters, history, graphs)
    plans       the jobs and analytics, one function per published query
    streaming   Structured Streaming versions of the landing and quote jobs
    jobs        entry points taking (spark, tables_dir)
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
