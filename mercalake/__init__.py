"""Retail sales and social-post lakehouse jobs on Apache Spark.

Sales workbooks and post search results are landed, merged into bronze, typed and
deduplicated into silver, and summarised into gold tables; posts are matched to
products by keyword and labelled with a sentiment lexicon or a trained model.

Packages:
    functions   column expressions (typing, text normalisation, sentiment scoring)
    operators   generic DataFrame operators (merges, keep-latest, top-k, graphs)
    sources     table storage, files, post records and JDBC
    plans       the sales, post and sentiment jobs, one function per query
    streaming   Structured Streaming versions of the ingest and post jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
