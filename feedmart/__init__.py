"""feedmart: developer-activity analytics on Spark.

Landed captures of a code-hosting event feed and a news-story feed are read,
validated, merged idempotently into Parquet tables with an audit log, modelled
into staging views and marts, checked for data quality and turned into report
frames. Every step is a lazy DataFrame function, so Catalyst plans the work
and the cluster does it; nothing is collected inside the library.
"""

__version__ = "0.1.0"
