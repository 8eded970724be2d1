"""storyloom: a rule-driven news scraper's scan, rank and archive jobs as Spark jobs.

Subpackages: ``functions`` (Column functions), ``operators`` (DataFrame operators),
``plans`` (jobs and queries over the tables), ``sources`` (table reading, writing and crawl
ingestion) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
