"""offerlens: price, availability, assortment and market-risk analytics over crawled web pages.

Every operator is a function from DataFrames to DataFrames, so operators compose with
``DataFrame.transform`` and run unchanged on batch and (where row-wise) streaming inputs.

Packages:
    functions  shared Column expressions (time buckets, text cleaning, product keys, rules)
    sources    readers: tables, crawl index, web archives, event exports, HTML folders
    operators  extraction, quality, curation, marts, KPIs and risk operators
    plans      table jobs of the form ``job(spark, tables_dir) -> DataFrame``
    streaming  Structured Streaming jobs (Bronze ingest, Silver stream, event feed, risk alerts)
"""

__version__ = "0.1.0"
