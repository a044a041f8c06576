"""partpulse: parts-market analytics as Spark DataFrame jobs.

The package turns captured distributor and broker pages (and tables already
extracted from earlier captures) into a product catalog, category links,
broker stock offers and demand ratings, and ranks the most sought-after parts
that are in stock.

Layout:
    sources    fixed-schema readers and writers of the stored tables
    functions  column expressions (text cleaning, counts, prices, dates, URLs)
               and the small HTML helpers that run inside Arrow tasks
    operators  DataFrame -> DataFrame building blocks
    plans      whole jobs (catalog build, discovery, inventory rating, reports)
    streaming  the same jobs over pages or rows arriving as streams
"""

__all__ = ["session", "schemas"]
