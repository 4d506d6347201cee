"""vitrine: extraction, enrichment and ranking of product catalogs on Spark.

Captured listing pages, product pages and rating pages become per-crawl
listings, a typed wide catalog and rating dimensions; user-weighted rules
score every product, and reports page, explain and summarise the ranking.
"""
