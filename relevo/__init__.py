"""relevo: search-relevance scoring as distributed Spark DataFrame and ML jobs.

Given search pairs, product descriptions and product attributes, relevo
cleans and joins them, tokenizes the text, derives word-match and word-vector
features, trains and tunes a random forest, and scores every pair.
"""

__version__ = "0.1.0"
