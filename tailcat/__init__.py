"""tailcat: long-tail catalog analytics on Spark.

A catalog of titles (films) where a few titles draw most of the votes. The
package reads the catalog and its side tables, cleans them, splits titles
into a head and a long tail, and answers the usual questions about genres,
countries, languages, ratings, trends, clustering and rating prediction.
Every job is a Spark DataFrame plan; results come back as DataFrames.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
