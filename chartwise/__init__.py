"""chartwise: Spark jobs that study what makes music artists popular.

The package reads a music catalogue (albums, tracks), artist social snapshots
and scraped social-account snapshots, cleans and reconciles them, collects new
tracks from raw lookup responses, and relates follower counts to catalogue
size, social presence and audio characteristics.

Layout:

* ``sources``   - readers and writers: Parquet, tab-separated text, JSON lines,
  catalogue tables with staged replacement, batched outside lookups.
* ``functions`` - column expressions: handle extraction, track bins, payload
  parsing.
* ``operators`` - reusable DataFrame operators: dedup, cleaning, exact and
  approximate quantiles, correlation matrices, profiles, histograms.
* ``plans``     - the analyses and jobs composed from the operators.
* ``streaming`` - the collection and counting jobs as Structured Streaming
  queries.
"""

__all__ = ["session", "schemas"]
