"""adweave: advertising event analytics on Spark.

Reads impression, conversion and bid-request feeds as bounded tables or
streams, checks their quality, cleans and enriches them, matches
conversions and bids to impressions with time-bounded joins, and writes
windowed reports on spend, user profiles, conversion funnels, campaign
click-through, website conversion and user performance.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst plans, prunes and pushes down through all of
them, and the same function serves batch and streaming input wherever
Spark allows.
"""

__version__ = "0.1.0"
