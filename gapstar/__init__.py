"""gapstar: a Spark library that turns messy gender-gap statistics into star schemas.

It reads raw company filings, university enrolment extracts and labour-market
indicator series, profiles and cleans them, reshapes them, assigns gapless
surrogate keys, resolves foreign keys into fact tables, writes the stars and
reports on them.  Every step is a DataFrame-to-DataFrame function, so the work
is planned by Catalyst and runs distributed on the cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
