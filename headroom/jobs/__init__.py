"""Job entry points. Every job takes a session and a ``headroom.market.Source``, and returns a DataFrame.

Jobs derive their inputs from the raw tables and write any persisted output to the market's lake.
"""
