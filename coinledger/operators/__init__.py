"""DataFrame-to-DataFrame operators over the daily table and snapshots.

Every operator takes a DataFrame of any number of coins.  Per-coin windows are
partitioned by ``coin``: the key is unique per coin and day, so one window
partition holds at most one row per calendar day of a coin's history, whatever
the size of the data.
"""
