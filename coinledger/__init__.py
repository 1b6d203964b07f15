"""coinledger: daily crypto-coin market data on Spark.

Ingests one JSON price snapshot per coin and day, keeps a daily price table
and a monthly extremes table current with idempotent upserts (batch and
Structured Streaming), checks that expected days have arrived, and answers
analytical questions (monthly averages, change after price drops, recent
trends) for any number of coins at once with the DataFrame API.
"""

__version__ = "0.1.0"
