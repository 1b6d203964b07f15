"""Request planning: job arguments to the coin-days to fetch."""
