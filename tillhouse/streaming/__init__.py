"""Structured Streaming jobs that update warehouse tables as data arrives.

Each `start_*` function returns the running query. Checkpoints are stored in the warehouse directory,
so a restarted query resumes where it left off. By default, a query processes all available data and
stops; pass a trigger such as {"processingTime": "5 minutes"} to keep it running.
"""
