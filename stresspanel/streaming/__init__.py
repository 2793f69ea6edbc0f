"""Structured Streaming jobs over the headline feed and bank filings.

Every sink is keyed by the micro-batch id: a batch writes its own folder
``batch_id=<n>`` in overwrite mode, so a batch replayed after a failure or a
restart replaces its earlier attempt instead of adding to it.  Together with
the checkpointed source offsets and state this gives exactly-once results.
"""
