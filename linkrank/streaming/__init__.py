"""Structured Streaming jobs over the live revision feed.

The feed is delivered at least once: replays repeat a whole message and producer
retries repeat a revision under a new event id and a later arrival.  The first
stage (:func:`start_dedup`) turns it into an exactly-once revision stream; every
other job reads that stage's committed output as its own stream, with its own
checkpoint, so each can stop and restart independently.
"""
