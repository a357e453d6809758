"""Structured Streaming jobs over the live feed.

No job uses a watermark: valid trips must be counted however late they arrive, and one outlier timestamp must not
cause other records to be treated as late. Jobs that take a period run a separate query per period, with its own
checkpoint and state. Each query reads the landing directory from the beginning and leaves other periods unchanged.
"""
