"""Structured Streaming jobs that keep stored tables up to date.

Corrections arrive weeks late and some order timestamps are off by decades, so no job sets a
watermark. Results are independent of arrival order and micro-batch boundaries. State that grows
with the number of orders is kept in date-partitioned tables rather than in the state store.
"""
