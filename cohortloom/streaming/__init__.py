"""Streaming jobs that incrementally update stored tables as files arrive from sites.

Sites enter records months after the event, so these jobs never drop late data, and their results
are independent of micro-batch boundaries.
"""
