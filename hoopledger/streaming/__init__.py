"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Box-score lines can be filed years after the game, so no job here sets a watermark and late data is never dropped.
"""
