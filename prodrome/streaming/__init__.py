"""Structured Streaming jobs that incrementally update cohorts and datasets as files arrive.

Health records can arrive years late and still be relevant, so no job uses a watermark or drops late data.
"""
