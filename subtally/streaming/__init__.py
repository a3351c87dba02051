"""Structured Streaming jobs that update warehouse tables as files arrive.

No job uses a watermark, because a billing correction must be applied even if it is a year late.
"""
