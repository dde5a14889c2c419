"""Streaming jobs that update their results incrementally as files arrive.

Data can arrive days late, so these jobs set no watermark and drop no late rows. Once all files are processed,
each result matches a batch computation over the full input, regardless of batching or arrival order.
"""
