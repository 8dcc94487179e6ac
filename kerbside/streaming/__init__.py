"""Tables maintained incrementally by Structured Streaming.

Rows can be duplicated or arrive arbitrarily late, so there is no watermark: each micro-batch publishes results for
the data so far, and late rows update the results they affect. The streams keep no state on the executors. History
is stored in Parquet tables keyed by video and frame block, and each micro-batch reads only the affected blocks.
"""
