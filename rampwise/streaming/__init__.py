"""Tables maintained incrementally with Structured Streaming.

Records can arrive hours or weeks late and must still be counted, so no job sets a watermark. Each
``start_`` function takes streaming DataFrames from any source and returns the running query.
"""
