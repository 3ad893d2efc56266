"""Structured Streaming jobs.

They take the same arguments as the batch jobs. Each call processes all input that has arrived since the last call
with the same ``output_dir`` and returns the output table; with ``poll_seconds`` it runs continuously instead. Late
data is never dropped, so none of the streams uses a watermark.
"""
