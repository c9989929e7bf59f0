"""Structured Streaming jobs that update warehouse tables with exactly-once semantics.

Events can arrive days late and must still be counted, so state cannot be bounded by a watermark.
These jobs therefore keep state in warehouse tables rather than on executors: each micro-batch
reads only the affected day partitions, and the remaining history incurs only storage costs.
"""
