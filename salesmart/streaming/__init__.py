"""Streaming jobs that update tables incrementally as sales arrive.

No job sets a watermark, because sales can arrive months late and must still be counted. Results are
independent of micro-batch boundaries, and jobs resume after a restart with exactly-once semantics.
"""
