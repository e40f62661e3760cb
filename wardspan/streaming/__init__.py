"""Structured Streaming jobs that incrementally update results from the sites' feeds.

Records can arrive months late and still change a result, so no job sets a watermark. Jobs persist
their state in time-sorted logs on shared storage and read only the files that cover a batch's
dates. Data that can't be pruned by time is looked up in keyed state.
"""
