"""Streaming jobs that process arriving files and incrementally update a stored result.

Records can arrive months late and must still be counted, so a watermark could never safely evict
state. State is therefore kept in warehouse tables instead of the executors' state stores.
"""
