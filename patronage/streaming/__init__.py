"""Structured Streaming jobs for invoice lines and service traffic.

Each line or message is counted exactly once, however late it arrives, so there is no watermark.
Deduplication state is one fixed-size key per record, stored in RocksDB rather than on the heap.
Each micro-batch writes its own partition, so replaying a batch after a restart is idempotent.
"""
