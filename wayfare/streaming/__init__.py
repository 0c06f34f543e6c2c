"""Structured Streaming jobs that keep results current as rows arrive.

Every job reads a folder of arriving files with a declared schema, keeps
its progress in a checkpoint folder, and writes micro-batch results either
with the exactly-once file sink or through ``foreachBatch`` into folders
keyed by the batch id, so a batch replayed after a failure overwrites its
own output instead of adding to it.
"""
