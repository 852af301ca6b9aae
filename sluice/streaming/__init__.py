"""Structured Streaming jobs over a stream of landed-file listings.

The stream source is a folder of listing files (Parquet, one or more
``landed_files`` rows each) that grows as files land.  Every job keeps a
checkpoint, processes whole listing files per micro-batch, and writes
each micro-batch's results under its batch id, so a micro-batch replayed
after a crash overwrites its own output instead of adding to it.
"""
