"""Structured Streaming jobs over landing folders.

Each job reads a folder of landing files as a stream and writes through
``foreachBatch``. Every micro-batch's output goes to a partition named by
its epoch, written with overwrite. A micro-batch replayed after a failure
therefore replaces its own earlier output instead of adding to it, and the
checkpoint makes a restarted job resume after the last committed epoch.
"""
