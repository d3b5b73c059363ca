"""Structured Streaming jobs that resume from checkpoints without duplicating writes.

State is managed by Spark's state store. The jobs accept arbitrarily late data, so they set no watermark and
state grows with the number of distinct keys. It is stored in RocksDB rather than on the executor heap. Each
micro-batch is written as plain Parquet under its own batch name.
"""
