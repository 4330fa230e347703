"""Continuous ingestion: HR deliveries and identity snapshots as they land, and the history merge.

Each stream reads a landing folder of delivery files with Structured
Streaming and hands every micro-batch to the same code the batch jobs use
(``foreachBatch``). A micro-batch's outputs are made idempotent by its batch
id, so a restart from the checkpoint neither loses nor repeats a batch.
"""
