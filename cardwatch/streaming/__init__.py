"""Structured Streaming forms of the loaders and reports.

Every query keeps its progress in a checkpoint folder and writes through ``foreachBatch`` with an
idempotent step keyed by the batch id, so a query stopped at any point and started again on the
same checkpoint neither loses nor repeats rows.
"""
