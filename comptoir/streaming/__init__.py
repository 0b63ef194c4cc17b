"""Streaming jobs that apply the same business rules as the batch jobs.

Corrections arrive weeks late and must still be applied, so no stream uses a watermark or drops
late data. The final tables do not depend on how the input is split into micro-batches.
"""
