"""Structured Streaming forms of the incremental jobs.

Each stream reads new rows of one table from a landing folder and runs the
same operators as the batch jobs on every micro-batch inside
``foreachBatch``. A batch's tables count all at once or not at all
(see :mod:`crewbooks.streaming.store`), so a restart neither loses nor
repeats rows, and nothing is ever deleted. Progress lives in the stream's
checkpoint folder.
"""
