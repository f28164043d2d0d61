"""Structured Streaming versions of the ingest, cleaning and live aggregates.

Every query reads new files of a feed folder incrementally with a declared schema,
keeps its progress and state in a checkpoint folder, and writes its output either to
an exactly-once file sink or, for continuously updated aggregates, to a table of
changes (:mod:`seatwise.sources.changes`) through an idempotent ``foreachBatch``.
A stopped query restarted on the same checkpoint resumes from the last committed
micro-batch, and a micro-batch replayed after a failure writes the same result again.
"""
