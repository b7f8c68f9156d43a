"""Structured Streaming jobs over arriving feed files.

Each job reads a landing folder as a file stream and folds every
micro-batch into tables kept in a work folder next to the stream's
checkpoint. Batch handlers are idempotent (newest version per key wins, and
replaced keys are rewritten whole), so a micro-batch replayed after a
failure or a restart never loses or doubles rows.
"""
