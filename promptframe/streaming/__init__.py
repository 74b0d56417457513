"""Structured Streaming jobs: log ingest, per-conversation memory state, index upkeep,
reply parsing and question answering as data arrives.

Every job reads its table folder as a file stream with a declared schema, keeps
its state and offsets under one checkpoint folder, and writes each micro-batch
to its own ``batch_id=N`` folder with overwrite. A batch that is replayed after a
failure rewrites the same folder, so restarts neither lose nor duplicate
output; the final table is read back from the sink.
"""
