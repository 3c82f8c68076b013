"""Structured Streaming jobs over ledger files as they land.

Ledger files arrive per load date.  Each job reads them with a file stream source and
does its work in ``foreachBatch`` or a stateful operator, with a checkpoint, so a
restarted job resumes where it stopped and every write is repeatable under replay.
"""
