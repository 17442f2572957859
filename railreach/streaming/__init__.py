"""Restartable Structured Streaming jobs over landing folders of Parquet files.

Every stream reads its source folder with the file source (files in landing order, any number per
trigger), keeps its progress in a checkpoint folder, and writes through ``foreachBatch`` in a way that a
replayed batch leaves the stored result unchanged:

* stop updates are appended only for (snapshot, entity) keys not stored yet; the check reads only the
  stored partitions of the snapshots in the batch;
* live travel times are recomputed for the snapshots a batch touched, from the stored updates, and
  written over those snapshots' partitions only;
* current predictions are merged into a date-partitioned table, newest feed winning;
* commute answers and rejects are one outcome table keyed by request id; requests already answered are
  skipped, so resent copies in later batches give nothing new.
"""
