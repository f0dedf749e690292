"""Structured Streaming jobs that update reports incrementally as new export files arrive.

Each job takes a session, the export directory and an output directory, processes any new files, and returns its
output table. Rows can arrive months late and must still be counted, so no job sets a watermark. When restarted with
the same output directory, a job resumes from its checkpoint. The `sql/` directory has equivalent plain SQL queries.
"""
