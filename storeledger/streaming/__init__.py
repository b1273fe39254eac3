"""Structured Streaming versions of the loads, checks and reports.

Each stream reads a folder of Parquet batch files (one micro-batch per file
by default), keeps its progress and state in a checkpoint under the run's
work folder, and runs until the available input is processed. Calling the
same function again with the same work folder resumes from the saved
progress, so a stopped stream loses or repeats nothing.
"""
