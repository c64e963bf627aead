"""Job orchestration: lookup by name, resumable sequences, incremental runs and timing."""
