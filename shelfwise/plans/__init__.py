"""Job orchestration: stored SQL, restartable pipelines and concurrent actions."""
