"""Job orchestration: a market's warehouse layout and the pipeline run for each new snapshot."""
