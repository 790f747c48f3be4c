"""Rankings, summaries, distributions and tests over the raw and cleaned datasets."""
