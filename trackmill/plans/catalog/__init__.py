"""Track catalog jobs: normalization, summaries, markets, re-releases and demand."""
