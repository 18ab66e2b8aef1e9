"""Track URI text file jobs: validation, file listing, deduplication and sketches."""
