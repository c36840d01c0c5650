"""Incremental streaming jobs that process all data landed since their last run, then stop."""
