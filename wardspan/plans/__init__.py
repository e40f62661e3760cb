"""The study pipeline: a sequence of jobs that pass results downstream as files."""
