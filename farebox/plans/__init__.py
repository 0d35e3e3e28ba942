"""Load jobs and analytical questions, each with an entry point over a dataset folder."""
