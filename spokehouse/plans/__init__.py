"""Execution utilities: materialization, concurrent actions and hot-key slicing."""
