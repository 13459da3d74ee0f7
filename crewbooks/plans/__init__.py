"""Composed jobs: reports, views, pipelines that write tables, and the
catalogue of named queries over a data folder."""
