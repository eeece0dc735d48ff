"""Whole jobs: each reads its input tables from a folder and runs operators.

Every job takes ``(spark, source_dir, ...)`` and returns a DataFrame. Jobs that
write tables keep them under the session's checkpoint folder (see
:mod:`tierlake.sources.storage`).
"""
