"""Operators that turn raw documents into language-model training data.

Each module holds one operator and the job that applies it to a table folder;
``corpus_pipeline.py`` at the top of the repository chains several of them.
"""
