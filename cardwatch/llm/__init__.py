"""Preparing language-model training data: duplicates, search, mixing, scoring, packing.

Each module holds one operator with its own general interface and one ``run_*``
job that applies it to a whole table. ``words``, ``vectors``, ``links`` and
``scratch`` are shared helpers.
"""
