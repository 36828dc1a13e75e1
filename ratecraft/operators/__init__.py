"""Operators and models that take and return DataFrames.

Unless documented otherwise, a ``ratings``, ``train`` or ``test`` argument has the columns
``user_id``, ``item_id`` and ``rating`` and has been filtered by ``screening.usable``. Duplicate
rows are counted separately.
"""
