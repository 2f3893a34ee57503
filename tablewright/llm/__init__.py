"""Operators that turn raw pages and documents into a corpus for training language models.

Nothing else in the library depends on this package. Operators read only their documented columns, so extra
input columns never cause name collisions. Null text is treated as an empty string, and an empty input produces
an empty result with the usual schema. Each operator documents how it handles null and duplicate ids.
"""
