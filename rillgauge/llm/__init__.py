"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library depends on this subpackage. Row-level operators return their input with columns added,
so extra columns and duplicate rows are preserved. An added column overwrites any existing column of the same name.
"""
