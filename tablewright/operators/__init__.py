"""Table operators that work on any DataFrame.

Operators never modify their input, treat NaN as null, and return null for undefined statistics.
An operator that learns from data has a ``fit`` step, which returns a small model, and a lazy
``transform``.
"""
