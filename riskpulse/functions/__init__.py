"""Column expressions: pure functions from Columns to a Column.

They compile to JVM expressions inside whole-stage codegen, so batch and
streaming plans share them at no cost.
"""
