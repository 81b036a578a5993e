"""Scalar and aggregate expressions that use only Spark's built-in functions.

Each function takes and returns SQL expression strings, for use in `selectExpr`, `where` or `F.expr`.
With strings, projecting the fifty-field record takes one JVM call instead of thousands, which
matters when the plan is rebuilt for every micro-batch. None of them raises on invalid input in ANSI mode.
"""
