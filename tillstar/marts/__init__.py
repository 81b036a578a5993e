"""The twenty reporting marts, with export, reconciliation and incremental refresh.

Marts include all fact rows, even duplicates and returns. Facts with a null or unmatched id are kept with null
attributes, and nulls form their own group. Top-N rankings break ties by id so that results are deterministic.
"""
