"""Statistical models for analysing the cohort.

Model fitting never collects rows to the driver. Each iteration is one Spark aggregation returning a
gradient and a small matrix, whose size depends on the model's terms, not on the number of patients.
"""
