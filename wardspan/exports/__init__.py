"""Exported datasets: the de-identified cohort and the source extract that reproduces the cohort."""
