"""Cohort for survival analysis: adult stays with exposures, outcomes and risk factors."""
