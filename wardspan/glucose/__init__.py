"""Blood glucose and insulin, the study's exposures."""
