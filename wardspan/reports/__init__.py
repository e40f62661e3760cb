"""Chain table reports for evaluating and tuning the ICU definition per site."""
