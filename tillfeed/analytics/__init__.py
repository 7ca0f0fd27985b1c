"""Data quality checks, sales reports and models over staging and the star schema."""
