"""Feature definitions and row validation rules for the payments and trips domains."""
