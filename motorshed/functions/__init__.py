"""Column expressions: travel times, land-use measures, flags and the model."""
